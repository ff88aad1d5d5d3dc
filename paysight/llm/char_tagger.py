"""A character tagger: bidirectional LSTM with CRF transitions, trained and run in numpy.

Texts are read whole, in overlapping windows. Every character takes its scores
from the window in which it is farthest from an edge; the tags of a text are then
decoded once over all its scores, so a span that crosses windows stays whole.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

WINDOW, MARGIN = 512, 24
_CODES = 128


def codes(text: str) -> np.ndarray:
    """Character codes as the model reads them: ASCII as it is, all other characters alike."""
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4"), _CODES - 1).astype(np.int64)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass
class CharTagger:
    """Tag 0 means outside. Axis 0 of the weights is the reading direction."""

    tags: int
    size: int = 8
    seed: int = 1
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.weights:
            draw, h = np.random.default_rng(self.seed), self.size
            shapes = {"read": (2, _CODES, 4 * h), "state": (2, h, 4 * h), "out": (2, h, self.tags), "bias": (self.tags,),
                      "moves": (self.tags, self.tags)}
            self.weights = {k: (draw.standard_normal(s) * 0.3).astype(np.float32) for k, s in shapes.items()}

    def _steps(self, ids: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Scores of all tags, ``(length, texts, tags)``; ``keep`` gets what training needs."""
        w, h = self.weights, self.size
        count, length = ids.shape
        both = np.stack([ids.T, ids.T[::-1]], axis=1)  # (step, direction, text)
        both[:, 1] += _CODES
        table = w["read"].reshape(2 * _CODES, 4 * h)
        hidden, cell = (np.zeros((2, count, h), np.float32) for _ in range(2))
        scores = np.zeros((length, count, self.tags), np.float32) + w["bias"]
        gates, more = (np.empty((2, count, 4 * h), np.float32) for _ in range(2))
        for t in range(length):
            np.take(table, both[t], axis=0, out=gates, mode="clip")
            gates += np.matmul(hidden, w["state"], out=more)
            np.tanh(gates, out=gates)
            doors = gates[..., :3 * h] * np.float32(0.5)
            doors += np.float32(0.5)
            before, cell = cell, doors[..., h:2 * h] * cell
            cell += doors[..., :h] * gates[..., 3 * h:]
            bent = np.tanh(cell)
            if keep is not None:
                keep.append((both[t], hidden, before, doors, gates[..., 3 * h:].copy(), bent))
            hidden = doors[..., 2 * h:] * bent
            found = np.matmul(hidden, w["out"])
            scores[t] += found[0]
            scores[length - 1 - t] += found[1]
        return scores

    def scores(self, ids: np.ndarray) -> np.ndarray:
        """What :meth:`_steps` returns, for running only: texts are the last axis, so numpy works on long rows."""
        w, h = self.weights, self.size
        count, length = ids.shape
        # tanh is the only bend: a door is (1 + tanh) / 2, and the halves go into the weights behind it.
        tables = [np.ascontiguousarray(w["read"][d].T) for d in (0, 1)]
        states = [np.ascontiguousarray(w["state"][d].T) * np.float32(0.5) for d in (0, 1)]
        outs = [np.ascontiguousarray(w["out"][d].T) * np.float32(0.5) for d in (0, 1)]
        out = np.empty((length, self.tags, count), np.float32)
        out[:] = w["bias"][:, None]
        steps = np.ascontiguousarray(ids.T)
        gates, more = (np.empty((4 * h, count), np.float32) for _ in range(2))
        for d in (0, 1):
            hidden, cell, part = (np.zeros((h, count), np.float32) for _ in range(3))
            for t in range(length) if d == 0 else range(length - 1, -1, -1):
                np.take(tables[d], steps[t], axis=1, out=gates, mode="clip")
                gates += np.matmul(states[d], hidden, out=more)
                np.tanh(gates, out=gates)
                gates[:3 * h] += np.float32(1)
                cell *= gates[h:2 * h]
                cell += np.multiply(gates[:h], gates[3 * h:], out=part)
                cell *= np.float32(0.5)
                np.multiply(np.tanh(cell, out=part), gates[2 * h:3 * h], out=hidden)
                out[t] += outs[d] @ hidden
        return out.transpose(0, 2, 1)

    def _gradients(self, ids: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        keep: list = []
        scores, w, h = self._steps(ids, keep).astype(np.float64), self.weights, self.size
        length, count, moves = len(scores), len(ids), w["moves"].astype(np.float64)
        ahead, behind = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, length):
            ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + moves, 1)
            back = length - 1 - t
            behind[back] = _log_sum(moves + (scores[back + 1] + behind[back + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)
        slope = np.exp(ahead + behind - total[:, None])
        pairs = np.exp(ahead[:-1, :, :, None] + moves + (scores + behind)[1:, :, None, :] - total[:, None, None]).sum((0, 1))
        gold, rows = tags.T, np.arange(count)
        loss = (total - scores[np.arange(length)[:, None], rows, gold].sum(0) - moves[gold[:-1], gold[1:]].sum(0)).mean()
        slope[np.arange(length)[:, None], rows, gold] -= 1
        np.subtract.at(pairs, (gold[:-1], gold[1:]), 1)
        slope = (slope / count).astype(np.float32)
        out = {k: np.zeros_like(v) for k, v in w.items()}
        out["moves"], out["bias"] = (pairs / count).astype(np.float32), slope.sum((0, 1))
        d_hidden, d_cell = (np.zeros((2, count, h), np.float32) for _ in range(2))
        table = out["read"].reshape(2 * _CODES, 4 * h)
        for t in range(length - 1, -1, -1):
            read, hidden, before, doors, new, bent = keep[t]
            here = np.stack([slope[t], slope[length - 1 - t]])
            out["out"] += np.matmul((doors[..., 2 * h:] * bent).transpose(0, 2, 1), here)
            d_hidden += np.matmul(here, w["out"].transpose(0, 2, 1))
            d_cell += d_hidden * doors[..., 2 * h:] * (1 - bent * bent)
            d_doors = np.concatenate([d_cell * new, d_cell * before, d_hidden * bent], axis=2)
            d_gates = np.concatenate([d_doors * 2 * doors * (1 - doors), d_cell * doors[..., :h] * (1 - new * new)], axis=2)
            np.add.at(table, read, d_gates)
            out["state"] += np.matmul(hidden.transpose(0, 2, 1), d_gates)
            d_hidden, d_cell = np.matmul(d_gates, w["state"].transpose(0, 2, 1)), d_cell * doors[..., h:2 * h]
        return float(loss), out

    def train(self, ids: np.ndarray, tags: np.ndarray, steps: int = 400, batch: int = 64, rate: float = 0.02) -> float:
        """Fit to windows of equal length (Adam); returns the mean loss of the last steps."""
        draw, losses = np.random.default_rng(self.seed), []
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            some = draw.integers(0, len(ids), batch)
            loss, slopes = self._gradients(ids[some], tags[some])
            losses.append(loss)
            pace = rate * min(1, 2 * (1 - step / (steps + 1)))
            for k, g in slopes.items():
                g = np.clip(g, -1, 1)
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                self.weights[k] -= (pace * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
                                    ).astype(np.float32)
        return float(np.mean(losses[-20:]))

    def decode(self, scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The best tags of texts whose ``scores`` (characters, tags) lie end to end, cut at ``offsets``.

        Where no other tag can make up for its lower score by any transition, tag 0 is certain. The
        stretches between such places are decoded exactly, all side by side.
        """
        moves, out = self.weights["moves"], np.zeros(len(scores), np.int8)
        into, back = (moves[:, 1:] - moves[:, :1]).max(axis=0), (moves[1:] - moves[0]).max(axis=1)
        busy = scores[:, 1:].max(axis=1, initial=-np.inf) + (np.maximum(into, 0) + np.maximum(back, 0)).max() >= scores[:, 0]
        edge = np.zeros(len(scores) + 1, bool)
        edge[offsets] = True
        begins = np.flatnonzero(busy & (edge[:-1] | ~np.concatenate([[False], busy[:-1]])))
        ends = np.flatnonzero(busy & (edge[1:] | ~np.append(busy[1:], False))) + 1
        order = np.argsort(begins - ends, kind="stable")  # longest first: those that go on are always the first ones
        begins, ends = begins[order], ends[order]
        if not len(begins):
            return out
        lengths = ends - begins
        going = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")
        best = scores[begins] + np.where(edge[begins][:, None], 0, moves[0])
        came = []
        for t in range(1, lengths[0]):
            ways = best[:going[t], :, None] + moves
            came.append(ways.argmax(axis=1).astype(np.int8))
            best[:going[t]] = ways.max(axis=1) + scores[begins[:going[t]] + t]
        tag = (best + np.where(edge[ends][:, None], 0, moves[:, 0])).argmax(axis=1)
        for t in range(lengths[0] - 1, -1, -1):
            out[begins[:going[t]] + t] = tag[:going[t]]
            if t:
                tag[:going[t]] = came[t - 1][np.arange(going[t]), tag[:going[t]]]
        return out

    def tag(self, texts: list[str]) -> list[np.ndarray]:
        """A tag for every character of every text."""
        step = WINDOW - 2 * MARGIN
        all_codes = [codes(t) for t in texts]
        counts = [max(1, -(-(len(c) - 2 * MARGIN) // step)) if len(c) else 0 for c in all_codes]
        offsets = np.concatenate([[0], np.cumsum([len(c) for c in all_codes])]).astype(np.int64)
        ids = np.zeros((sum(counts), WINDOW), np.int64)
        places = []
        for own, count, start in zip(all_codes, counts, offsets):
            for k in range(count):
                part = own[k * step:k * step + WINDOW]
                ids[len(places), :len(part)] = part
                places.append((start + k * step, MARGIN if k else 0, len(part)))
        merged = np.empty((offsets[-1], self.tags), np.float32)
        for at in range(0, len(ids), 1024):
            scores = self.scores(ids[at:at + 1024])
            for row, (start, begin, size) in enumerate(places[at:at + 1024]):
                merged[start + begin:start + size] = scores[begin:size, row]
        return np.split(self.decode(merged, offsets), offsets[1:-1]) if texts else []

"""Subword ids of whole texts with the ``tokenizers`` library, each distinct word merged once.

For vocabularies that lower-case a text and cut it into words by a pattern, the
ids of a text are those of its words in a row, and none crosses white space. The pattern comes from the
vocabulary file, the merges from the library's model, and a bounded table of
words already merged makes most of a text a lookup. Texts with characters on
which Unicode versions or normal forms could matter, or with the strings of
special tokens, go through the library as a whole, as do all texts for
vocabularies of another kind.
"""

from __future__ import annotations

import itertools
import json
import os

import numpy as np
import pyarrow as pa
import regex

_TABLE = 1 << 19
_UNUSUAL = regex.compile(r"[^\t-\r\x20-\x7E\xA1-ɏ]|<\|")


class _ByteNames(dict):
    """How the vocabulary writes a character's bytes, for ``str.translate``."""

    def __missing__(self, code: int) -> str:
        from tokenizers.pre_tokenizers import ByteLevel

        self[code] = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))[0][0]
        return self[code]


class SubwordEncoder:
    """Encodes texts with the vocabulary file at ``path``; one encoder per process and path."""

    _made: dict[str, "SubwordEncoder"] = {}

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.names, self.words = self.tokenizer.model, _ByteNames(), self._pattern()
        self._clear()

    @classmethod
    def at(cls, path: str) -> "SubwordEncoder":
        if path not in cls._made:
            cls._made[path] = cls(path)
        return cls._made[path]

    def _pattern(self) -> regex.Pattern | None:
        """The word pattern of a lower-casing vocabulary that drops what lies between words, else None."""
        parts = json.loads(self.tokenizer.to_str())
        norm = [x["type"] for x in (parts["normalizer"] or {}).get("normalizers", [])]
        cuts = (parts["pre_tokenizer"] or {}).get("pretokenizers", [])
        if norm != ["NFC", "Replace", "Lowercase"] or [x["type"] for x in cuts] != ["Split", "ByteLevel"]:
            return None
        plain = cuts[0]["behavior"] == "Removed" and cuts[0]["invert"] and not (
            cuts[1]["use_regex"] or cuts[1]["add_prefix_space"])
        return regex.compile(cuts[0]["pattern"]["Regex"]) if plain else None

    def _clear(self) -> None:
        self.places: dict[str, int] = {}
        self.merged: dict[str, list[int]] = {}
        self.ids, self.starts, self.used = np.empty(1 << 16, np.uint32), np.zeros(_TABLE + 1, np.int64), 0
        self.uses = np.zeros(_TABLE, np.int64)

    def _forget_rare(self) -> None:
        """Keep the half of the table that texts used most, so that words seen once don't push out the others."""
        kept = np.sort(np.argsort(-self.uses[:len(self.places)], kind="stable")[:_TABLE // 2])
        names, old, starts, uses = list(self.places), self.ids, self.starts, self.uses
        self._clear()
        sizes = starts[kept + 1] - starts[kept]
        ends = np.cumsum(sizes)
        ids = old[np.arange(sizes.sum()) + np.repeat(starts[kept] - ends + sizes, sizes)]
        self.ids, self.used = np.concatenate([ids, self.ids]), len(ids)
        self.starts[1:len(kept) + 1] = ends
        self.uses[:len(kept)] = uses[kept] // 2
        self.places = {names[k]: place for place, k in enumerate(kept.tolist())}

    def _merge(self, word: str, keep: bool = True) -> list[int]:
        ids = self.merged.get(word)
        if ids is None:
            plain = word if word.isascii() else word.translate(self.names)
            ids = [x.id for x in self.model.tokenize(plain)]
            if keep:
                self.merged[word] = ids
        return ids

    def _piece(self, piece: str) -> list[int]:
        """Ids of a text without white space. A run of letters is one word, which the table of pieces holds already."""
        if piece.isalpha():
            return self._merge(piece, keep=False)
        if piece[-1:] in (".", ",") and piece[:-1].isalpha():
            return self._merge(piece[:-1]) + self._merge(piece[-1])
        return [i for word in self.words.findall(piece) for i in self._merge(word)]

    def _learn(self, pieces: list[str]) -> None:
        for at in range(0, len(pieces), 4096):
            some = pieces[at:at + 4096]
            found = [self._piece(x) for x in some]
            ends = self.used + np.cumsum([len(x) for x in found])
            while ends[-1] > len(self.ids):
                self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
            self.ids[self.used:ends[-1]] = list(itertools.chain.from_iterable(found))
            known = len(self.places)
            while known + len(some) >= len(self.starts):  # one call's texts can have more pieces than the table
                self.starts = np.concatenate([self.starts, np.zeros_like(self.starts)])
                self.uses = np.concatenate([self.uses, np.zeros_like(self.starts)])
            self.starts[known + 1:known + 1 + len(some)] = ends
            self.used = int(ends[-1])
            self.places.update(zip(some, range(known, known + len(some))))

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _looked_up(self, pieces: list[str], counts: list[int]) -> list[np.ndarray]:
        """Ids of texts from their pieces; ``counts`` has the number of pieces of each text."""
        distinct = set(pieces)
        new = distinct.difference(self.places)
        if len(self.places) + len(new) > _TABLE:
            self._forget_rare()
            new = distinct.difference(self.places)
        self._learn(sorted(new))
        at = np.fromiter(map(self.places.__getitem__, pieces), np.int64, len(pieces))
        self.uses[:len(self.places)] += np.bincount(at, minlength=len(self.places))
        sizes = self.starts[at + 1] - self.starts[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(self.starts[at] - ends[:-1], sizes)]
        return np.split(ids, ends[np.cumsum(counts)[:-1]])

    def encode(self, texts: pa.Array, end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row and each text's offsets in them; ``end`` is appended to every text.

        A null text counts as empty. Give some megabytes of text at a time.
        """
        found: list[np.ndarray | None] = []
        pieces, counts, places = [], [], []
        for text in texts.to_pylist():
            text = text or ""
            own = text.lower().split() if self.words and not _UNUSUAL.search(text) else None
            if own is None or len(own) > _TABLE // 2:
                found.append(self._whole(text))
            else:
                places.append(len(found))
                pieces += own
                counts.append(len(own))
                found.append(None)
        for k, ids in zip(places, self._looked_up(pieces, counts) if counts else []):
            found[k] = ids
        if end is not None:
            mark = np.array([end], np.uint32)
            found = [x for ids in found for x in (ids, mark)]
        sizes = np.array([len(x) for x in found], np.int64)
        if end is not None:
            sizes = sizes[::2] + 1
        return (np.concatenate(found) if found else np.empty(0, np.uint32)), np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)

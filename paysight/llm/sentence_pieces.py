"""SentencePiece encoding that keeps, for every piece, the bytes of the original text it stands for.

A text is normalised first: at every position the longest entry of the model's
compiled character map is replaced, white space is prefixed, collapsed or
stripped as the model says, and each run of the result records where in the
source it comes from. The model then cuts the normalised text into pieces. It
does so word by word, each distinct word of a batch once, because no piece
reaches over the end of a word; :class:`PieceEncoder` checks this and takes
whole texts otherwise. Piece boundaries are carried back through the recorded
runs, so that the spans of a text's pieces tile it from end to end.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.llm.words import slices

MARK = "▁"  # stands for a space in pieces

# Fields of a serialized model: the normaliser and its settings, as (number, default).
_NORMALISER = 3
_MAP, _PREFIX, _COLLAPSE = (2, b""), (3, 1), (4, 1)
# Appended to a model, this normaliser takes the place of its own: no map, no prefix, no white space removed.
_PLAIN = bytes([_NORMALISER << 3 | 2, 8, 2 << 3 | 2, 0, 3 << 3, 0, 4 << 3, 0, 5 << 3, 1])


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Numbers and values of a serialized message's fields."""
    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            value |= (message[at] & 127) << shift
            at, shift = at + 1, shift + 7
            if message[at - 1] < 128:
                return value

    at = 0
    while at < len(message):
        tag = number()
        if tag & 7 == 0:
            yield tag >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(tag & 7) or number()
            yield tag >> 3, message[at:at + size]
            at += size


class CharacterMap:
    """Replacements by longest prefix, read from a model's compiled map.

    The map is a double-array trie over UTF-8 bytes whose leaves point to
    replacements ended by a zero byte.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size:]
        self._begins: dict[str, bool] = {}

    def _walk(self, key: bytes) -> tuple[int, int, int]:
        """Bytes of ``key`` found in the trie, length of the longest entry among them (0: none), and its value."""
        if not self.units:
            return 0, 0, 0
        at, longest, value = self._below(0, self.units[0]), 0, 0
        for k, byte in enumerate(key):
            at ^= byte
            unit = self.units[at]
            if unit & 0x800000FF != byte:
                return k, longest, value
            at = self._below(at, unit)
            if unit >> 8 & 1:
                longest, value = k + 1, self.units[at] & 0x7FFFFFFF
        return len(key), longest, value

    @staticmethod
    def _below(at: int, unit: int) -> int:
        return at ^ unit >> 10 << ((unit & 512) >> 6)

    def begins(self, char: str) -> bool:
        """Whether some entry begins with ``char``."""
        if char not in self._begins:
            key = char.encode()
            self._begins[char] = self._walk(key)[0] == len(key)
        return self._begins[char]

    def longest(self, text: str, at: int) -> tuple[int, str] | None:
        """Characters of the longest entry at ``text[at:]``, and what replaces them."""
        key = text[at:at + 64].encode()
        _, size, value = self._walk(key)
        if not size:
            return None
        return len(key[:size].decode()), self.replacements[value:self.replacements.index(0, value)].decode()


class Normaliser:
    """Turns texts into what the model's pieces are cut from, with the source of every run.

    White space in the result is written as plain spaces.
    """

    def __init__(self, model: bytes):
        spec = dict(_fields(b"".join(v for k, v in _fields(model) if k == _NORMALISER)))
        self.map = CharacterMap(spec.get(*_MAP)) if spec.get(*_MAP) else None
        self.prefix, self.collapse = bool(spec.get(*_PREFIX)), bool(spec.get(*_COLLAPSE))

    def _edits(self, text: str) -> Iterator[tuple[int, int, str]]:
        """Places in ``text`` that are replaced: begin, end and replacement, in order."""
        odd = {c for c in set(text) if c == MARK or self.collapse and c == " " or self.map and self.map.begins(c)}
        upto = 0
        for found in re.finditer(f"[{re.escape(''.join(odd))}]", text) if odd else ():
            at = found.start()
            if at < upto:
                continue
            size, new = self.map and self.map.longest(text, at) or (1, text[at])
            upto = at + size
            yield at, upto, new.replace(MARK, " ")

    def __call__(self, text: str) -> tuple[str, list[tuple[int, int, int]]]:
        """The normalised text, and its runs as (first byte in it, first byte in the source, bytes copied).

        Bytes of a run beyond those copied stand for the source byte where the copy ends.
        """
        parts: list[str] = []
        runs: list[tuple[int, int, int]] = []
        size = source = at = 0
        ended = self.collapse  # on a space that swallows further ones

        def add(part: str, copied: bool) -> None:
            nonlocal size
            length = len(part) if part.isascii() else len(part.encode())
            runs.append((size, source, length if copied else 0))
            parts.append(part)
            size += length

        if text and self.prefix and not self.collapse:
            add(" ", False)
        for begin, end, new in self._edits(text):
            if begin > at:
                add(text[at:begin], True)
                source += runs[-1][2]
                ended = False
            if ended:
                new = new.lstrip(" ")
            if new:
                add(new, new == text[begin:end])
                ended = self.collapse and new.endswith(" ")
            source, at = source + len(text[begin:end].encode()), end
        if at < len(text):
            add(text[at:], True)
            source += runs[-1][2]
        if self.collapse:
            whole = "".join(parts)
            kept = whole.rstrip(" ")
            parts, size = [kept], size - len(whole) + len(kept)
            if kept and self.prefix:
                first = runs[0][1]
                runs = [(0, first, 0), *((a + 1, b, c) for a, b, c in runs if a < size)]
                parts, size = [" ", kept], size + 1
        runs.append((size, source, 0))
        return "".join(parts), runs


class PieceEncoder:
    """Encodes and decodes with one model file."""

    def __init__(self, path: str):
        model = Path(path).read_bytes()
        self.normalise = Normaliser(model)
        self.whole = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.cutter = sentencepiece.SentencePieceProcessor(model_proto=model + _PLAIN)
        pieces = [self.whole.id_to_piece(k) for k in range(self.whole.get_piece_size())]
        # Bytes of each piece in a normalised text; a byte piece stands for one.
        self.lengths = np.array([1 if self.whole.is_byte(k) else len(p.replace(MARK, " ").encode())
                                 for k, p in enumerate(pieces)], np.int64)
        apart = not any(" " in p.replace(MARK, " ").lstrip(" ") for p in pieces)
        self.words = re.compile(" *[^ ]+| +" if apart else "(?s).+").findall

    @classmethod
    @functools.lru_cache(maxsize=2)
    def at(cls, path: str) -> PieceEncoder:
        return cls(path)

    def _cut(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the distinct ``words`` end to end, the bytes that each stands for, and where each word begins."""
        texts = words.to_pylist()
        found = self.cutter.encode(texts, num_threads=1)
        starts = np.concatenate([[0], np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))])
        ids = np.fromiter(itertools.chain.from_iterable(found), np.int32, starts[-1])
        sizes = self.lengths[ids]
        unknown = self.whole.unk_id()
        for k in np.unique(np.searchsorted(starts, np.flatnonzero(ids == unknown), "right") - 1):
            ends = [b for _, b in self.cutter.encode_as_offset_mapping(texts[k])["offsets"]]
            bytes_to = [len(texts[k][:b].encode()) for b in ends]
            sizes[starts[k]:starts[k + 1]] = np.diff([0, *bytes_to])
        return ids, sizes, starts

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts end to end, the source bytes where each piece begins and ends, and each text's offsets."""
        plain, runs = zip(*(self.normalise(t or "") for t in texts))
        words = [self.words(t) for t in plain]
        flat = pa.array(itertools.chain.from_iterable(words), pa.large_string()).dictionary_encode()
        ids, sizes, starts = self._cut(flat.dictionary)
        which = flat.indices.to_numpy()
        counts = np.diff(starts)[which]
        ends = np.cumsum(counts)
        place = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[which] - (ends - counts), counts)
        ids, stops = ids[place], np.cumsum(sizes[place])
        offsets = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum([len(w) for w in words])])]

        # All texts' runs on one line: each text begins where the normalised bytes before it end.
        line = np.concatenate([[0], stops])[offsets]
        first, source, copied = np.array(list(itertools.chain.from_iterable(runs)), np.int64).T
        first = first + np.repeat(line[:-1], [len(r) for r in runs])

        def back(at: np.ndarray, side: str) -> np.ndarray:
            k = np.searchsorted(first, at, side) - 1
            return source[k] + np.minimum(at - first[k], copied[k])

        begins = back(stops - sizes[place], "right")
        # A text's last piece ends at the text's own last run, not at the first one of the next.
        finish = np.empty(len(stops), np.int64)
        finish[:-1] = begins[1:]
        last = np.cumsum([len(r) for r in runs]) - 1
        some = offsets[1:] > offsets[:-1]
        finish[offsets[1:][some] - 1] = source[last[some]]
        return ids, begins, finish, offsets


def encoded(docs: DataFrame, model: str) -> DataFrame:
    """``(doc_id, ids, begins, ends)`` for every row of ``docs(doc_id, text, ...)``, as the model file ``model`` encodes it.

    Piece ``k`` has id ``ids[k]`` and stands for the UTF-8 bytes ``begins[k]`` to
    ``ends[k]`` (exclusive) of the text; a piece for a byte stands for that byte. No
    begin or end ids are added. A null or empty text has empty arrays. Repeated
    rows are encoded each, a null ``doc_id`` stays null, and further columns
    are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.at(model)
        for batch in batches:
            for piece in slices(batch, "text", 2 << 20):
                ids, begins, ends, offsets = encoder.encode(piece["text"].to_pylist())
                at = pa.array(offsets, pa.int32())
                yield pa.record_batch([piece["doc_id"], *(pa.ListArray.from_arrays(at, pa.array(x, pa.int32()))
                                                          for x in (ids, begins, ends))],
                                      ["doc_id", "ids", "begins", "ends"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, ids array<int>, begins array<int>, ends array<int>")


def decoded(pieces: DataFrame, model: str) -> DataFrame:
    """``pieces(doc_id, ids, ...)`` as ``(doc_id, ids, text)``: the text that the ids decode to, empty for null or no ids."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = PieceEncoder.at(model).whole
        for batch in batches:
            for at in range(0, len(batch), 512):
                piece = batch.slice(at, 512)
                sizes = pc.fill_null(piece["ids"].value_lengths(), 0).to_numpy(zero_copy_only=False)
                cells = np.split(piece["ids"].flatten().to_numpy(), np.cumsum(sizes)[:-1])
                texts = [whole.decode(ids) if len(ids) else "" for ids in cells]
                yield piece.append_column("text", pa.array(texts, pa.string()))

    return pieces.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def run_sentence_pieces(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Encode all documents under ``folder`` and decode them again: length and digests of ids and text."""
    model = model or model_path()
    found = decoded(encoded(spark.read.parquet(f"{folder}/documents.parquet"), model), model)
    ids = F.coalesce("ids", F.array().cast("array<int>"))
    return found.select("doc_id", F.size(ids).cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(",", ids.cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))

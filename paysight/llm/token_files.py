"""Token ids of a corpus in compact files: patched frame-of-reference blocks.

A file holds the ids of a run of documents in blocks of 256. Each block stores
its smallest id, and what the others lie above it in a bit width that fits most
of them (a percentile); the few that need more bits are listed with their
places. The footer has the documents' ids and lengths and the start of every
block, so that any document can be read without the rest.

Layout, little-endian: blocks; ``block starts u64``, ``doc ids i64``, ``lengths
u64``; then ``blocks, documents, ids u64`` and the mark ``PFOR0001``. A block is
``minimum u32, width u8, exceptions u16``, the packed differences, the
exceptions' places as ``u8`` and their differences as ``u32``.
"""

from __future__ import annotations

import itertools
import os
import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysight.llm.storage import WorkFolder, file_system, new_file
from paysight.llm.subwords import SubwordEncoder
from paysight.llm.words import slices

BLOCK = 256
MARK = b"PFOR0001"
_GROUP = 1024 * BLOCK


def pack_blocks(ids: np.ndarray, percentile: float = 90) -> tuple[bytes, np.ndarray]:
    """Blocks of ``ids`` (the last one is filled up with its last id) and each block's length in bytes."""
    if len(ids) % BLOCK:
        ids = np.concatenate([ids, np.full(-len(ids) % BLOCK, ids[-1], np.uint32)])
    rows = ids.reshape(-1, BLOCK).astype(np.uint32)
    least = rows.min(axis=1)
    above = rows - least[:, None]
    usual = np.partition(above, int(BLOCK * percentile / 100) - 1, axis=1)[:, int(BLOCK * percentile / 100) - 1]
    widths = np.ceil(np.log2(usual.astype(np.float64) + 1)).astype(np.uint8)
    out: list[bytes] = [b""] * len(rows)
    for width in np.unique(widths):
        which = np.flatnonzero(widths == width)
        part = above[which]
        odd = part >> np.uint32(width) > 0 if width < 32 else np.zeros(part.shape, bool)
        bits = np.unpackbits(part.astype("<u4").view(np.uint8).reshape(len(which), BLOCK, 4), axis=2, bitorder="little")
        packed = np.packbits(bits[:, :, :width].reshape(len(which), -1), axis=1, bitorder="little")
        for k, block in enumerate(which):
            places = np.flatnonzero(odd[k])
            out[block] = (int(least[block]).to_bytes(4, "little") + bytes([width]) + len(places).to_bytes(2, "little")
                          + packed[k].tobytes() + places.astype(np.uint8).tobytes() + part[k, places].astype("<u4").tobytes())
    return b"".join(out), np.array([len(x) for x in out], np.uint64)


def unpack_blocks(data: bytes, starts: np.ndarray) -> np.ndarray:
    """The ids of the blocks that begin at ``starts`` in ``data``."""
    raw = np.frombuffer(data, np.uint8)
    starts = starts.astype(np.int64)
    heads = raw[starts[:, None] + np.arange(7)]
    least = heads[:, :4].copy().view("<u4")[:, 0]
    widths, odd = heads[:, 4], heads[:, 5:7].copy().view("<u2")[:, 0]
    rows = np.empty((len(starts), BLOCK), np.uint32)
    for width in np.unique(widths):
        which = np.flatnonzero(widths == width)
        size = BLOCK * int(width) // 8
        packed = raw[starts[which][:, None] + 7 + np.arange(size)]
        bits = np.zeros((len(which), BLOCK, 32), np.uint8)
        if width:
            bits[:, :, :width] = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(which), BLOCK, width)
        rows[which] = np.packbits(bits, axis=2, bitorder="little").view("<u4")[:, :, 0]
    for k in np.flatnonzero(odd):
        at = starts[k] + 7 + BLOCK * int(widths[k]) // 8
        rows[k, raw[at:at + odd[k]]] = raw[at + odd[k]:at + 5 * int(odd[k])].copy().view("<u4")
    return (rows + least[:, None]).reshape(-1)


class TokenFileWriter:
    """Writes one file; only some blocks are in memory at a time."""

    def __init__(self, out):
        self.out, self.rest, self.position = out, np.empty(0, np.uint32), 0
        self.starts: list[np.ndarray] = []
        self.docs: list[np.ndarray] = []
        self.lengths: list[np.ndarray] = []

    def add(self, docs: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> None:
        self.docs.append(docs)
        self.lengths.append(np.diff(offsets))
        self.rest = np.concatenate([self.rest, ids])
        whole = len(self.rest) // _GROUP * _GROUP
        for at in range(0, whole, _GROUP):
            self._write(self.rest[at:at + _GROUP])
        self.rest = self.rest[whole:]

    def _write(self, ids: np.ndarray) -> None:
        data, lengths = pack_blocks(ids)
        ends = self.position + np.cumsum(lengths)
        self.starts.append(ends - lengths)
        self.position = int(ends[-1])
        self.out.write(data)

    def close(self) -> tuple[int, int]:
        """Write the footer; returns the numbers of documents and ids."""
        if len(self.rest):
            self._write(self.rest)
        starts, docs, lengths = (np.concatenate(x) if x else np.empty(0, int) for x in (self.starts, self.docs, self.lengths))
        total = int(lengths.sum())
        self.out.write(starts.astype("<u8").tobytes() + docs.astype("<i8").tobytes() + lengths.astype("<u8").tobytes()
                       + np.array([len(starts), len(docs), total], "<u8").tobytes() + MARK)
        return len(docs), total


class TokenFile:
    """Reads a file, by document or as a whole in order."""

    def __init__(self, source):
        self.source, size = source, source.size()
        source.seek(size - 32)
        tail = source.read(32)
        if tail[24:] != MARK:
            raise ValueError("not a token file")
        blocks, docs, self.total = (int(x) for x in np.frombuffer(tail[:24], "<u8"))
        self.data_end = size - 32 - 8 * blocks - 16 * docs
        source.seek(self.data_end)
        self.starts = np.append(np.frombuffer(source.read(8 * blocks), "<u8"), np.uint64(self.data_end))
        self.docs = np.frombuffer(source.read(8 * docs), "<i8")
        self.offsets = np.concatenate([[0], np.cumsum(np.frombuffer(source.read(8 * docs), "<u8").astype(np.int64))])

    def ids(self, begin: int, end: int) -> np.ndarray:
        """Ids ``begin`` to ``end`` of the file, from their blocks alone."""
        if begin >= end:
            return np.empty(0, np.uint32)
        one, last = begin // BLOCK, (end - 1) // BLOCK + 1
        self.source.seek(int(self.starts[one]))
        data = self.source.read(int(self.starts[last] - self.starts[one]))
        return unpack_blocks(data, self.starts[one:last] - self.starts[one])[begin - one * BLOCK:end - one * BLOCK]

    def documents(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """``(doc_id, place of the first id, ids)`` in order; about a group of blocks is in memory, or one document."""
        at = 0
        while at < len(self.docs):
            upto = max(at + 1, int(np.searchsorted(self.offsets, self.offsets[at] + _GROUP, "right")) - 1)
            ids = self.ids(int(self.offsets[at]), int(self.offsets[upto]))
            for k in range(at, upto):
                yield int(self.docs[k]), int(self.offsets[k]), ids[self.offsets[k] - self.offsets[at]:self.offsets[k + 1] - self.offsets[at]]
            at = upto


def _writer(folder: str, vocabulary: str, end: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if len(b)), None)
        if first is None:
            return
        encoder, path = SubwordEncoder.at(vocabulary), f"{folder}/{uuid.uuid4().hex}.tokens"
        with new_file(path) as out:
            file = TokenFileWriter(out)
            for batch in itertools.chain([first], batches):
                for piece in slices(batch, "text"):
                    file.add(piece["doc_id"].to_numpy(), *encoder.encode(piece["text"], end))
            docs, ids = file.close()
        yield pa.record_batch([[path], [first["doc_id"][0].as_py()], [docs], [ids]], ["path", "first_doc", "n_docs", "n_ids"])
    return write


def write_token_files(docs: DataFrame, vocabulary: str, end: int = 1, work: WorkFolder | None = None) -> DataFrame:
    """Encode every text of ``docs(doc_id, text, ...)`` and write the ids in ascending order of ``doc_id``.

    Returns the list of files ``(path, first_doc, n_docs, n_ids, start)``, where
    ``start`` counts the ids in all earlier files. A null or empty text has the
    id ``end`` alone. Repeated rows are written as often as they occur; rows
    without ``doc_id`` are left out. An empty table gives no file. A task that
    runs again writes a new file, and the list names the files of finished tasks only.
    """
    work = work or WorkFolder(docs.sparkSession, "token_files")
    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    files = work.keep(ordered.mapInArrow(_writer(f"{work.path}/files", vocabulary, end),
                                         "path string, first_doc long, n_docs long, n_ids long"), "list")
    before = Window.orderBy("first_doc", "path").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).cast("long"))


def read_token_files(files: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every document in the listed files, from the files themselves."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                system, place = file_system(path)
                with system.open_input_file(place) as source:
                    rows = [(doc, start + at, len(ids), zlib.crc32(np.ascontiguousarray(ids, "<u4").tobytes()))
                            for doc, at, ids in TokenFile(source).documents()]
                yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*rows)],
                                      ["doc_id", "start", "n_tokens", "ids_crc32"])

    # The list is tiny, so only a given number of partitions keeps its files in tasks of their own.
    return files.repartition(max(1, files.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def run_token_files(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Write the ids of all documents under ``folder`` and describe every document as read back."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return read_token_files(write_token_files(docs, vocabulary or vocabulary_path()))

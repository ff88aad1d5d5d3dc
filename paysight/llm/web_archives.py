"""WARC archives of web pages in seekable Zstandard bundles.

Records are grouped into frames that are compressed on their own. Behind them
come two frames that decompressors skip: the index of records (identifier,
frame, place in the frame) and, as the footer, the seek table of the public
seekable format with the sizes of all frames. A record is read by one seek and
one small frame. Pages whose payload an earlier page has already are stored as
revisits of it, without the payload.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.llm.storage import WorkFolder, file_system, new_file

# Magic numbers of skippable frames and of the seek table's end.
INDEX_FRAME, SEEK_FRAME, SEEK_END = 0x184D2A5D, 0x184D2A5E, 0x8F92EAB1
_ENTRY = np.dtype([("id", "<i8"), ("frame", "<u4"), ("at", "<u4"), ("size", "<u4")])


@dataclass(frozen=True)
class Rules:
    """``frame`` is the usual number of bytes in a frame, ``revisit`` the least payload that is stored once only."""

    frame: int = 1 << 18
    revisit: int = 100
    level: int = 3
    date: str = "2024-01-01T00:00:00Z"


@dataclass(frozen=True)
class Record:
    page_id: int
    kind: str
    url: str
    digest: str
    length: int
    refers_to: int | None
    payload: bytes


def record_bytes(record: Record, date: str) -> bytes:
    """A WARC 1.1 record. The HTTP head of a revisit keeps the length of the payload that isn't repeated."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {record.length}\r\n\r\n".encode()
    lines = ["WARC/1.1", f"WARC-Type: {record.kind}", f"WARC-Record-ID: <urn:page:{record.page_id}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {' '.join(record.url.split())}", f"WARC-Payload-Digest: sha256:{record.digest}",
             "Content-Type: application/http;msgtype=response"]
    if record.refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{record.refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    lines.append(f"Content-Length: {len(http) + len(record.payload)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http + record.payload + b"\r\n\r\n"


def parse_record(data: bytes) -> Record:
    head, _, body = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = body[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(fields[name].removeprefix("<urn:page:").removesuffix(">")) if name in fields else None
    return Record(number("WARC-Record-ID"), fields["WARC-Type"], fields["WARC-Target-URI"],
                  fields["WARC-Payload-Digest"].removeprefix("sha256:"), int(http.rpartition(b": ")[2]),
                  number("WARC-Refers-To"), payload)


class ArchiveWriter:
    """Writes one bundle, a frame at a time."""

    def __init__(self, out, rules: Rules):
        self.out, self.rules, self.press = out, rules, zstandard.ZstdCompressor(level=rules.level)
        self.open: list[bytes] = []
        self.size, self.frames, self.entries = 0, [], []

    def add(self, record: Record) -> None:
        data = record_bytes(record, self.rules.date)
        self.entries.append((record.page_id, len(self.frames), self.size, len(data)))
        self.open.append(data)
        self.size += len(data)
        if self.size >= self.rules.frame:
            self._end_frame()

    def _end_frame(self) -> None:
        packed = self.press.compress(b"".join(self.open))
        self.out.write(packed)
        self.frames.append((len(packed), self.size))
        self.open, self.size = [], 0

    def _skipped(self, magic: int, data: bytes) -> int:
        self.out.write(magic.to_bytes(4, "little") + len(data).to_bytes(4, "little") + data)
        return len(data) + 8

    def close(self) -> int:
        """End the bundle; returns its number of records."""
        if self.open:
            self._end_frame()
        index = np.sort(np.array(self.entries, _ENTRY), order="id", kind="stable").tobytes()
        self.frames.append((self._skipped(INDEX_FRAME, index), 0))
        table = np.array(self.frames, "<u4").tobytes()
        self._skipped(SEEK_FRAME, table + len(self.frames).to_bytes(4, "little") + b"\0" + SEEK_END.to_bytes(4, "little"))
        return len(self.entries)


class Archive:
    """Reads a bundle: single records by identifier, or all in order."""

    def __init__(self, source):
        self.source, size = source, source.size()
        source.seek(size - 9)
        end = source.read(9)
        if int.from_bytes(end[5:], "little") != SEEK_END:
            raise ValueError("not a seekable Zstandard file")
        count = int.from_bytes(end[:4], "little")
        source.seek(size - 9 - 8 * count)
        self.frames = np.frombuffer(source.read(8 * count), "<u4").reshape(-1, 2)
        self.starts = np.concatenate([[0], np.cumsum(self.frames[:, 0].astype(np.int64))])
        source.seek(int(self.starts[-2]) + 8)
        self.index = np.frombuffer(source.read(int(self.frames[-1, 0]) - 8), _ENTRY)

    def frame(self, number: int) -> bytes:
        self.source.seek(int(self.starts[number]))
        return zstandard.ZstdDecompressor().decompress(self.source.read(int(self.frames[number, 0])))

    def record(self, page_id: int) -> Record:
        """The record of a page, from its frame alone."""
        entry = self.index[np.searchsorted(self.index["id"], page_id)]
        if entry["id"] != page_id:
            raise KeyError(page_id)
        return parse_record(self.frame(entry["frame"])[entry["at"]:entry["at"] + entry["size"]])

    def records(self) -> Iterator[Record]:
        entries = np.sort(self.index, order=["frame", "at"])
        for number in range(len(self.frames) - 1):
            data = self.frame(number)
            for entry in entries[slice(*np.searchsorted(entries["frame"], [number, number + 1]))]:
                yield parse_record(data[entry["at"]:entry["at"] + entry["size"]])


def _writer(folder: str, rules: Rules) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, archive = f"{folder}/{uuid.uuid4().hex}.warc.zst", None
        with new_file(path) as out:
            archive = ArchiveWriter(out, rules)
            for batch in batches:
                for k in range(len(batch)):
                    page, url, html, digest, first = (batch[c][k].as_py() for c in ("page_id", "url", "html", "digest", "first"))
                    payload, again = html.encode(), first is not None and page > first
                    archive.add(Record(page, "revisit" if again else "response", url, digest, len(payload),
                                       first if again else None, b"" if again else payload))
            count = archive.close()
        yield pa.record_batch([[path], [count]], ["path", "n_records"])
    return write


def write_archives(pages: DataFrame, rules: Rules = Rules(), work: WorkFolder | None = None) -> DataFrame:
    """Write a record for every row of ``pages(page_id, url, html, ...)``; returns the files ``(path, n_records)``.

    Of pages with equal payloads of at least ``rules.revisit`` bytes the smallest
    ``page_id`` is a response and larger ones revisit it. Null html or url counts
    as empty; rows without ``page_id`` are left out; repeated rows give a record
    each. A task that runs again writes a new file, and the list names the files
    of finished tasks only.
    """
    work = work or WorkFolder(pages.sparkSession, "web_archives")
    html = F.coalesce("html", F.lit(""))
    rows = pages.filter("page_id is not null").select(
        F.col("page_id").cast("long").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"), html.alias("html"),
        F.sha2(html.cast("binary"), 256).alias("digest"))
    firsts = (rows.filter(F.octet_length("html") >= rules.revisit).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n"))
    known = rows.join(firsts, "digest", "left").select("page_id", "url", "html", "digest", "first")
    return work.keep(known.mapInArrow(_writer(f"{work.path}/files", rules), "path string, n_records long"), "list")


def read_archives(files: DataFrame) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to, url)`` of every record in the listed files.

    The digest of a response is computed from the payload read, that of a revisit is what its record states.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string()]
        for batch in batches:
            for path in batch["path"].to_pylist():
                system, place = file_system(path)
                with system.open_input_file(place) as source:
                    rows = [(r.page_id, r.length if r.kind == "revisit" else len(r.payload),
                             r.digest if r.kind == "revisit" else hashlib.sha256(r.payload).hexdigest(),
                             r.kind, r.refers_to, r.url) for r in Archive(source).records()]
                columns = list(zip(*rows)) or [[]] * len(names)
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    # The list is tiny, so only a given number of partitions keeps its files in tasks of their own.
    return files.repartition(max(1, files.count())).mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string")


def run_web_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages under ``folder`` and describe every record as read back."""
    return read_archives(write_archives(spark.read.parquet(f"{folder}/pages.parquet")))

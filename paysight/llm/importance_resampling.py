"""Draw documents that resemble a target corpus, by importance of hashed word runs.

Every run of one or two words is a feature, and its CRC-32 puts it in one of some
thousand buckets. A bucket's gain is how much more frequent it is in the target
than in the corpus, as a logarithm; a document's weight is the mean gain of its
features. Seeded Gumbel noise on the weights turns a plain top-k into a sample
without replacement whose chances follow the weights.

CRCs are computed for each distinct feature of a batch once: features of equal
length are the rows of a byte matrix, and each step updates all their CRCs by
one column.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.functions.ranking import SortKey, with_rank
from paysight.llm.storage import WorkFolder
from paysight.llm.words import slices, text_bytes

# Lower-case letters, digits and all bytes of other characters make words; anything else separates them.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_INNER = np.zeros(256, bool)
_INNER[48:58] = _INNER[97:123] = _INNER[128:] = True

_CRC = np.arange(256, dtype=np.uint32)
for _ in range(8):
    _CRC = np.where(_CRC & 1, _CRC >> 1 ^ np.uint32(0xEDB88320), _CRC >> 1)

# Features of more bytes are few for each length, so they are hashed one by one.
_LONG = 256


@dataclass(frozen=True)
class Rules:
    """Buckets (up to 65,536), least words of a document to be drawn, and the share of those documents to draw."""

    buckets: int = 10_000
    least_words: int = 20
    percent: int = 25
    seed: int = 7


def crcs(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of each stretch of ``data``."""
    out = np.empty(len(starts), np.uint32)
    order = np.argsort(lengths, kind="stable")
    sizes, at = np.unique(lengths[order], return_index=True)
    for size, which in zip(sizes.tolist(), np.split(order, at[1:])):
        if size > _LONG:
            out[which] = [zlib.crc32(data[s:s + size]) for s in starts[which]]
            continue
        rows = data[starts[which][:, None] + np.arange(size)]
        state = np.full(len(which), 0xFFFFFFFF, np.uint32)
        for column in rows.T:
            state = _CRC[state.astype(np.uint8) ^ column] ^ state >> np.uint32(8)
        out[which] = ~state
    return out


def feature_buckets(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the features of all texts end to end, each text's offsets in them, and its number of words."""
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    inner = np.append(_INNER[data], False)
    begins, ends = inner.copy(), inner.copy()
    begins[1:] &= ~inner[:-1]
    ends[:-1] &= ~inner[1:]
    edges = offsets[1:-1]
    begins[edges] = inner[edges]
    ends[edges[edges > 0] - 1] = inner[edges[edges > 0] - 1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    place = np.searchsorted(starts, offsets)
    words = np.diff(place)
    if not len(starts):
        return np.empty(0, np.uint16), np.zeros(len(texts) + 1, np.int64), words

    # The words again, each followed by one space, so that a run of words is one stretch.
    sizes = stops - starts + 1
    line = np.cumsum(sizes) - sizes
    joined = np.full(line[-1] + sizes[-1], 32, np.uint8)
    joined[np.arange(len(joined)) != np.repeat(line + sizes - 1, sizes)] = data[inner[:-1]]
    bare = np.concatenate([[0], np.cumsum(sizes - 1)])
    one = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(starts), [
        None, pa.py_buffer(bare), pa.py_buffer(np.ascontiguousarray(data[inner[:-1]]))]).dictionary_encode().indices.to_numpy()

    paired = np.ones(len(starts), bool)
    paired[place[1:][words > 0] - 1] = False
    first = np.flatnonzero(paired)
    pairs = pa.array(one[first].astype(np.int64) << 32 | one[first + 1]).dictionary_encode().indices.to_numpy()
    found = np.empty(2 * len(starts), np.uint16)
    for ids, at, size, slots in ((one, np.arange(len(starts)), sizes - 1, 2 * np.arange(len(starts))),
                                 (pairs, first, sizes[first] + sizes[first + 1] - 1, 2 * first + 1)):
        if len(ids):
            example = np.empty(ids.max() + 1, np.int64)
            example[ids] = np.arange(len(ids))
            found[slots] = (crcs(joined, line[at[example]], size[example]) % np.uint32(buckets))[ids]
    kept = np.ones(2 * len(starts), bool)
    kept[1::2] = paired
    features = np.maximum(2 * words - 1, 0)
    return found[kept], np.concatenate([[0], np.cumsum(features)]), words


def _featurer(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text", 4 << 20):
                found, at, words = feature_buckets(piece["text"], buckets)
                cells = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(piece), [
                    None, pa.py_buffer(2 * at), pa.py_buffer(found)])
                yield pa.record_batch([piece["doc_id"], pa.array(words, pa.int64()), cells.cast(pa.binary())],
                                      ["doc_id", "n_words", "features"])
    return read


def _features(docs: DataFrame, buckets: int) -> DataFrame:
    """``(doc_id, n_words, features)``, where ``features`` holds the buckets as 16-bit integers."""
    return docs.mapInArrow(_featurer(buckets), "doc_id long, n_words long, features binary")


def _counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall in each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for cell in batch["features"]:
                total += np.bincount(np.frombuffer(cell.as_buffer(), np.uint16), minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.record_batch([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in (features.select("features").mapInArrow(count, "bucket long, n long")
                .groupBy("bucket").agg(F.sum("n").alias("n")).collect()):
        out[row.bucket] = row.n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, one added to each count."""
    size = len(corpus)
    return np.floor(1000 * np.log((target + 1) * float(corpus.sum() + size)
                                  / ((corpus + 1) * float(target.sum() + size)))).astype(np.int64)


def _weigher(gain: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = [np.frombuffer(cell.as_buffer(), np.uint16) for cell in batch["features"]]
            weights = [int(gain[c].sum()) // len(c) if len(c) else 0 for c in cells]
            yield pa.record_batch([batch["doc_id"], batch["n_words"], pa.array(map(len, cells), pa.int64()),
                                   pa.array(weights, pa.int64())], ["doc_id", "n_words", "n_features", "weight"])
    return weigh


def importance(docs: DataFrame, target: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """``(doc_id, n_words, n_features, weight, score, rank)`` for every row of ``docs(doc_id, text, ...)``.

    ``target(text, ...)`` is the corpus to resemble. ``rank`` counts the drawn
    documents from 1 by falling score, then ``doc_id``, and is null for all others. A null or
    empty text has no features and weight 0. Rows without ``doc_id`` have no
    score and aren't drawn; repeated rows share a rank, and the next one leaves
    a gap. An empty table gives an empty result, and an empty target
    weighs buckets by their rarity alone. Further columns are ignored.
    """
    if not 0 < rules.buckets <= 1 << 16:
        raise ValueError("buckets must lie between 1 and 65536")
    work = WorkFolder(docs.sparkSession, "importance_resampling")
    features = work.keep(_features(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), rules.buckets), "features")
    aim = _features(target.select(F.lit(0).cast("long").alias("doc_id"), "text"), rules.buckets)
    gain = gains(_counts(features, rules.buckets), _counts(aim, rules.buckets))

    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{rules.seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / 4294967296)))
    scored = work.keep(features.mapInArrow(_weigher(gain), "doc_id long, n_words long, n_features long, weight long")
                       .withColumn("score", (F.col("weight") + noise).cast("long")), "scored")
    work.drop("features")

    eligible = scored.filter((F.col("n_words") >= rules.least_words) & F.col("doc_id").isNotNull()).select("score", "doc_id")
    number = eligible.count() * rules.percent // 100
    ranks = (with_rank(eligible, [SortKey("score", descending=True), SortKey("doc_id")]).filter(F.col("rank") <= number)
             .select(F.col("doc_id").alias("_drawn"), "rank").distinct())
    return scored.join(ranks, F.col("doc_id") == F.col("_drawn"), "left").drop("_drawn")


def resample(docs: DataFrame, target: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The rows of ``docs`` that :func:`importance` draws, all columns."""
    drawn = importance(docs, target, rules).filter("rank is not null").select(F.col("doc_id").alias("_drawn")).distinct()
    return docs.join(drawn, docs["doc_id"] == drawn["_drawn"], "left_semi")


def run_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Importance of all documents under ``folder`` for resembling the benchmark texts, and the sample drawn by it."""
    found = importance(*(spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark")))
    return found.select("doc_id", "n_features", "weight", "score", "rank")

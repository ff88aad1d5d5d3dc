"""Text quality by nearest-neighbour voting in a latent semantic space.

The terms of a text are the runs of three characters by kind (small letter,
capital, digit, white space, line end, single punctuation marks, other), and
marks for words and lines that the text has already used. Latent semantic
analysis of a labelled sample gives a small vector for each text. The vectors
of the sample go to every task, and each document asks its nearest ones by
exact cosine products, blocks of documents at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.llm.words import slices, text_bytes, word_hashes

_KINDS = 16
_TERMS = _KINDS ** 3 + 20
_KIND = np.full(256, 15, np.uint16)
_KIND[97:123], _KIND[65:91], _KIND[48:58], _KIND[128:] = 0, 1, 2, 0
_KIND[[0x20, 0x09, 0x0A]] = [3, 3, 4]
for _n, _marks in enumerate((b".", b",", b"!?", b"|", b"*#%$&@", b":;", b"'\"`", b"-_=~", b"()[]{}", b"<>/\\"), 5):
    _KIND[list(_marks)] = _n


@dataclass(frozen=True)
class Rules:
    """``examples`` bounds the labelled rows that are learned from; ``threshold`` is the least score of a good text."""

    examples: int = 4000
    dimensions: int = 40
    neighbours: int = 25
    threshold: float = 0.3
    seed: int = 5


def term_counts(texts: pa.Array) -> np.ndarray:
    """A row of dampened term counts for every text, divided by the text's length; zeros for an empty text."""
    data, at = text_bytes(texts)
    out = np.zeros((len(texts), _TERMS), np.float32)
    if not len(data):
        return out
    kinds = _KIND[data]
    three = np.zeros(len(data), np.int64)
    three[:-2] = kinds[:-2] * 256 + kinds[1:-1] * 16 + kinds[2:]
    whose = np.repeat(np.arange(len(texts)), np.diff(at))
    out[:, :_KINDS ** 3] = np.bincount(whose * _KINDS ** 3 + three, minlength=len(texts) * _KINDS ** 3).reshape(
        len(texts), -1)
    words, begins = word_hashes(texts)
    lengths = np.maximum(np.diff(at), 1).astype(np.float32)
    out /= lengths[:, None]
    for k in range(len(texts)):
        own = words[begins[k]:begins[k + 1]]
        if len(own):
            new = len(np.unique(own)) / len(own) ** 0.9
            pairs = len(np.unique(own[1:] * np.uint64(3) + own[:-1])) / max(1, len(own) - 1)
            out[k, _KINDS ** 3 + min(9, int(new * 10))] = 0.1
            out[k, _KINDS ** 3 + 10 + min(9, int(pairs * 10))] = 0.3
    return np.sqrt(out)


class Model:
    """Latent vectors of labelled texts, and the way to them."""

    def __init__(self, counts: np.ndarray, labels: np.ndarray, rules: Rules):
        self.rules, self.labels = rules, labels.astype(np.float32)
        self.prior = float((self.labels.sum() + 1) / (len(labels) + 2))
        self.weights = np.log((len(counts) + 1) / ((counts > 0).sum(axis=0) + 1)).astype(np.float32) + 1
        matrix = counts * self.weights
        self.centre = matrix.mean(axis=0) if len(matrix) else np.zeros(_TERMS, np.float32)
        matrix -= self.centre
        # The leading right singular vectors by subspace iteration.
        basis = np.random.default_rng(rules.seed).standard_normal((_TERMS, rules.dimensions)).astype(np.float32)
        for _ in range(6):
            basis = np.linalg.qr(matrix.T @ (matrix @ basis))[0]
        self.basis = basis.astype(np.float32)
        self.vectors = self.unit(matrix @ self.basis)

    @staticmethod
    def unit(vectors: np.ndarray) -> np.ndarray:
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """The share of label 1 among the neighbours, weighted by similarity; the prior counts as one far neighbour."""
        near = min(self.rules.neighbours, len(self.labels))
        if not near:
            return np.full(len(counts), self.prior)
        alike = self.unit((counts * self.weights - self.centre) @ self.basis) @ self.vectors.T
        best = np.argpartition(alike, len(self.labels) - near, axis=1)[:, len(self.labels) - near:]
        votes = np.maximum(np.take_along_axis(alike, best, axis=1), 0) ** 8
        found = ((votes * self.labels[best]).sum(axis=1) + 0.1 * self.prior) / (votes.sum(axis=1) + 0.1)
        return np.where(counts.any(axis=1), found, self.prior)


def held_out(parts: int) -> F.Column:
    """Whether a document belongs to the share 1 / ``parts`` that models never learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 0, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame, rules: Rules = Rules(), parts: int = 5) -> Model:
    """Fit a :class:`Model` on at most ``rules.examples`` labelled texts outside the held-out share.

    Labels other than 0 and 1 are ignored; of several labels of a document the
    largest counts. Without any labelled text every score is one half.
    """
    known = (labels.filter("quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
             .filter(~held_out(parts)).orderBy(F.xxhash64(F.lit(rules.seed), "doc_id"), "doc_id").limit(rules.examples))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                rows = [x.astype(np.float16).tobytes() for x in term_counts(piece["text"])]
                yield pa.record_batch([piece["doc_id"], piece["quality"].cast(pa.int32()), pa.array(rows, pa.binary())],
                                      ["doc_id", "quality", "counts"])

    rows = (docs.select("doc_id", "text").join(known, "doc_id").mapInArrow(count, "doc_id long, quality int, counts binary").toArrow())
    # The counts are nearly all that the driver holds here, so they are copied once, in half precision.
    order = np.argsort(rows["doc_id"].to_numpy(), kind="stable")
    counts = np.empty((len(order), _TERMS), np.float16)
    for place, row in enumerate(order):
        counts[place] = np.frombuffer(rows["counts"][row].as_buffer(), np.float16)
    labels = rows["quality"].to_numpy()[order]
    del rows
    return Model(counts, labels, rules)


def _scored(model: Model, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for piece in slices(batch, "text"):
            for at in range(0, len(piece), 512):
                block = piece.slice(at, 512)
                yield block, model.scores(term_counts(block["text"])).astype(float)


def quality_scores(docs: DataFrame, model: Model, parts: int = 5) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every row of ``docs(doc_id, text, ...)``.

    The score is between 0 and 1; an empty or null text gets the share of label 1
    among the examples. Equal texts get equal scores. Other columns are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, scores in _scored(model, batches):
            yield pa.record_batch([block["doc_id"], pa.array(scores)], ["doc_id", "score"])

    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")
    return found.select("doc_id", held_out(parts).alias("held_out"), "score",
                        (F.col("score") >= model.rules.threshold).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``rules.threshold``, all columns."""
    model = learn_quality(docs, labels, rules)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, scores in _scored(model, batches):
            yield block.filter(pa.array(scores >= rules.threshold))

    return docs.mapInArrow(select, docs.schema)


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document under ``folder``, learned from its ``labels`` table."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return quality_scores(docs, learn_quality(docs, spark.read.parquet(f"{folder}/labels.parquet")))

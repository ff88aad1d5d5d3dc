"""Find benchmark items in documents, also when some of their words were changed.

A document contains an item if some run of as many words as the item has is
within ``Rules.percent`` percent of that number of word edits. The search:

1. An edit changes at most two pairs and three triples of neighbouring words, so runs
   in which too many of these are in no item are out. This is exact.
2. The rest goes through the random-walk embedding of Chakraborty, Goldenberg and
   Koucky: a random function of step and word decides whether the walk moves on
   to the next word, which turns edits into few changed places. Runs and items
   that agree in some sampled places in any of several repetitions are candidates.
3. The candidates' edit distance is computed.

The repetitions are chosen so that edited copies of the items are found with
the target recall.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.llm.words import mixed, slices, word_hashes


@dataclass(frozen=True)
class Rules:
    """Items with fewer than ``least_words`` words are ignored; ``block`` items are searched for in one pass."""

    percent: int = 20
    least_words: int = 5
    places: int = 2
    recall: float = 0.999
    block: int = 20_000
    seed: int = 3


def edit_distances(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Edit distance between the rows of two arrays of words, row by row."""
    steps = np.arange(two.shape[1] + 1)
    row = np.broadcast_to(steps, (len(one), len(steps))).astype(np.int32)
    for k in range(one.shape[1]):
        new = row + 1
        new[:, 1:] = np.minimum(new[:, 1:], row[:, :-1] + (two != one[:, k:k + 1]))
        row = np.minimum.accumulate(new - steps, axis=1) + steps
    return row[:, -1]


class Sampler:
    """Keys of word runs of one length: sampled places of their embeddings, for every repetition."""

    def __init__(self, length: int, repetitions: int, rules: Rules):
        draw = np.random.default_rng([rules.seed, length])
        self.length, self.steps = length, 3 * length
        self.walks = draw.integers(0, 1 << 63, (repetitions, self.steps), dtype=np.uint64) | np.uint64(1)
        # Later places are often past the end of the run, where all runs agree.
        self.sampled = np.sort(draw.integers(0, 2 * length - 1, (repetitions, rules.places)), axis=1)

    def keys(self, runs: np.ndarray) -> np.ndarray:
        """One key for every run (row) and repetition (column)."""
        padded = np.concatenate([runs, np.zeros((len(runs), 1), np.uint64)], axis=1)
        whole = np.arange(len(runs))[:, None]
        at = np.zeros((len(runs), len(self.walks)), np.int64)
        out = np.broadcast_to(np.arange(len(self.walks), dtype=np.uint64), at.shape).copy()
        for step in range(int(self.sampled.max()) + 1):
            word = padded[whole, at]
            for column in self.sampled.T:
                taken = np.flatnonzero(column == step)
                if len(taken):
                    out[:, taken] = mixed(out[:, taken] * np.uint64(31) + word[:, taken])
            at += ((word * self.walks[:, step]) >> np.uint64(63)).astype(np.int64)
            np.minimum(at, self.length, out=at)
        return out


class Items:
    """Benchmark items of one length and the keys to find them by."""

    def __init__(self, ids: np.ndarray, words: np.ndarray, rules: Rules):
        self.ids, self.words, self.edits = ids, words, words.shape[1] * rules.percent // 100
        repetitions, edited = 4, self._edited(rules)
        while True:
            self.sampler = Sampler(words.shape[1], repetitions, rules)
            found = (self.sampler.keys(edited) == self.sampler.keys(np.repeat(words, len(edited) // len(words), axis=0))).any(axis=1)
            if found.mean() >= rules.recall or repetitions >= 256:
                break
            repetitions *= 2
        keys = self.sampler.keys(words)
        order = np.argsort(keys, axis=None, kind="stable")
        self.keys, self.owners = keys.ravel()[order], order // repetitions

    def _edited(self, rules: Rules) -> np.ndarray:
        """Copies of the items with as many edits as are allowed: half replaced words, half words that move the rest."""
        draw = np.random.default_rng(rules.seed)
        copies = np.repeat(self.words, max(1, 400 // len(self.words)), axis=0)
        for row in copies:
            for k in range(self.edits):
                at = draw.integers(len(row))
                if k % 4 == 3 and k + 1 < self.edits:
                    row[at + 1:] = row[at:-1].copy()
                row[at] = draw.integers(1 << 62)
        return copies

    def matches(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of runs and items that are near enough, and their distances."""
        keys = self.sampler.keys(runs)
        low, high = (np.searchsorted(self.keys, keys.ravel(), side) for side in ("left", "right"))
        hits = high - low
        run = np.repeat(np.arange(len(hits)) // keys.shape[1], hits)
        item = self.owners[np.arange(hits.sum()) - np.repeat(np.cumsum(hits) - hits, hits) + np.repeat(low, hits)]
        pairs = np.unique(np.stack([run, item], axis=1), axis=0)
        distance = edit_distances(runs[pairs[:, 0]], self.words[pairs[:, 1]])
        near = distance <= self.edits
        return pairs[near, 0], pairs[near, 1], distance[near]


def tuples(words: np.ndarray, size: int) -> np.ndarray:
    """A number below 2 ** 22 for each ``size`` neighbouring words."""
    last = words.shape[-1] - size + 1
    total = sum(words[..., k:last + k] * np.uint64(2 * k + 1) for k in range(size)) if last > 0 else words[..., :0]
    return (mixed(total) >> np.uint64(42)).astype(np.int64)


def _by_length(rows: pa.Table, rules: Rules) -> list[Items]:
    words, at = word_hashes(rows["text"].combine_chunks())
    ids, lengths = rows["item_id"].to_numpy(), np.diff(at)
    return [Items(ids[lengths == n], np.stack([words[a:a + n] for a in at[:-1][lengths == n]]), rules)
            for n in np.unique(lengths) if n >= rules.least_words]


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """``(doc_id, item_id, distance, first_word, n_words)``: the nearest run of words for each item a document contains.

    Texts are read whole; ``first_word`` counts from 0, and of equally near runs
    it names the first. Null and empty texts contain nothing, and items without
    text or with fewer than ``rules.least_words`` words are in no document.
    Repeated rows count once. Items are handed to all tasks in blocks of about
    ``rules.block``, with a pass over the documents for each block. Other
    columns are ignored.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").filter(
        "item_id is not null and text is not null").distinct()
    blocks = -(-items.count() // rules.block)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")
    schema = "doc_id long, item_id long, distance long, first_word long, n_words long"
    found = docs.sparkSession.createDataFrame([], schema)
    for k in range(blocks):
        some = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        found = found.unionByName(texts.mapInArrow(_searcher(_by_length(some.toArrow(), rules)), schema))
    nearest = F.min(F.struct("distance", "first_word", "n_words"))
    return found.groupBy("doc_id", "item_id").agg(nearest.alias("x")).select("doc_id", "item_id", "x.*")


def _searcher(groups: list[Items]):
    known = np.zeros((2, 1 << 22), bool)
    for group in groups:
        for size in (2, 3):
            known[size - 2, tuples(group.words, size).ravel()] = True
    known = np.packbits(known, axis=1)
    # The length of the items that a triple is in, 0 if they differ; edits leave most triples of one item.
    owners: dict[int, int] = {}
    for group in groups:
        for triple in np.unique(tuples(group.words, 3)).tolist():
            owners[triple] = 0 if triple in owners else group.words.shape[1]
    names, lengths = (np.array(x, np.int64) for x in ([*sorted(owners), 1 << 22], [*(owners[x] for x in sorted(owners)), -1]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = np.unpackbits(known, axis=1)
        for batch in batches:
            for piece in slices(batch, "text", 1 << 22):
                words, at = word_hashes(piece["text"])
                if len(words) < 3:
                    words = np.concatenate([words, np.zeros(3, np.uint64)])
                three = tuples(words, 3)
                owner_lengths = np.full(len(three), -1)
                hits = np.flatnonzero(used[1, three])
                owner_lengths[hits] = lengths[np.searchsorted(names, three[hits])]
                pairs, triples = (np.concatenate([[0], np.cumsum(used[n - 2, tuples(words, n)], dtype=np.int32)]) for n in (2, 3))
                docs = piece["doc_id"].to_numpy()
                for group in groups:
                    size, edits = group.words.shape[1], group.edits
                    begins = np.flatnonzero(pairs[size - 1:] - pairs[:1 - size] >= size - 1 - 2 * edits)
                    begins = begins[triples[begins + size - 2] - triples[begins] >= size - 2 - 3 * edits]
                    own = owner_lengths[begins[:, None] + np.arange(size - 2)]
                    begins = begins[((own == size) | (own == 0)).sum(axis=1) >= size - 2 - 3 * edits]
                    owner = np.searchsorted(at, begins, "right") - 1
                    inside = begins + size <= at[owner + 1]
                    begins, owner = begins[inside], owner[inside]
                    for k in range(0, len(begins), 1024):
                        some = begins[k:k + 1024]
                        run, item, distance = group.matches(words[some[:, None] + np.arange(size)])
                        if len(run):
                            whose = owner[k:k + 1024][run]
                            yield pa.record_batch(
                                [docs[whose], group.ids[item], distance.astype(np.int64), some[run] - at[whose],
                                 np.full(len(run), size)], ["doc_id", "item_id", "distance", "first_word", "n_words"])
    return search


def without_benchmark(docs: DataFrame, benchmark: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The rows of ``docs`` that contain no item of ``benchmark``, all columns."""
    leaks = benchmark_matches(docs, benchmark, rules).select(F.col("doc_id").alias("_leak")).distinct()
    return docs.join(leaks, docs["doc_id"] == leaks["_leak"], "left_anti")


def run_benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items in all documents under ``folder``."""
    return benchmark_matches(spark.read.parquet(f"{folder}/documents.parquet"),
                             spark.read.parquet(f"{folder}/benchmark.parquet"))

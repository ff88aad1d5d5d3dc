"""Near-duplicate documents: MinHash signatures, banding, verification and connected components.

Two documents are linked when their sets of word shingles have a Jaccard
similarity of at least ``Rules.percent`` / 100. The steps:

1. Texts with equal sets form a class; only its smallest document goes on.
2. Each set gets ``bands * rows`` minima of universal hash functions. Documents
   that share all minima of a band are candidates. At a similarity of 0.8 the
   default bands miss a pair with a probability of 5e-6.
3. In every bucket each document is compared with the bucket's smallest one:
   first the signatures, then the full sets. The verified links give components.
4. Buckets that still hold several components are searched to the end, for pairs
   between components only. A large group of edited copies has very many of
   them, so the search goes by the shingles of the documents left. Two
   similar sets either share one of their rarest shingles, and such pairs are found by that shingle; or all they
   share is common among these documents, and then both must consist of common shingles almost
   entirely. Those few are compared with the most ordinary document of their bucket
   first, which joins nearly all that belong together, and then with each other.
5. The links of all searches give the final components.

No step gathers a bucket or a class in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysight.llm.components import connected_components
from paysight.llm.storage import WorkFolder
from paysight.llm.words import mixed, shingles, slices, word_hashes


@dataclass(frozen=True)
class Rules:
    """Words in a shingle, least similarity in percent, and the shape of the signature.

    A shingle of more than ``common`` of the documents compared to the end counts as common among them.
    The setting moves work between two exact searches and changes no result.
    """

    words: int = 5
    percent: int = 80
    bands: int = 66
    rows: int = 8
    common: int = 16

    @property
    def hashes(self) -> int:
        return self.bands * self.rows

    @property
    def least_equal(self) -> float:
        """Share of equal minima that a pair at the least similarity misses once in about 10 million times."""
        p = self.percent / 100
        return p - 5.2 * (p * (1 - p) / self.hashes) ** 0.5


def _families(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Multipliers (odd) and summands of the universal hash functions."""
    draws = np.random.default_rng(20240229).integers(0, 1 << 32, (2, count), dtype=np.uint64).astype(np.uint32)
    return draws[0] | np.uint32(1), draws[1]


def minima(members: np.ndarray, factors: np.ndarray, summands: np.ndarray) -> np.ndarray:
    """For every hash function the smallest hash of ``members`` (64-bit hashes, not empty)."""
    folded = (members >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    for at in range(0, len(folded), 128):
        block = folded[at:at + 128, None] * factors
        block += summands
        np.minimum(least, block.min(axis=0), out=least)
    return least


def _signer(rules: Rules) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors, summands = _families(rules.hashes)
        place = np.arange(1, rules.rows + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1)
        band = np.arange(rules.bands, dtype=np.uint64) << np.uint64(32)
        for batch in batches:
            for piece in slices(batch, "text"):
                words, at = word_hashes(piece["text"])
                rows = []
                for k in range(len(piece)):
                    own = shingles(words[at[k]:at[k + 1]], rules.words)
                    if not len(own):
                        rows.append((0, 0, 0, None, None))
                        continue
                    least = minima(own, factors, summands)
                    keys = mixed((least.reshape(rules.bands, rules.rows) * place).sum(axis=1, dtype=np.uint64) + band)
                    total = np.array([own.sum(), mixed(own ^ np.uint64(0x5851F42D4C957F2D)).sum()]).view(np.int64)
                    rows.append((len(own), *total.tolist(), keys.view(np.int64), (least & 255).astype(np.uint8).tobytes()))
                size, one, two, keys, sketch = zip(*rows)
                yield pa.record_batch([piece["doc_id"], pa.array(size, pa.int64()), pa.array(one, pa.int64()),
                                       pa.array(two, pa.int64()), pa.array(keys, pa.list_(pa.int64())),
                                       pa.array(sketch, pa.binary())],
                                      ["doc_id", "n_shingles", "set_a", "set_b", "keys", "sketch"])
    return sign


def _similar_sketches(rules: Rules) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                one, two = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(len(batch), -1)
                            for c in ("sketch_u", "sketch_v"))
                near = (one == two).mean(axis=1) >= rules.least_equal
                yield batch.select(["u", "v"]).filter(pa.array(near))
    return compare


def _shingler(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch, "text"):
                words, at = word_hashes(piece["text"])
                sets = [shingles(words[at[k]:at[k + 1]], size).tobytes() for k in range(len(piece))]
                yield pa.record_batch([piece["doc_id"], pa.array(sets, pa.binary())], ["doc_id", "members"])
    return cut


def _confirmed(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pairs whose full sets are similar enough."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch["members_u"], batch["members_v"]):
                one, two = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = np.concatenate([one, two])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield batch.select(["u", "v"]).filter(pa.array(keep, pa.bool_()))
    return confirm


def _links(pairs: DataFrame, sets: DataFrame, full: DataFrame, rules: Rules, work: WorkFolder, name: str) -> DataFrame:
    """The pairs ``(u, v)`` that are similar by signature and then by full set."""
    for side in "uv":
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("sketch").alias(f"sketch_{side}")), side)
    near = work.keep(pairs.mapInArrow(_similar_sketches(rules), "u long, v long"), f"near_{name}")
    both = near
    for side in "uv":
        both = both.join(full.select(F.col("doc_id").alias(side), F.col("members").alias(f"members_{side}")), side)
    found = work.keep(both.mapInArrow(_confirmed(rules.percent), "u long, v long"), f"links_{name}")
    work.drop(f"near_{name}")
    return found


def _several(members: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``members(key, doc_id, ...)`` in buckets of several components, with their ``component``."""
    members = (members.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left")
               .withColumn("component", F.coalesce("component", "doc_id")))
    keys = members.groupBy("key").agg(F.min("component").alias("a"), F.max("component").alias("b")).filter("a <> b").select("key")
    return members.join(keys, "key")


def _exploded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 256):
            piece = batch.slice(at, 256)
            sets = [np.frombuffer(cell.as_buffer(), np.int64) for cell in piece["members"]]
            rows = np.repeat(np.arange(len(piece)), [len(s) for s in sets])
            yield pa.record_batch([piece["doc_id"].take(pa.array(rows)), pa.array(np.concatenate(sets))], ["doc_id", "member"])


def _rest(buckets: DataFrame, links: DataFrame, sets: DataFrame, full: DataFrame, rules: Rules, work: WorkFolder) -> DataFrame:
    """Links between the components of ``links`` that documents of one bucket can still have."""
    open_ = work.keep(_several(buckets, connected_components(links, work)), "open")
    docs = open_.select("doc_id", "component").distinct()
    single = work.keep(full.join(docs, "doc_id", "left_semi").mapInArrow(_exploded, "doc_id long, member long"), "single")
    often = single.groupBy("member").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    kinds = single.join(often, "member").groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("shared"), F.count_if(F.col("n") > rules.common).alias("common"),
        F.array_sort(F.collect_list(F.when(F.col("n") <= rules.common, F.struct("n", "member")))).alias("rare"))
    # A partner holds at least this share of a set, and so do the shingles that others have at all.
    kinds = kinds.join(sets.select("doc_id", "n_shingles"), "doc_id").filter(F.col("shared") * 100 >= F.col("n_shingles") * rules.percent)
    kinds = work.keep(kinds.join(docs, "doc_id"), "kinds")

    # In the order of rarity, the first shingle that two similar sets share is among this many of either.
    first = F.col("n_shingles") - F.ceil(F.col("n_shingles") * rules.percent / 100) + 1
    rare = kinds.select("doc_id", "component", F.explode(F.slice(
        F.col("rare.member"), F.lit(1), F.greatest(first - (F.col("n_shingles") - F.col("shared")), F.lit(0)).cast("int"))).alias("member"))
    one, two = (rare.select("member", *(F.col(c).alias(f"{c}_{s}") for c in ("doc_id", "component"))) for s in "uv")
    by_rare = one.join(two, "member").filter("component_u < component_v").select("doc_id_u", "doc_id_v").distinct()

    # Sets that share common shingles only have no more in common than either has of those.
    plain = work.keep(open_.select("key", "doc_id").join(
        kinds.filter(F.col("common") * 100 >= F.col("n_shingles") * rules.percent).select("doc_id", "n_shingles", "common"), "doc_id"), "plain")
    fits = (f"least(common_u, common_v) * {100 + rules.percent} >= {rules.percent} * (n_shingles_u + n_shingles_v)")

    def sides(rows: DataFrame) -> list[DataFrame]:
        return [rows.select("key", *(F.col(c).alias(f"{c}_{s}") for c in ("doc_id", "component", "n_shingles", "common"))) for s in "uv"]

    now = _several(plain, connected_components(links, work))
    ordinary = now.groupBy("key").agg(F.max_by(F.struct(*now.columns), F.struct(
        2 * F.col("common") - F.col("n_shingles"), -F.col("doc_id"))).alias("x")).select("x.*")
    by_ordinary = sides(ordinary)[0].join(sides(now)[1], "key").filter(f"component_u <> component_v and {fits}")
    pairs = by_rare.unionByName(by_ordinary.select("doc_id_u", "doc_id_v")).select(
        F.least("doc_id_u", "doc_id_v").alias("u"), F.greatest("doc_id_u", "doc_id_v").alias("v")).distinct()
    found = _links(pairs, sets, full, rules, work, "rare")

    one, two = sides(work.keep(_several(plain, connected_components(links.unionByName(found), work)), "left"))
    pairs = one.join(two, "key").filter(f"component_u < component_v and {fits}").select(
        F.col("doc_id_u").alias("u"), F.col("doc_id_v").alias("v")).distinct()
    return found.unionByName(_links(pairs, sets, full, rules, work, "rest"))


def near_duplicates(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every document of ``docs(doc_id, text, ...)``.

    ``component_id`` is the smallest ``doc_id`` that links reach, and ``kept``
    marks it. A null or empty text has no shingles, links with nothing and is
    kept. Equal texts are one component. Repeated rows of one ``doc_id`` with
    the same text give one row each; rows without ``doc_id`` are kept, each on
    its own. An empty table gives an empty result. Other columns are ignored.
    """
    work = WorkFolder(docs.sparkSession, "near_duplicates")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sets = work.keep(docs.mapInArrow(_signer(rules), "doc_id long, n_shingles long, set_a long, set_b long, "
                                                     "keys array<long>, sketch binary"), "sets")
    same = ["n_shingles", "set_a", "set_b"]
    full = sets.filter("n_shingles > 0 and doc_id is not null")
    classes = work.keep(full.groupBy(*same).agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
                        .filter("n > 1").drop("n"), "classes")
    copies = full.select("doc_id", *same).join(classes, same).select("doc_id", "first").distinct()
    copies = work.keep(copies, "copies")
    singles = work.keep(full.join(copies.filter("doc_id <> first"), "doc_id", "left_anti")
                        .dropDuplicates(["doc_id"]).select("doc_id", "n_shingles", "keys", "sketch"), "singles")

    in_bands = singles.select("doc_id", F.explode("keys").alias("key"))
    shared = in_bands.groupBy("key").agg(F.min("doc_id").alias("u"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    buckets = work.keep(in_bands.join(shared.drop("n"), "key"), "buckets")
    # The texts are read once more, for the full sets of all documents in buckets.
    full = work.keep(docs.join(buckets.select("doc_id").distinct(), "doc_id").select("doc_id", "text")
                     .mapInArrow(_shingler(rules.words), "doc_id long, members binary").dropDuplicates(["doc_id"]), "full")
    first = buckets.filter("doc_id <> u").select("u", F.col("doc_id").alias("v")).distinct()
    links = _links(first, singles, full, rules, work, "first")
    ends = connected_components(links.unionByName(_rest(buckets.drop("u"), links, singles, full, rules, work)), work)

    found = (copies.join(ends.withColumnRenamed("node", "first"), "first", "left")
             .select("doc_id", F.coalesce("component", "first").alias("component_id")))
    found = found.unionByName(ends.join(copies, F.col("node") == F.col("doc_id"), "left_anti")
                              .select(F.col("node").alias("doc_id"), F.col("component").alias("component_id")))
    out = (sets.select("doc_id", "n_shingles").join(found, "doc_id", "left")
           .withColumn("component_id", F.coalesce("component_id", "doc_id")))
    return out.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def without_near_duplicates(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The rows of ``docs`` that :func:`near_duplicates` keeps: one document of each group, all columns."""
    gone = near_duplicates(docs, rules).filter("not kept").select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, docs["doc_id"] == gone["_gone"], "left_anti")


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents under ``folder``, by shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), Rules(words=4))

"""Mix sources to target weights by capped water-filling and seeded repetition.

Every source wants a share of the mix in proportion to its weight, but a source
may be repeated at most ``Rules.epochs`` times. A source above that is held at
it, and what it leaves over goes to the others by weight until none is above.

A source whose target is 1.3 times its size takes every document once and 0.3
of its words again. The documents for that are chosen in small seeded groups,
the largest first, carrying along what is still owed; so the words taken end up
within about one small document per group of the target, and runs agree.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysight.llm.storage import WorkFolder

WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Rules:
    """``weights`` go to the sources in order of their names, null last, and repeat; ``size`` of the mix is
    a share of all words; ``group`` is the usual number of documents that are chosen from together."""

    weights: tuple[float, ...] = (5, 2, 1)
    size: float = 1.5
    epochs: float = 2
    seed: int = 11
    group: int = 256


def source_targets(sizes: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """``(source, source_size, n_docs, target)`` from ``sizes(source, size)``; one row per source.

    In order of cap / weight the held sources come first: a source is held if
    its own cap is below the level that the words left would give it.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in rules.weights)), (place % len(rules.weights) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(rules.epochs))
    filled = Window.orderBy("level", F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    onward = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = (per_source.withColumn("weight", weight).withColumn("cap", cap)
              .withColumn("level", F.col("cap") / F.col("weight"))
              .withColumn("mix", F.sum("source_size").over(everything) * F.lit(float(rules.size)))
              .withColumn("offer", (F.col("mix") - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                          / F.sum("weight").over(onward)))
    # The first source that isn't held sees the level of all that aren't.
    first = F.min(F.when(F.col("level") > F.col("offer"), F.struct("level", "offer"))).over(everything)["offer"]
    target = F.when(F.col("level") > F.col("offer"), F.col("weight") * first).otherwise(F.col("cap"))
    return levels.select("source", "source_size", "n_docs", target.alias("target"))


def mixed_documents(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """``(doc_id, source, size, source_size, target, times, taken)`` for every row of ``docs(doc_id, text, source, ...)``.

    ``size`` counts the words of the whole text, 0 for null; ``times`` is how often
    the mix takes the document and ``taken`` the words this gives. A null source
    is a source of its own, and documents without words are taken as often as
    their source is as a whole. Rows with equal ``doc_id``, source and size are
    taken equally often. An empty table gives an empty result.
    """
    work = WorkFolder(docs.sparkSession, "mixing")
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = work.keep(docs.select("doc_id", "source", size.alias("size")), "sizes")
    targets = work.keep(source_targets(sizes, rules), "targets")

    often = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    draw = F.xxhash64(F.lit(rules.seed), "doc_id", "size")
    key = ["doc_id", "source", "size"]
    units = (sizes.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
             .join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
             .withColumn("whole", F.floor(often + 1e-9)).withColumn("part", F.greatest(often - F.col("whole"), F.lit(0.0)))
             .withColumn("group", F.pmod(draw, F.ceil(F.col("n_docs") / rules.group))))
    # Largest first: the words owed grow by part * words, and a document is taken when they exceed a seeded share of it.
    member = F.struct((F.col("size") * F.col("n")).alias("words"), F.xxhash64(F.lit(rules.seed + 1), "doc_id").alias("luck"),
                      "doc_id", "size")
    groups = units.groupBy("source", "group").agg(
        F.sort_array(F.collect_list(member), asc=False).alias("members"), F.first("part").alias("part"),
        F.first("whole").alias("whole"), F.first("source_size").alias("source_size"), F.first("target").alias("target"))
    chosen = groups.withColumn("again", F.expr("""
        aggregate(members, named_struct('owed', 0D, 'again', array_repeat(false, 0)), (s, m) ->
            named_struct('owed', s.owed + part * m.words
                             - if(part > 1e-9 and s.owed + part * m.words > m.words * pmod(m.luck, 1000) / 1000, m.words, 0),
                         'again', concat(s.again, array(part > 1e-9
                             and s.owed + part * m.words > m.words * pmod(m.luck, 1000) / 1000))), s -> s.again)"""))
    times = (chosen.select("source", "source_size", "target", "whole", F.explode(F.arrays_zip("members", "again")).alias("x"))
             .select(F.col("x.members.doc_id").alias("doc_id"), "source", F.col("x.members.size").alias("size"),
                     "source_size", "target", (F.col("whole") + F.col("x.again").cast("long")).alias("times")))
    rows = sizes.alias("a").join(times.alias("b"), [F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) for c in key])
    return rows.select("a.doc_id", "a.source", "a.size", "b.source_size", "b.target", "b.times",
                       (F.col("b.times") * F.col("a.size")).alias("taken"))


def mix(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The rows of ``docs`` as often as :func:`mixed_documents` takes them, all columns."""
    times = (mixed_documents(docs, rules).groupBy(F.col("doc_id").alias("_id"), F.col("source").alias("_source"))
             .agg(F.max("times").alias("_times")))
    return (docs.join(times, docs["doc_id"].eqNullSafe(times["_id"]) & docs["source"].eqNullSafe(times["_source"]))
            .filter("_times > 0").withColumn("_turn", F.explode(F.sequence(F.lit(1), F.col("_times"))))
            .select(*(docs[c] for c in docs.columns)))


def run_mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How often the mix takes every document under ``folder``."""
    found = mixed_documents(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", "size", "source_size", "target", "taken", "source", "times")

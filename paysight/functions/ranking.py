"""Ranks and row numbers over a whole table without a single-partition window.

``RANK() OVER (ORDER BY x)`` with no partition sends every row to one task.
Here ranks are computed from the distinct sort keys instead:

1. count the rows of each distinct key (partial aggregation, so a key shared
   by a third of the rows costs no more than any other);
2. range-partition the distinct keys by the sort order, so each slice holds a
   contiguous run of keys, and checkpoint them: the bounds are sampled, so the
   next steps must not partition a second time;
3. sum each slice (one row per slice, a bounded table) and turn the sums into
   slice offsets;
4. inside each slice, count the rows of earlier keys with a running window.

rank = 1 + slice offset + rows of earlier keys in the slice, which is exactly
``1 + number of rows that sort strictly before``. With unique keys this is
the row number.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysight.session import ensure_checkpoint_dir


@dataclass(frozen=True)
class SortKey:
    """One sort column. ``nulls_first`` defaults to NULLs first when descending."""

    column: str
    descending: bool = False
    nulls_first: bool | None = None

    def order(self, name: str | None = None) -> Column:
        c = F.col(name or self.column)
        nulls_first = self.nulls_first if self.nulls_first is not None else self.descending
        if self.descending:
            return c.desc_nulls_first() if nulls_first else c.desc_nulls_last()
        return c.asc_nulls_first() if nulls_first else c.asc_nulls_last()


def _slices(df: DataFrame, slices: int | None) -> int:
    if slices:
        return slices
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def key_ranks(df: DataFrame, keys: Sequence[SortKey], out: str = "rank",
              slices: int | None = None) -> DataFrame:
    """One row per distinct key combination with its competition rank."""
    ensure_checkpoint_dir(df.sparkSession)
    names = [k.column for k in keys]
    alias = {n: f"_k{i}" for i, n in enumerate(names)}
    counted = (df.groupBy(*[F.col(n).alias(alias[n]) for n in names])
               .agg(F.count(F.lit(1)).alias("_rows")))
    order = [k.order(alias[k.column]) for k in keys]
    ranged = (counted.repartitionByRange(_slices(df, slices), *order)
              .withColumn("_slice", F.spark_partition_id()).checkpoint())
    totals = ranged.groupBy("_slice").agg(F.sum("_rows").alias("_slice_rows"))
    # One row per slice: a bounded table, so one task and a broadcast are fine.
    offsets = totals.select(
        "_slice",
        F.coalesce(F.sum("_slice_rows").over(
            Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_before", F.coalesce(F.sum("_rows").over(within), F.lit(0)))
    ranked = local.join(F.broadcast(offsets), "_slice")
    return ranked.select(*[F.col(alias[n]) for n in names],
                         (F.lit(1) + F.col("_offset") + F.col("_before")).cast("bigint").alias(out))


def with_rank(df: DataFrame, keys: Sequence[SortKey], out: str = "rank",
              slices: int | None = None) -> DataFrame:
    """``df`` plus ``out`` = 1 + number of rows sorting strictly before the row.

    Rows with equal keys share a rank and the next rank leaves a gap, as
    ``RANK()`` does. NULL keys are equal to each other.
    """
    names = [k.column for k in keys]
    ranks = key_ranks(df, keys, out, slices)
    cond = None
    for i, n in enumerate(names):
        c = df[n].eqNullSafe(ranks[f"_k{i}"])
        cond = c if cond is None else cond & c
    joined = df.join(ranks, cond, "inner")
    return joined.drop(*[f"_k{i}" for i in range(len(names))])


def with_row_number(df: DataFrame, keys: Sequence[SortKey], out: str = "row_number",
                    start: int = 1, slices: int | None = None) -> DataFrame:
    """``df`` plus consecutive numbers from ``start`` in the order of ``keys``.

    The keys must be unique (add a unique tie-breaker otherwise). ``df`` is
    checkpointed first, since it is read for its keys and again for the rows.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranked = with_rank(df.checkpoint(), keys, out, slices)
    if start == 1:
        return ranked
    return ranked.withColumn(out, (F.col(out) + F.lit(start - 1)).cast("bigint"))

"""Integrity checks that stand in for the declared constraints.

The declared tables have primary keys, foreign keys and length-limited text
columns. Spark does not enforce any of them at write time, so these jobs
check them on the data: duplicate and NULL keys, dangling references, and
values too long for their column.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def primary_key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values occurring in more than one row, and the NULL key if present.

    Rows are counted as read, so exact repeats count. ``identical`` tells
    whether all rows of a duplicate key are equal in every column. Rows are
    compared by 128 bits of hash, so only keys and hashes are shuffled.
    """
    # Hashing passes over NULLs, so their places are hashed too.
    values = [*map(F.col, df.columns), *(F.col(c).isNull() for c in df.columns)]
    content = F.struct(F.xxhash64(*values), F.xxhash64(F.lit(1), *values))
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences"), F.min(content).alias("_least"), F.max(content).alias("_most"))
    bad = per_key.filter(F.col(key).isNull() | (F.col("occurrences") > 1))
    return bad.select(
        F.lit(table).alias("table_name"),
        F.col(key).cast("bigint").alias("key_value"),
        F.when(F.col(key).isNull(), F.lit("null")).otherwise(F.lit("duplicate")).alias("problem"),
        F.col("occurrences").cast("bigint").alias("occurrences"),
        F.when(F.col(key).isNotNull(), F.col("_least") == F.col("_most")).alias("identical"))


def foreign_key_violations(child: DataFrame, child_table: str, column: str,
                           parent: DataFrame, parent_table: str, parent_key: str) -> DataFrame:
    """Non-NULL values of ``child.column`` with no row in ``parent``, with their child row counts.

    The child side is aggregated per value before the anti-join, so a value
    held by a third of the rows is one row in the join.
    """
    refs = (child.filter(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("key_value")).agg(F.count(F.lit(1)).alias("child_rows")))
    keys = parent.select(F.col(parent_key).alias("key_value")).filter(F.col("key_value").isNotNull())
    dangling = refs.join(keys, "key_value", "left_anti")
    return dangling.select(F.lit(child_table).alias("child_table"), F.lit(column).alias("child_column"),
                           F.col("key_value").cast("bigint").alias("key_value"),
                           F.lit(parent_table).alias("parent_table"),
                           F.col("child_rows").cast("bigint").alias("child_rows"))


def too_long(limits: Mapping[str, int]) -> list[Column]:
    """``'<column>_too_long'`` for each value longer than its limit (Unicode characters), else NULL."""
    return [F.when(F.length(F.col(c)) > F.lit(n), F.lit(f"{c}_too_long")) for c, n in limits.items()]


def violation_list(checks: list[Column]) -> Column:
    """The distinct non-NULL check results, ascending."""
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*checks))))


def split_by_violations(df: DataFrame, column: str = "violations") -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows) by whether ``column`` is empty."""
    empty = F.size(F.col(column)) == 0
    return df.filter(empty).drop(column), df.filter(~empty)

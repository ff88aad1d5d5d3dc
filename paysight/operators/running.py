"""Running totals and last known values in time order, without one task per key.

A window over a whole key would put a wallet with a tenth of all payments, or a
currency with a third of them, in one task. As for previous rows
(:mod:`paysight.operators.sequence`), the order is cut into time slots: windows
run inside each (key, slot), and one row per slot carries totals and last values
to the slots after it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysight.functions.timeops import MICROS_PER_HOUR
from paysight.operators.sequence import in_slots


def with_running(df: DataFrame, key: str, time_col: str, order: Sequence[str],
                 totals: Mapping[str, Column] | None = None, latest: Mapping[str, Column] | None = None,
                 slot_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Add running values of each ``key``, in the order of ``time_col`` (NULLs last), then ``order``.

    ``totals`` maps a new column to what is summed up to and including the row
    (NULLs add nothing; NULL while there are no others). ``latest`` maps one to a value of
    which the last that isn't NULL in any earlier row is taken. The last column of
    ``order`` is a number and makes the order unique. Rows with a NULL key are
    kept and only see rows of their own slot.
    """
    rows = in_slots(df, time_col, order[-1], slot_micros)
    return running_in_slots(rows, key, ["_t", *order], totals, latest).drop("_t", "_slot")


def running_in_slots(rows: DataFrame, key: str, order: Sequence[str], totals: Mapping[str, Column] | None = None,
                     latest: Mapping[str, Column] | None = None) -> DataFrame:
    """As :func:`with_running`, for rows in the order of ``order`` whose column ``_slot`` never falls along it."""
    columns = rows.columns
    totals, latest = dict(totals or {}), dict(latest or {})
    for name, value in (totals | latest).items():
        rows = rows.withColumn(f"_of_{name}", value)
    place = [*map(F.col, order)]
    inside = Window.partitionBy(key, "_slot").orderBy(*place)
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = inside.rowsBetween(Window.unboundedPreceding, -1)
    for name in totals:
        rows = rows.withColumn(name, F.sum(f"_of_{name}").over(upto))
    for name in latest:
        rows = rows.withColumn(name, F.last(f"_of_{name}", ignorenulls=True).over(before))

    # One row per slot; the struct's first fields are the order, so its maximum is the last value.
    ends = rows.groupBy(key, "_slot").agg(
        *(F.sum(f"_of_{name}").alias(f"_end_{name}") for name in totals),
        *(F.max(F.when(F.col(f"_of_{name}").isNotNull(), F.struct(*place, F.col(f"_of_{name}").alias("_value")))).alias(f"_end_{name}")
          for name in latest))
    earlier = Window.partitionBy(key).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(
        key, "_slot",
        *(F.sum(f"_end_{name}").over(earlier).alias(f"_from_{name}") for name in totals),
        *(F.last(f"_end_{name}", ignorenulls=True).over(earlier)["_value"].alias(f"_from_{name}") for name in latest))
    both = rows.join(carried, [key, "_slot"], "left")
    zero = F.lit(0)
    return both.select(
        *columns,
        *(F.when(F.coalesce(name, f"_from_{name}").isNotNull(),
                 F.coalesce(name, zero) + F.coalesce(f"_from_{name}", zero)).alias(name) for name in totals),
        *(F.coalesce(name, f"_from_{name}").alias(name) for name in latest))

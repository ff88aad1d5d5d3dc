"""The previous row of each row in a per-key time order, without one task per key.

``LAG(x) OVER (PARTITION BY user ORDER BY time)`` sends all rows of a user to
one task; a payout business with a third of all payments would then be one
task. Here the order is cut into fixed time slots:

* inside each (key, slot), ``lag`` finds the predecessor of every row but the
  first;
* the last row of every (key, slot) is found by a grouped ``max`` of a struct
  (partial aggregation, so no skew), and a running ``lag`` over the slots of a
  key (one row per slot) hands it to the next non-empty slot, however far
  away;
* the first row of a slot takes that hand-over row as its predecessor.

Rows are ordered by time with NULL times last, ties broken by a unique id,
which is the order the per-user sequences are defined in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysight.functions.timeops import MICROS_PER_HOUR, epoch_micros, time_bucket


# Above the number of any time slot.
FIRST_UNTIMED_SLOT = 1 << 62
UNTIMED_SLOT_IDS = 1_000_000


def in_slots(df: DataFrame, time_col: str, id_col: str, slot_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Add ``_t``, the time in microseconds, and ``_slot``, the number of its time slot.

    Rows without a time follow all others in the order of their ids, so ranges of ids are their slots.
    """
    rows = df.withColumn("_t", epoch_micros(F.col(time_col)))
    return rows.withColumn("_slot", F.when(F.col("_t").isNull(), F.lit(FIRST_UNTIMED_SLOT)
                                           + F.expr(f"coalesce({id_col}, 0) div {UNTIMED_SLOT_IDS}"))
                           .otherwise(time_bucket("_t", slot_micros)))


def with_previous(df: DataFrame, key: str, time_col: str, id_col: str,
                  columns: Sequence[str], slot_micros: int = 3_600_000_000,
                  prefix: str = "previous_", merge_copies: bool = False) -> DataFrame:
    """Add ``prefix + c`` for each of ``columns`` (and of ``time_col``) from the previous row.

    The previous row is the one just before in the order (``time_col`` with
    NULLs last, then ``id_col``) within the same ``key``; its values are NULL
    for a key's first row. With ``merge_copies`` rows repeating an ``id_col``
    are merged after the shuffle on (key, slot) that the windows need anyway,
    instead of in a shuffle of their own (copies share key and time).
    """
    fields = [time_col, *[c for c in columns if c != time_col]]
    rows = in_slots(df, time_col, id_col, slot_micros)
    if merge_copies:
        rest = [c for c in rows.columns if c not in (key, "_slot", id_col)]
        rows = (rows.repartition(key, "_slot").groupBy(key, "_slot", id_col)
                .agg(*[F.first(c).alias(c) for c in rest]))
    # The struct's first fields are the sort keys, so max() picks the slot's last row.
    snapshot = F.struct(F.col("_t").alias("_t"), F.col(id_col).alias("_id"),
                        *[F.col(c).alias(c) for c in fields])

    w = Window.partitionBy(key, "_slot").orderBy(F.col("_t").asc_nulls_last(), F.col(id_col).asc())
    rows = rows.withColumn("_prev_in_slot", F.lag(snapshot).over(w))

    last = rows.groupBy(key, "_slot").agg(F.max(snapshot).alias("_last"))
    handover = last.select(
        key, "_slot",
        F.lag("_last").over(Window.partitionBy(key).orderBy("_slot")).alias("_prev_slot_last"))

    joined = rows.join(handover, [key, "_slot"], "inner")
    prev = F.coalesce(F.col("_prev_in_slot"), F.col("_prev_slot_last"))
    out = joined.select(*df.columns, "_t", prev.alias("_prev"))
    return out.select(*df.columns, "_t",
                      F.col("_prev._t").alias("_prev_t"),
                      *[F.col(f"_prev.{c}").alias(prefix + c) for c in fields])

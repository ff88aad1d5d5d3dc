"""The busiest hour of a key: the one in which most different members appear.

The hour of an event at ``t`` reaches to ``t`` plus one hour. With time cut into slots of
an hour, an event is only in hours that begin in its own slot or in the one before, so it
goes to both, and every slot is counted by itself: a busy key is spread over as many tasks
as it has active hours, and nothing is carried from slot to slot.

An event at ``p`` is in the hours that begin from ``p`` minus one hour up to ``p``. For
members these ranges are cut where the member's event before has its own, so that a member
counts once however often it appears. The count of an hour is the number of ranges begun
by its start, less those that ended before; no event is compared with the others of its hour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paysight.functions.timeops import MICROS_PER_HOUR, epoch_micros, time_bucket


def peaks_and_totals(events: DataFrame, key: str, member: str, hours: int = 1) -> DataFrame:
    """As :func:`busiest_hours`, with ``total_members`` and ``total_events`` over all time.

    Rows that repeat an ``id`` are copies of one event and count once.
    """
    width = hours * MICROS_PER_HOUR
    rows = events.select(key, F.col(member).alias("_member"), "id", "at", epoch_micros(F.col("at")).alias("_t"))
    rows = rows.withColumn("_home", time_bucket("_t", width))
    rows = rows.select(key, "_member", "id", "at", "_t", F.explode(F.array(F.col("_home"), F.col("_home") - 1)).alias("_slot"))
    # Copies share key and time, so they meet in the shuffle that the windows need anyway.
    rows = (rows.repartition(key, "_slot").groupBy(key, "_slot", "id")
            .agg(*(F.first(c).alias(c) for c in ("_member", "at", "_t"))))
    rows = rows.withColumn("_last", F.lag("_t").over(Window.partitionBy(key, "_slot", "_member").orderBy("_t")))

    def step(place: Column, members: int, count: int, start: int) -> Column:
        return F.struct(place.alias("_place"), F.lit(members).alias("_members"), F.lit(count).alias("_events"), F.lit(start).alias("_start"))

    begins = F.col("_t") - width
    again, here = F.col("_last") >= begins, time_bucket("_t", width) == F.col("_slot")
    first, start = step(begins, 1, 1, 0), step(F.col("_t"), 0, 0, 1)
    repeated = [step(F.col("_last") + 1, 1, 0, 0), step(begins, 0, 1, 0)]
    steps = rows.select(key, "_slot", "_member", "at", F.inline(
        F.when(again & here, F.array(*repeated, start)).when(again, F.array(*repeated))
        .when(here, F.array(first, start)).otherwise(F.array(first))))
    line = Window.partitionBy(key, "_slot").orderBy("_place")
    begun = line.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ended = F.coalesce(F.sum("_start").over(line.rangeBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = steps.select(key, "_member", "at", "_place", "_start", *((F.sum(c).over(begun) - ended).alias(c) for c in ("_members", "_events")))

    # The greatest is the one with most members, and of those the earliest.
    hour = F.struct("_members", (-F.col("_place")).alias("_place"), "at", "_events")
    return (counts.filter("_start = 1").groupBy(key, "_member").agg(F.count(F.lit(1)).alias("_n"), F.max(hour).alias("_peak"))
            .groupBy(key).agg(F.count(F.lit(1)).alias("total_members"), F.sum("_n").alias("total_events"), F.max("_peak").alias("_peak"))
            .select(key, F.col("_peak._members").alias("peak_members"), F.col("_peak.at").alias("peak_start"),
                    F.col("_peak._events").alias("peak_events"), "total_members", "total_events"))


def busiest_hours(events: DataFrame, key: str, member: str, hours: int = 1) -> DataFrame:
    """Per ``key``: ``peak_members``, ``peak_start`` (the earliest hour with that many) and ``peak_events``.

    ``events`` has ``key``, ``member``, a number ``id`` and a time ``at``, none of them NULL.
    """
    return peaks_and_totals(events, key, member, hours).select(key, "peak_members", "peak_start", "peak_events")

"""Zone-free time arithmetic on ``timestamp_ntz`` and ``date`` columns.

Payment times carry no zone. ``unix_micros`` and ``timestampdiff`` go through
the session time zone and drift by an hour around daylight-saving changes, so
microseconds are taken from the day-time interval to the epoch instead, which
is exact and independent of the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# A bucket number no real time can reach; NULL times are kept in it.
NULL_BUCKET = 9_223_372_036_854_775_807


def epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def epoch_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zoneless timestamp, as ``bigint``."""
    seconds = (ts - epoch()).cast("decimal(18,6)")
    return (seconds * F.lit(MICROS_PER_SECOND)).cast("bigint")


def time_bucket(micros_column: str, width: int) -> Column:
    """Number of the ``width``-microsecond slot holding the named micros column.

    Floor division in 64-bit integers. NULL times map to :data:`NULL_BUCKET`,
    which sorts after every real slot.
    """
    c = micros_column
    return F.expr(f"CASE WHEN {c} IS NULL THEN {NULL_BUCKET}L "
                  f"ELSE ({c} - pmod({c}, {width}L)) div {width}L END")


def month_start(value: Column) -> Column:
    """First day of the calendar month of a date or zoneless timestamp."""
    return F.trunc(value.cast("date"), "month")


def calendar_months(start: Column, end: Column) -> Column:
    """Whole months of the calendar age from ``start`` to ``end`` (both dates).

    A month counts once the day of the month is reached again, so 2024-05-31
    to 2024-06-30 is 0 months and 2022-03-15 to 2024-06-30 is 27. When
    ``start`` is after ``end`` the age is counted backwards and negated.
    """
    def forward(a: Column, b: Column) -> Column:
        months = (F.year(b) - F.year(a)) * 12 + (F.month(b) - F.month(a))
        return months - F.when(F.dayofmonth(b) < F.dayofmonth(a), 1).otherwise(0)

    return F.when(start <= end, forward(start, end)).otherwise(-forward(end, start))


def month_component(start: Column, end: Column) -> Column:
    """The month field (-11 to 11) of the calendar age from ``start`` to ``end``.

    Years are dropped: 27 months gives 3. The sign follows the age.
    """
    return calendar_months(start, end) % 12

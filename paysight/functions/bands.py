"""Score ladders: the first matching band wins, no match or NULL gives the default."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def ladder(bands: Sequence[tuple[Column, object]], default=0) -> Column:
    """``CASE WHEN c1 THEN v1 WHEN c2 THEN v2 ... ELSE default END``.

    A NULL condition does not match and falls through to the next band.
    """
    expr = None
    for cond, value in bands:
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def points_above(value: Column, bands: Sequence[tuple[object, int]]) -> Column:
    """Points for ``value > threshold``, bands tried in the given order."""
    return ladder([(value > F.lit(t), p) for t, p in bands]).cast("int")


def points_below(value: Column, bands: Sequence[tuple[object, int]]) -> Column:
    """Points for ``value < threshold``, bands tried in the given order."""
    return ladder([(value < F.lit(t), p) for t, p in bands]).cast("int")


def label_at_least(score: Column, labels: Sequence[tuple[int, str]], default: str) -> Column:
    """The label of the first ``score >= floor`` band, else ``default``."""
    return ladder([(score >= F.lit(floor), label) for floor, label in labels], default)

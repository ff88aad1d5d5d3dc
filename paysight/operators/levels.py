"""Lasting shifts in daily series: the split into levels of least cost."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def best_levels(series: np.ndarray, least: int, price: float) -> list[list[int]]:
    """For each row of ``series`` the places where the levels of its best split begin, and its length.

    A split costs the squared distances to the means of its levels, and
    ``price`` times the mean of the whole row for each level. The best splits of all
    beginnings of the rows are found one after the other, each from the shorter ones.
    """
    count, days = series.shape
    sums = np.pad(np.cumsum(series, axis=1, dtype=np.float64), ((0, 0), (1, 0)))
    squares = np.pad(np.cumsum(series.astype(np.float64) ** 2, axis=1), ((0, 0), (1, 0)))
    fee = price * series.mean(axis=1)
    cost = np.full((count, days + 1), np.inf)
    cost[:, 0] = 0
    begins = np.zeros((count, days + 1), int)
    for end in range(least, days + 1):
        at = np.arange(end - least + 1)
        spread = squares[:, [end]] - squares[:, at] - (sums[:, [end]] - sums[:, at]) ** 2 / (end - at)
        whole = cost[:, at] + spread
        begins[:, end] = whole.argmin(axis=1)
        cost[:, end] = whole.min(axis=1) + fee
    out = []
    for row in begins:
        places = [days]
        while places[0]:
            places.insert(0, int(row[places[0]]))
        out.append(places)
    return out


def daily_levels(counts: DataFrame, keys: list[str], first: dt.date, last: dt.date, least: int = 14, price: float = 15) -> DataFrame:
    """Levels of the series of every key: ``level`` from 1, its first and last date and its mean.

    ``counts`` has string ``keys``, ``date`` and ``n``, at most once for each key and date from ``first`` to
    ``last``; missing dates count 0. A level has at least ``least`` dates. A series is one
    number per date, however many rows it sums up, so a task can split many at once.
    """
    days = (last - first).days + 1

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            series = np.zeros((len(batch), days))
            for row, cells in enumerate(batch["cells"].to_pylist()):
                for cell in cells:
                    series[row, cell["day"]] = cell["n"]
            rows = [(row, k + 1, a, b - 1, series[row, a:b].mean()) for row, places in enumerate(best_levels(series, least, price))
                    for k, (a, b) in enumerate(zip(places, places[1:]))]
            if rows:
                row, level, a, b, mean = zip(*rows)
                yield pa.record_batch([*(batch[k].take(pa.array(row)) for k in keys), pa.array(level, pa.int32()),
                                       pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(mean)],
                                      [*keys, "level", "a", "b", "daily"])

    cells = (counts.groupBy(*keys).agg(F.collect_list(F.struct(F.date_diff("date", F.lit(first)).alias("day"), "n")).alias("cells")))
    found = cells.mapInArrow(split, ", ".join(f"{k} string" for k in keys) + ", level int, a int, b int, daily double")
    return found.select(*keys, "level", F.date_add(F.lit(first), F.col("a")).alias("level_start"),
                        F.date_add(F.lit(first), F.col("b")).alias("level_end"), F.col("daily").alias("daily_payments"))

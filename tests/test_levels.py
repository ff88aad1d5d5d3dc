"""Splitting daily series into levels: every split tried on short series, planted shifts found."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np

from paysight.operators.levels import best_levels, daily_levels
from paysight.plans import corridors, reference_sql
from tests.sqlcheck import rows_of_sql


def cost(series, places, price):
    return sum(((series[a:b] - series[a:b].mean()) ** 2).sum() + price * series.mean() for a, b in zip(places, places[1:]))


def test_no_split_is_cheaper():
    draw = np.random.default_rng(3)
    rows = draw.poisson(4, (40, 16)) + np.where(np.arange(16) > draw.integers(2, 14, (40, 1)), 6, 0)
    rows[0] = 0
    for series, found in zip(rows, best_levels(rows, 3, 2)):
        splits = [[0, *inner, 16] for n in range(5) for inner in combinations(range(1, 16), n)]
        least = min(cost(series, p, 2) for p in splits if min(np.diff(p)) >= 3)
        assert min(np.diff(found)) >= 3 and np.isclose(cost(series, found, 2), least)


def test_planted_shifts_are_found(spark):
    first, last = dt.date(2024, 1, 1), dt.date(2024, 3, 30)
    rows = [(key, first + dt.timedelta(days=k), n) for key, places in (("up", [(0, 30, 5), (30, 90, 20)]), ("flat", [(0, 90, 5)]),
                                                                       ("late", [(50, 90, 9)]))
            for a, b, n in places for k in range(a, b)]
    found = daily_levels(spark.createDataFrame(rows, "key string, date date, n long"), ["key"], first, last)
    assert sorted((r.key, r.level, (r.level_start - first).days, (r.level_end - first).days, r.daily_payments) for r in found.collect()) == [
        ("flat", 1, 0, 89, 5), ("late", 1, 0, 49, 0), ("late", 2, 50, 89, 9), ("up", 1, 0, 29, 5), ("up", 2, 30, 89, 20)]


def test_levels_add_up_to_the_corridors_payments(spark, sf001):
    totals = {}
    for r in corridors.run_corridor_volume_breaks(spark, sf001).collect():
        key = (r.sender_country, r.receiver_country)
        totals[key] = totals.get(key, 0) + r.daily_payments * ((r.level_end - r.level_start).days + 1)
    sql = (f"SELECT sender_country, receiver_country, count(*) FROM ({reference_sql('payment_routes')}) "
           "WHERE transaction_category = 'Cross-Border' AND transaction_date BETWEEN '2024-01-01' AND '2024-06-30 23:59:59.999999' GROUP BY 1, 2")
    assert {k: round(v, 6) for k, v in totals.items()} == {(a, b): n for a, b, n in rows_of_sql(sf001, sql)[1]}

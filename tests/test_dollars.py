"""Payments in US dollars: hand-worked quotes, and the reports against their reference SQL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from paysight.operators.currency import with_dollars
from paysight.plans import dollars, reference_sql
from paysight.sources.schemas import EXCHANGE_RATES
from tests.sqlcheck import assert_same_rows

T0 = dt.datetime(2024, 3, 1, 10)


@pytest.mark.parametrize("name", ["payments_in_usd", "monthly_revenue_usd", "corridor_currency_mix", "wallet_currency_exposure"])
def test_report_matches_reference_sql(spark, sf001, name):
    assert_same_rows(getattr(dollars, f"run_{name}")(spark, sf001), sf001, reference_sql(name))


def test_the_last_valid_quote_applies(spark):
    hours = lambda h: T0 + dt.timedelta(hours=h)
    quotes = spark.createDataFrame([
        (1, "EUR", hours(0), D("1.1")), (2, "EUR", hours(5), D("1.2")), (3, "EUR", hours(5), D("1.3")),
        (4, "EUR", hours(6), D("0")), (5, "EUR", hours(7), None), (6, "EUR", None, D("9")), (7, "EUR", hours(8), D("-1")),
        (8, None, hours(0), D("7")), (9, "eur", hours(0), D("8"))], EXCHANGE_RATES)
    pays = [(10, "EUR", hours(-1)), (11, "EUR", hours(0)), (12, "EUR", hours(4.99)), (13, "EUR", hours(5)),
            (14, "EUR", hours(2000)), (15, None, hours(5)), (16, "EUR", None), (17, "XXX", hours(5))]
    rows = spark.createDataFrame([(i, c, t, D("-0.05") if i == 11 else D("10.00"), "kept") for i, c, t in pays],
                                 "transaction_id long, currency string, transaction_date timestamp_ntz, amount decimal(15,2), note string")
    found = {r.transaction_id: (r.rate_id, r.amount_usd) for r in with_dollars(rows, quotes).collect()}
    none = (None, None)
    assert found == {10: none, 11: (1, D("-0.06")), 12: (1, D("11.00")), 13: (3, D("13.00")), 14: (3, D("13.00")),
                     15: none, 16: none, 17: none}

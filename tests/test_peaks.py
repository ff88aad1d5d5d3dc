"""Shared addresses and safeguarded funds against their reference SQL, and busiest hours against a plain count."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from paysight.operators.peaks import busiest_hours, peaks_and_totals
from paysight.plans import addresses, reference_sql, safeguarding
from tests.sqlcheck import assert_same_rows


def test_shared_addresses_match_reference_sql(spark, sf001):
    assert_same_rows(addresses.run_shared_address_peaks(spark, sf001), sf001, reference_sql("shared_address_peaks"))


def test_safeguarded_funds_match_reference_sql(spark, sf001):
    assert_same_rows(safeguarding.run_safeguarded_funds(spark, sf001), sf001, reference_sql("safeguarded_funds"))


def test_busiest_hours_of_random_events(spark):
    draw = random.Random(8)
    # Times in steps of half an hour, give or take a microsecond, put many events on the edge of an hour.
    when = lambda: dt.datetime(2024, 1, 1) + draw.randrange(60) * dt.timedelta(minutes=30) + dt.timedelta(microseconds=draw.choice([0, 0, 1, -1]))
    rows = [(draw.choice("aaab"), draw.randrange(12), i, when()) for i in range(400)] + [("c", 1, 400, when())]
    found = busiest_hours(spark.createDataFrame(rows, "place string, who long, id long, at timestamp_ntz"), "place", "who").collect()
    wanted = set()
    for place in "abc":
        own = [r for r in rows if r[0] == place]
        hours = []
        for t in {r[3] for r in own}:
            inside = [r for r in own if t <= r[3] <= t + dt.timedelta(hours=1)]
            hours.append((-len({r[1] for r in inside}), t, len(inside)))
        members, start, events = min(hours)
        wanted.add((place, -members, start, events))
    assert {tuple(r) for r in found} == wanted


def test_peaks_and_totals_take_each_event_through_few_shuffles(spark):
    at = dt.datetime(2024, 1, 1)
    rows = [("a", 1, 1, at), ("a", 1, 1, at), ("a", 2, 2, at + dt.timedelta(hours=1)), ("a", 3, 3, at + dt.timedelta(hours=3))]
    found = peaks_and_totals(spark.createDataFrame(rows, "place string, who long, id long, at timestamp_ntz"), "place", "who")
    # The repeated row counts once.
    assert [tuple(r) for r in found.collect()] == [("a", 2, at, 2, 3, 3)]
    first_plan = found._jdf.queryExecution().executedPlan().toString().rpartition("Initial Plan")[2]
    assert first_plan.count("Exchange hashpartitioning") == 3 and "Join" not in first_plan


def test_both_wallets_of_a_payment_come_from_one_shuffle(spark):
    day = dt.date(2024, 1, 2)
    wallets = spark.createDataFrame([(1, "EUR"), (2, "EUR")], "wallet_id long, currency string")
    tx = spark.createDataFrame([(k, 1, 2, dt.datetime(2024, 1, 2, 9), "EUR", 5, "Completed") for k in (7, 7, 8)],
                               "transaction_id long, sender_wallet_id long, receiver_wallet_id long, transaction_date timestamp_ntz, "
                               "currency string, amount int, transaction_status string").withColumn("amount", F.col("amount").cast("decimal(15,2)"))
    rates = spark.createDataFrame([], "rate_id long, currency string, quoted_at timestamp_ntz, usd_rate decimal(18,8)")
    moves = safeguarding.wallet_moves(wallets, tx, rates, day, day)
    # Payments in the wallet's currency and in others are read apart, and the latter for two rates, each with its quotes.
    assert moves._jdf.queryExecution().executedPlan().toString().count("hashpartitioning(transaction_id") == 4
    # The repeated payment counts once.
    assert {tuple(r) for r in moves.collect()} == {(1, day, -10), (2, day, 10)}

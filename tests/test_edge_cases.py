"""Hand-worked cases on small tables built here, including slot boundaries and odd rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from paysight.operators.velocity import velocity_features
from paysight.plans import corridors, engagement, fraud, lending, value
from paysight.rules import EngagementRules, RevenueRules
from paysight.sources import schemas
from paysight.sources.tables import Tables

T0 = dt.datetime(2024, 3, 1, 10, 0, 0)


def ts(h=0, m=0, s=0, us=0, day=0):
    return T0 + dt.timedelta(days=day, hours=h, minutes=m, seconds=s, microseconds=us)


def tables(spark, users=(), wallets=(), tx=(), loans=(), flags=()):
    def user(r):
        uid, country = r[0], r[1]
        reg = r[2] if len(r) > 2 else dt.date(2023, 1, 1)
        tier = r[3] if len(r) > 3 else "Basic"
        return (uid, f"user{uid}", None, None, country, reg, "Verified", tier, None, True)

    def wallet(r):
        return (r[0], r[1], "Main", "USD", D("0.00"), None, None)

    def payment(r):
        tid, sender, receiver, amount, when = r[:5]
        status = r[5] if len(r) > 5 else "Completed"
        cc = r[6] if len(r) > 6 else None
        return (tid, sender, receiver, "P2P", amount, "USD", when, status, None, "Mobile", None, cc)

    return Tables(
        users=spark.createDataFrame([user(r) for r in users], schemas.USERS),
        wallets=spark.createDataFrame([wallet(r) for r in wallets], schemas.WALLETS),
        transactions=spark.createDataFrame([payment(r) for r in tx], schemas.TRANSACTIONS),
        fraud_flags=spark.createDataFrame(list(flags), schemas.FRAUD_FLAGS),
        loans=spark.createDataFrame(list(loans), schemas.LOANS),
    )


def by_id(df, key="transaction_id"):
    return {getattr(r, key): r for r in df.collect()}


def test_trailing_hour_includes_both_ends_and_equal_times(spark):
    # 10:00 and 11:00 sit in different one-hour slots; 11:00 is exactly one hour later.
    t = tables(spark, users=[(1, "US")], wallets=[(10, 1)],
               tx=[(1, 10, None, D("1"), ts(0)), (2, 10, None, D("2"), ts(1)), (3, 10, None, D("4"), ts(1)),
                   (4, 10, None, D("8"), ts(1, us=1)), (4, 10, None, D("8"), ts(1, us=1))])  # last row replayed
    rows = by_id(fraud.scored_payments(t))
    assert [rows[i].transactions_last_hour for i in (1, 2, 3, 4)] == [1, 3, 3, 3]
    assert [rows[i].amount_last_hour for i in (1, 2, 3, 4)] == [D("1"), D("7"), D("7"), D("14")]


def test_null_times_see_only_null_times(spark):
    t = tables(spark, users=[(1, "US")], wallets=[(10, 1)],
               tx=[(1, 10, None, D("16"), None), (2, 10, None, None, None), (3, 10, None, D("5"), ts(0))])
    rows = by_id(fraud.scored_payments(t))
    assert (rows[1].transactions_last_hour, rows[1].amount_last_hour) == (2, D("16"))
    assert (rows[2].transactions_last_hour, rows[2].amount_last_hour) == (2, D("16"))
    assert rows[3].transactions_last_hour == 1


def test_size_factor_is_exact_at_three_times_the_mean(spark):
    # 100 is exactly 3 x mean(20, 20, 20, 20, 20, 100) = 3 x 33.33...; a rounded mean would give 20 points.
    tx = [(i, 10, None, D("20"), ts(day=i)) for i in range(1, 6)] + [(6, 10, None, D("100"), ts(day=6))]
    t = tables(spark, users=[(1, "US")], wallets=[(10, 1)], tx=tx)
    assert by_id(fraud.scored_payments(t))[6].size_points == 10


def test_velocity_counts_and_sum_bands(spark):
    tx = [(i, 10, None, D("100"), ts(m=i)) for i in range(1, 12)]
    t = tables(spark, users=[(1, "US")], wallets=[(10, 1)], tx=tx)
    rows = by_id(fraud.velocity_risk(t))
    assert set(rows) == set(range(4, 12))
    assert rows[4].risk_score == 10 and rows[4].risk_category == "Normal"
    assert rows[6].risk_score == 20 and rows[11].risk_score == 30


def test_travel_labels_gaps_ties_and_nulls(spark):
    users = [(1, "US"), (2, "US"), (3, "US"), (4, "US")]
    wallets = [(10, 1), (20, 2), (30, 3), (40, 4), (41, 4)]
    tx = [
        (1, 10, None, D("1"), ts(0), "Completed", "US"), (2, 10, None, D("1"), ts(3, 59, 59), "Completed", "GB"),
        (3, 20, None, D("1"), ts(0), "Completed", "US"), (4, 20, None, D("1"), ts(4), "Completed", "FR"),
        (5, 20, None, D("1"), ts(16), "Completed", "DE"),
        (6, 30, None, D("1"), ts(0), "Completed", "US"), (7, 30, None, D("1"), ts(1), "Completed", None),
        (8, 30, None, D("1"), ts(2), "Completed", "GB"),
        (9, 40, None, D("1"), ts(0), "Completed", "US"), (10, 40, None, D("1"), ts(1), "Failed", "FR"),
        (11, 41, None, D("1"), ts(2), "Completed", "GB"),
        (12, 41, None, D("1"), ts(day=3), "Completed", "KE"), (13, 40, None, D("1"), ts(day=3), "Completed", "NG"),
    ]
    rows = by_id(fraud.impossible_travel(tables(spark, users, wallets, tx)))
    assert rows[2].anomaly_type == "Impossible Travel" and rows[2].hours_between_transactions == D("4.00")
    assert rows[4].anomaly_type == "Suspicious Travel" and 5 not in rows
    assert 7 not in rows and 8 not in rows
    assert rows[11].previous_country == "US" and rows[11].hours_between_transactions == D("2.00")
    # Equal times: the larger id comes second; the hop from days earlier crosses day slots.
    assert 12 not in rows and rows[13].previous_country == "KE" and rows[13].hours_between_transactions == D("0.00")


def test_lifetime_value_worked_example(spark):
    loans = [(1, 1, D("1000000.00"), D("12.00"), 7, dt.date(2024, 1, 1), None, "Disbursed", 700,
              D("5000.00"), "Employed")]
    t = tables(spark, users=[(1, "US", dt.date(2022, 3, 15), "Premium")], wallets=[(10, 1)],
               tx=[(1, 10, None, D("1000.00"), ts(0))], loans=loans)
    r = value.customer_lifetime_value(t, RevenueRules(as_of=dt.date(2024, 6, 30))).collect()[0]
    assert (r.months_active, r.transaction_fee_revenue, r.loan_interest_revenue, r.subscription_revenue,
            r.total_customer_ltv, r.avg_monthly_revenue) == (3, D("15.00"), D("70000.00"), D("30.00"),
                                                             D("70045.00"), D("23348.33"))
    r = value.customer_lifetime_value(t, RevenueRules(as_of=dt.date(2024, 6, 30), tenure="total")).collect()[0]
    assert (r.months_active, r.subscription_revenue, r.total_customer_ltv, r.avg_monthly_revenue) == (
        27, D("270.00"), D("70285.00"), D("2603.15"))


def test_lifetime_value_rounds_once(spark):
    loans = [(1, 1, D("1.00"), D("2.00"), 3, dt.date(2024, 1, 1), None, "Repaid", 700, D("5000.00"), "Employed")]
    t = tables(spark, users=[(1, "US")], wallets=[(10, 1)], tx=[(1, 10, None, D("1.00"), ts(0))], loans=loans)
    r = value.customer_lifetime_value(t, RevenueRules(as_of=dt.date(2024, 6, 30))).collect()[0]
    assert (r.transaction_fee_revenue, r.loan_interest_revenue, r.total_customer_ltv) == (
        D("0.02"), D("0.01"), D("0.02"))


def test_loan_ratios_and_lookbacks(spark):
    loans = [(1, 1, D("12000.00"), D("0.00"), 12, dt.date(2024, 4, 1), None, "Approved", 700, D("2000.00"),
              "Employed")]
    tx = [(1, 10, None, D("1"), dt.datetime(2024, 1, 1, 23, 59, 59, 999999)),
          (2, 10, None, D("1"), dt.datetime(2024, 1, 2)),
          (3, 10, None, D("1"), dt.datetime(2024, 3, 1), "Failed"),
          (4, 10, None, D("1"), dt.datetime(2024, 12, 1))]
    t = tables(spark, users=[(1, "US")], wallets=[(10, 1)], tx=tx, loans=loans)
    r = lending.loan_default_risk(t).collect()[0]
    assert (r.dti_ratio_pct, r.payment_to_income_pct, r.transaction_count_last_90_days) == (
        D("50.00"), D("50.00"), 3)
    assert r.default_risk_score == 20 + 10
    r = lending.loan_default_risk_bounded_lookback(t).collect()[0]
    assert r.transaction_count_last_90_days == 2


def test_week_over_week_by_rows_and_by_calendar(spark):
    days = [1, 2, 3, 5, 6, 7, 8, 9]
    users = [(u, "US") for u in range(1, 5)]
    wallets = [(u * 10, u) for u in range(1, 5)]
    tx, tid = [], 0
    for d in days:
        n = 2 if d == 1 else 3 if d == 9 else 1
        for u in range(1, n + 1):
            tid += 1
            tx.append((tid, u * 10, None, D("1"), dt.datetime(2024, 1, d, 12)))
    t = tables(spark, users, wallets, tx)
    row = by_id(engagement.engagement_metrics(t), "activity_date")[dt.date(2024, 1, 9)]
    assert (row.dau_7_days_ago, row.wow_growth_pct) == (2, D("50.00"))
    row = by_id(engagement.engagement_metrics(t, EngagementRules(lag="calendar")), "activity_date")[dt.date(2024, 1, 9)]
    assert (row.dau_7_days_ago, row.wow_growth_pct) == (1, D("200.00"))


def test_corridors_are_directed_and_ranked(spark):
    users = [(1, "US"), (2, "MX"), (3, None)]
    wallets = [(10, 1), (20, 2), (30, 3)]
    tx = [(1, 10, 20, D("100.00"), ts(0)), (2, 10, 20, D("50.50"), ts(1)), (3, 20, 10, D("150.50"), ts(2)),
          (4, 10, None, D("9.00"), ts(3)), (5, 30, 10, D("7.00"), ts(4))]
    rows = by_id(corridors.payment_corridors(tables(spark, users, wallets, tx)), "corridor")
    assert set(rows) == {"US → MX", "MX → US"}
    for r in rows.values():
        assert (r.total_volume, r.fx_revenue, r.fx_revenue_rate_pct, r.corridor_rank) == (
            D("150.50"), D("4.52"), D("3.00"), 1)


def test_zero_corridor_volume_fails_unless_switched(spark):
    from paysight.rules import CorridorRules
    users = [(1, "US"), (2, "MX")]
    t = tables(spark, users, [(10, 1), (20, 2)], [(1, 10, 20, D("10.00"), ts(0)), (2, 10, 20, D("-10.00"), ts(1))])
    with pytest.raises(Exception):
        corridors.payment_corridors(t).collect()
    r = corridors.payment_corridors(t, CorridorRules(on_zero="null")).collect()[0]
    assert r.fx_revenue_rate_pct is None


def test_untimed_payments_of_far_apart_ids_count_together(spark):
    rows = [(1, 7, D("2.00"), None), (5_000_000, 7, None, None), (9_000_000, 7, D("3.00"), None), (9_000_000, 7, D("3.00"), None),
            (2, 7, D("10.00"), dt.datetime(2024, 1, 1)), (3, 8, None, None)]
    found = velocity_features(spark.createDataFrame(
        rows, "transaction_id long, sender_wallet_id long, amount decimal(15,2), transaction_date timestamp_ntz"))
    assert {r.transaction_id: (r.transactions_last_hour, r.amount_last_hour, r.wallet_amount_count) for r in found.collect()} == {
        1: (3, D("5.00"), 3), 5_000_000: (3, D("5.00"), 3), 9_000_000: (3, D("5.00"), 3), 2: (1, D("10.00"), 3), 3: (1, None, 0)}

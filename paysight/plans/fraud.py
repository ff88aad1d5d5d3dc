"""Fraud reports: velocity risk and impossible travel.

Each report is a function of the declared tables and a rule set; the
``run_*`` functions open the tables stored under a folder and build the same
report, which is how the reports are scheduled.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.functions.exact import round_div, scaled
from paysight.operators.payments import completed_payments, owned_payments
from paysight.operators.travel import location_hops, travel_labels
from paysight.operators.velocity import velocity_features, velocity_scores
from paysight.rules import TravelRules, VelocityRules
from paysight.sources.tables import Tables, open_tables

VELOCITY_COLUMNS = ["transaction_id", "username", "amount", "transaction_date",
                    "transactions_last_hour", "amount_last_hour", "user_avg_transaction",
                    "risk_score", "risk_category"]


def scored_payments(t: Tables, rules: VelocityRules = VelocityRules()) -> DataFrame:
    """Every completed payment with its velocity features, points, score and category."""
    pays = owned_payments(t.transactions, t.wallets, t.users, "amount", "transaction_date", unique=False)
    feats = velocity_features(pays, rules.window_micros, carry=("user_id",))
    return velocity_scores(feats, rules)


def velocity_risk(t: Tables, rules: VelocityRules = VelocityRules()) -> DataFrame:
    """Payments scoring above zero on hourly count, hourly sum and size against the wallet mean.

    ``user_avg_transaction`` is the wallet mean the size factor used, rounded
    half away from zero to cents. Sorted by score, then time, both
    descending with NULLs first.
    """
    pays = owned_payments(t.transactions, t.wallets, t.users, "amount", "transaction_date", unique=False)
    return velocity_report(pays, t.users, rules).orderBy(
        F.col("risk_score").desc_nulls_first(), F.col("transaction_date").desc_nulls_first())


def velocity_report(payments: DataFrame, users: DataFrame, rules: VelocityRules = VelocityRules(),
                    keep: tuple = ()) -> DataFrame:
    """The velocity report rows for ``payments`` (owned completed payments with ``user_id``), unsorted.

    ``keep`` names extra payment columns passed through to the rows.
    """
    feats = velocity_features(payments, rules.window_micros, carry=("user_id", *keep))
    scored = velocity_scores(feats, rules).filter(F.col("risk_score") > 0)
    if rules.baseline == "prior":
        s, c = F.col("prior_amount_sum"), F.col("prior_amount_count")
    else:
        s, c = F.col("wallet_amount_sum"), F.col("wallet_amount_count")
    mean = round_div(scaled(s, 2), c * F.lit(100), 2, null_on_zero=True)
    names = users.select("user_id", "username")
    return scored.join(names, "user_id", "inner").select(
        "transaction_id", "username", "amount", "transaction_date", "transactions_last_hour",
        F.col("amount_last_hour").cast("decimal(38,2)").alias("amount_last_hour"),
        mean.alias("user_avg_transaction"),
        "risk_score", "risk_category", *keep)


def velocity_risk_prior_baseline(t: Tables, rules: VelocityRules = VelocityRules()) -> DataFrame:
    """Velocity risk whose size factor uses only the wallet's strictly earlier payments."""
    return velocity_risk(t, replace(rules, baseline="prior"))


def impossible_travel(t: Tables, rules: TravelRules = TravelRules()) -> DataFrame:
    """Consecutive payments of a user from different countries under 12 hours apart.

    Sorted by the unrounded gap, ascending; ``hours_between_transactions``
    is the gap in hours rounded half away from zero to 2 places.
    """
    pays = owned_payments(t.transactions, t.wallets, t.users,
                          "amount", "transaction_date", "country_code", unique=False)
    report = travel_report(pays, t.users, rules, keep_gap=True, merge_copies=True)
    return report.orderBy(F.col("gap_microseconds").asc_nulls_last()).drop("gap_microseconds")


def travel_report(payments: DataFrame, users: DataFrame, rules: TravelRules = TravelRules(),
                  keep_gap: bool = False, keep: tuple = (), merge_copies: bool = False) -> DataFrame:
    """Impossible-travel rows for ``payments`` (owned completed payments with ``user_id``), unsorted.

    ``keep`` names extra payment columns passed through to the rows.
    """
    hops = travel_labels(location_hops(payments, rules, carry=("amount", *keep), merge_copies=merge_copies),
                         rules)
    flagged = hops.filter(F.col("anomaly_type") != "Normal")
    names = users.select("user_id", "username")
    hours = round_div(F.col("gap_microseconds"), F.lit(3_600_000_000), 2)
    cols = ["transaction_id", "username", "transaction_date", "previous_country",
            F.col("country_code").alias("current_country"),
            hours.alias("hours_between_transactions"), "amount", "anomaly_type"]
    if keep_gap:
        cols.append("gap_microseconds")
    cols.extend(keep)
    return flagged.join(names, "user_id", "inner").select(*cols)


def payment_hops(t: Tables, rules: TravelRules = TravelRules()) -> DataFrame:
    """Location hops of every completed payment (the stage behind impossible travel)."""
    pays = owned_payments(t.transactions, t.wallets, t.users, "transaction_date", "country_code")
    return location_hops(pays, rules)


def run_velocity_risk(spark: SparkSession, path: str) -> DataFrame:
    return velocity_risk(open_tables(spark, path))


def run_velocity_risk_prior_baseline(spark: SparkSession, path: str) -> DataFrame:
    return velocity_risk_prior_baseline(open_tables(spark, path))


def run_impossible_travel(spark: SparkSession, path: str) -> DataFrame:
    return impossible_travel(open_tables(spark, path))


def run_completed_payments(spark: SparkSession, path: str) -> DataFrame:
    t = open_tables(spark, path)
    return completed_payments(t.transactions, t.wallets, t.users)


def run_velocity_features(spark: SparkSession, path: str) -> DataFrame:
    t = open_tables(spark, path)
    pays = owned_payments(t.transactions, t.wallets, t.users, "amount", "transaction_date", unique=False)
    return velocity_features(pays).select(
        "transaction_id", "sender_wallet_id", "transactions_last_hour", "amount_last_hour",
        "wallet_amount_sum", "wallet_amount_count")


def run_velocity_scores(spark: SparkSession, path: str) -> DataFrame:
    return scored_payments(open_tables(spark, path)).select(
        "transaction_id", "count_points", "size_points", "sum_points", "risk_score", "risk_category")


def run_location_hops(spark: SparkSession, path: str) -> DataFrame:
    return payment_hops(open_tables(spark, path)).select(
        "transaction_id", "user_id", "transaction_date", "country_code", "previous_country",
        "previous_transaction_date", "gap_microseconds")


def run_travel_labels(spark: SparkSession, path: str) -> DataFrame:
    return travel_labels(payment_hops(open_tables(spark, path))).select("transaction_id", "anomaly_type")

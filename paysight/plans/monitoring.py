"""Operational reports: payment success, KYC compliance, fraud-flag outcomes,
merchant volume, busiest senders, retention, country engagement, device
changes and the agreement of the fraud rules with investigators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysight.functions.exact import round_div, scaled
from paysight.functions.timeops import month_start
from paysight.operators.payments import (completed, completed_payments, one_per_transaction,
                                         owned_payments)
from paysight.operators.sequence import with_previous
from paysight.operators.travel import location_hops, travel_labels
from paysight.plans.fraud import scored_payments
from paysight.plans.lending import scored_loans
from paysight.rules import TravelRules
from paysight.sources.tables import Tables, open_tables

STATUSES = ("Completed", "Failed", "Pending", "Reversed")
CONFIRMED = "Confirmed_Fraud"
CLEARED = "Cleared"


def pct(numerator, denominator, null_on_zero: bool = True):
    """``100 * numerator / denominator`` for integer counts, rounded half away from zero."""
    return round_div(numerator * F.lit(100), denominator, 2, null_on_zero).cast("decimal(8,2)")


def payment_success_rates(tx: DataFrame) -> DataFrame:
    """Attempts and outcomes per day, transaction type and device, with the completed share."""
    rows = one_per_transaction(tx.select("transaction_id", "transaction_date", "transaction_type",
                                         "device_type", "transaction_status"))
    status = F.col("transaction_status")
    counts = {s.lower(): F.count(F.when(status == F.lit(s), 1)).cast("bigint").alias(s.lower())
              for s in STATUSES}
    agg = rows.groupBy(F.col("transaction_date").cast("date").alias("activity_date"),
                       "transaction_type", "device_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("attempts"), *counts.values())
    other = F.col("attempts") - sum((F.col(s.lower()) for s in STATUSES), F.lit(0))
    return agg.select("activity_date", "transaction_type", "device_type", "attempts",
                      *[s.lower() for s in STATUSES], other.cast("bigint").alias("other_status"),
                      pct(F.col("completed"), F.col("attempts")).alias("success_rate_pct"))


def kyc_compliance_summary(t: Tables) -> DataFrame:
    """Users, active users, paying users and completed volume per KYC status, with volume share."""
    pays = owned_payments(t.transactions, t.wallets, t.users, "amount")
    per_user = pays.groupBy("user_id").agg(F.sum("amount").alias("_vol"), F.lit(1).alias("_pays"))
    total = per_user.select(F.sum("_vol")).scalar()
    users = t.users.select("user_id", "kyc_status", "is_active")
    joined = users.join(per_user, "user_id", "left")
    agg = joined.groupBy("kyc_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("users"),
        F.count(F.when(F.col("is_active"), 1)).cast("bigint").alias("active_users"),
        F.count("_pays").cast("bigint").alias("paying_users"),
        F.sum("_vol").cast("decimal(25,2)").alias("completed_volume"))
    share = round_div(scaled(F.col("completed_volume"), 2) * F.lit(100), scaled(total, 2), 2,
                      null_on_zero=True).cast("decimal(8,2)")
    return agg.withColumn("volume_share_pct", share)


def fraud_flag_outcomes(flags: DataFrame) -> DataFrame:
    """Flag volumes, open backlog, confirmations and confirmation rate per flag type and month."""
    status = F.col("investigation_status")
    agg = flags.groupBy("flag_type", month_start(F.col("flagged_date")).alias("flag_month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("flags"),
        F.count_distinct("transaction_id").cast("bigint").alias("flagged_transactions"),
        F.count(F.when(status == "Open", 1)).cast("bigint").alias("open"),
        F.count(F.when(status == CLEARED, 1)).cast("bigint").alias("cleared"),
        F.count(F.when(status == CONFIRMED, 1)).cast("bigint").alias("confirmed"),
        F.sum("risk_score").alias("_rs"), F.count("risk_score").alias("_rn"))
    other = F.col("flags") - F.col("open") - F.col("cleared") - F.col("confirmed")
    return agg.select(
        "flag_type", "flag_month", "flags", "flagged_transactions", "open", "cleared", "confirmed",
        other.cast("bigint").alias("other_status"),
        pct(F.col("confirmed"), F.col("confirmed") + F.col("cleared")).alias("confirmation_rate_pct"),
        round_div(scaled(F.col("_rs"), 2), F.col("_rn") * F.lit(100), 2, null_on_zero=True)
        .cast("decimal(8,2)").alias("avg_risk_score"))


def merchant_category_volume(tx: DataFrame, wallets: DataFrame) -> DataFrame:
    """Completed merchant and bill payments per month, type and category, with distinct payers."""
    pays = completed(tx, "transaction_date", "transaction_type", "merchant_category",
                     "amount", "sender_wallet_id")
    pays = pays.filter(F.col("transaction_type").isin("Merchant", "Bill_Payment"))
    owners = wallets.select(F.col("wallet_id").alias("sender_wallet_id"), F.col("user_id").alias("_owner"))
    joined = pays.join(owners, "sender_wallet_id", "left")
    agg = joined.groupBy(month_start(F.col("transaction_date")).alias("activity_month"),
                         "transaction_type", "merchant_category").agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.sum("amount").cast("decimal(25,2)").alias("volume"),
        F.count_distinct("_owner").cast("bigint").alias("payers"),
        F.count("amount").alias("_n"))
    avg = round_div(scaled(F.col("volume"), 2), F.col("_n") * F.lit(100), 2, null_on_zero=True)
    return agg.select("activity_month", "transaction_type", "merchant_category", "payments", "volume",
                      "payers", avg.cast("decimal(18,2)").alias("avg_amount"))


def top_sender_wallets(tx: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` busiest sender wallets of each day by completed payments, ties included.

    A day's rank is 1 + wallets with more payments that day. It is computed
    on the histogram of payment counts per day (one row per day and distinct
    count), never on all wallets of a day in one task; only the histogram
    rows within the cut (at most ``top`` per day) are broadcast back.
    """
    pays = completed(tx, "sender_wallet_id", "transaction_date", "amount").filter(
        F.col("sender_wallet_id").isNotNull() & F.col("transaction_date").isNotNull())
    per_wallet = pays.groupBy(F.col("transaction_date").cast("date").alias("activity_date"),
                              "sender_wallet_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.sum("amount").cast("decimal(25,2)").alias("volume"))
    hist = per_wallet.groupBy("activity_date", "payments").agg(F.count(F.lit(1)).alias("_wallets"))
    more = Window.partitionBy("activity_date").orderBy(F.col("payments").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = hist.select("activity_date", "payments",
                         (F.lit(1) + F.coalesce(F.sum("_wallets").over(more), F.lit(0))).cast("bigint")
                         .alias("day_rank")).filter(F.col("day_rank") <= top)
    return per_wallet.join(F.broadcast(ranked), ["activity_date", "payments"], "inner").select(
        "activity_date", "sender_wallet_id", "payments", "volume", "day_rank")


def unverified_user_activity(t: Tables) -> DataFrame:
    """Users whose KYC is not exactly Verified but who send completed payments."""
    pays = owned_payments(t.transactions, t.wallets, t.users, "amount", "transaction_date")
    users = t.users.select("user_id", "kyc_status").filter(
        F.col("kyc_status").isNull() | (F.col("kyc_status") != "Verified"))
    return pays.join(users, "user_id", "inner").groupBy("user_id", "kyc_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.sum("amount").cast("decimal(25,2)").alias("volume"),
        F.min("transaction_date").alias("first_payment"),
        F.max("transaction_date").alias("last_payment"))


def engagement_by_country(t: Tables) -> DataFrame:
    """Monthly active paying users, payments and volume per home country (exact strings)."""
    pays = owned_payments(t.transactions, t.wallets, t.users, "amount", "transaction_date")
    joined = pays.join(t.users.select("user_id", "country"), "user_id", "inner")
    return joined.groupBy(month_start(F.col("transaction_date")).alias("activity_month"), "country").agg(
        F.count_distinct("user_id").cast("bigint").alias("mau"),
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.sum("amount").cast("decimal(25,2)").alias("volume"))


def retention_cohorts(t: Tables) -> DataFrame:
    """Share of each registration-month cohort paying in each later month."""
    users = (t.users.filter(F.col("registration_date").isNotNull())
             .select("user_id", month_start(F.col("registration_date")).alias("cohort_month")))
    sizes = users.groupBy("cohort_month").agg(F.count(F.lit(1)).cast("bigint").alias("cohort_size"))
    pays = owned_payments(t.transactions, t.wallets, t.users, "transaction_date").filter(
        F.col("transaction_date").isNotNull())
    active = pays.select("user_id", month_start(F.col("transaction_date")).alias("activity_month")).distinct()
    joined = active.join(users, "user_id", "inner")
    since = ((F.year("activity_month") - F.year("cohort_month")) * 12
             + F.month("activity_month") - F.month("cohort_month")).cast("int")
    counts = (joined.select("cohort_month", since.alias("months_since"), "user_id")
              .filter(F.col("months_since") >= 0)
              .groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).cast("bigint").alias("active_users")))
    out = counts.join(sizes, "cohort_month", "inner")
    return out.select("cohort_month", "months_since", "cohort_size", "active_users",
                      pct(F.col("active_users"), F.col("cohort_size")).alias("retention_pct"))


def velocity_alert_daily_summary(t: Tables) -> DataFrame:
    """Velocity-flagged payments per day and risk category: count, amount, wallets, top score."""
    flagged = scored_payments(t).filter(F.col("risk_score") > 0)
    return flagged.groupBy(F.col("transaction_date").cast("date").alias("activity_date"), "risk_category").agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.sum("amount").cast("decimal(25,2)").alias("total_amount"),
        F.count_distinct("sender_wallet_id").cast("bigint").alias("wallets"),
        F.max("risk_score").cast("int").alias("max_score"))


def device_change_alerts(t: Tables, within_micros: int = 86_400_000_000,
                         rules: TravelRules = TravelRules()) -> DataFrame:
    """Completed payments from another device type than the user's previous payment within 24 hours."""
    pays = owned_payments(t.transactions, t.wallets, t.users, "transaction_date", "device_type")
    seq = with_previous(pays.select("transaction_id", "user_id", "transaction_date", "device_type"),
                        "user_id", "transaction_date", "transaction_id", ["device_type"], rules.slot_micros)
    gap = (F.col("_t") - F.col("_prev_t")).cast("bigint")
    out = seq.select("transaction_id", "user_id", "transaction_date",
                     F.col("previous_device_type").alias("previous_device"),
                     F.col("device_type").alias("current_device"), gap.alias("gap_microseconds"))
    return out.filter(F.col("previous_device").isNotNull() & F.col("current_device").isNotNull()
                      & (F.col("previous_device") != F.col("current_device"))
                      & (F.col("gap_microseconds") < within_micros))


def travel_alerts(t: Tables, rules: TravelRules = TravelRules()) -> DataFrame:
    """Hops labelled impossible or suspicious (the rows of the impossible-travel report)."""
    pays = owned_payments(t.transactions, t.wallets, t.users, "transaction_date", "country_code")
    return travel_labels(location_hops(pays, rules), rules).filter(F.col("anomaly_type") != "Normal")


def flag_outcomes_per_transaction(flags: DataFrame) -> DataFrame:
    """Per flagged transaction: confirmed (some flag confirmed) or cleared (cleared, none confirmed)."""
    status = F.col("investigation_status")
    agg = flags.groupBy("transaction_id").agg(
        F.max(F.when(status == CONFIRMED, 1).otherwise(0)).alias("_conf"),
        F.max(F.when(status == CLEARED, 1).otherwise(0)).alias("_clear"))
    return agg.select("transaction_id", (F.col("_conf") == 1).alias("confirmed"),
                      ((F.col("_conf") == 0) & (F.col("_clear") == 1)).alias("cleared"))


def rule_flag_agreement(t: Tables) -> DataFrame:
    """Precision and recall of the velocity and travel rules against investigated flags."""
    velocity = (scored_payments(t).filter((F.col("risk_score") > 0) & (F.col("risk_category") != "Normal"))
                .select("transaction_id", F.lit("velocity").alias("rule")))
    travel = travel_alerts(t).select("transaction_id", F.lit("travel").alias("rule"))
    outcomes = flag_outcomes_per_transaction(t.fraud_flags)
    pays = completed_payments(t.transactions, t.wallets, t.users).select("transaction_id")
    confirmed_total = (pays.join(outcomes.filter("confirmed"), "transaction_id", "left_semi")
                       .select(F.count(F.lit(1))).scalar())
    # Both rules have a row, also when one flags nothing.
    rules = t.transactions.sparkSession.createDataFrame([("velocity",), ("travel",)], "rule string")
    flagged = rules.join(velocity.unionByName(travel).join(outcomes, "transaction_id", "left"), "rule", "left")
    agg = flagged.groupBy("rule").agg(
        F.count("transaction_id").cast("bigint").alias("flagged"),
        F.count(F.when(F.col("confirmed"), 1)).cast("bigint").alias("flagged_confirmed"),
        F.count(F.when(F.col("cleared"), 1)).cast("bigint").alias("flagged_cleared"))
    agg = agg.withColumn("confirmed_total", confirmed_total.cast("bigint"))
    return agg.select(
        "rule", "flagged", "flagged_confirmed", "flagged_cleared", "confirmed_total",
        pct(F.col("flagged_confirmed"), F.col("flagged_confirmed") + F.col("flagged_cleared"))
        .alias("precision_pct"),
        pct(F.col("flagged_confirmed"), F.col("confirmed_total")).alias("recall_pct"))


def user_risk_profile(t: Tables) -> DataFrame:
    """One row per user with velocity, travel, confirmed-fraud and loan-risk signals.

    Each signal is aggregated per user on its own and the partial rows are
    stacked and summed, so no user-level outer join fans out.
    """
    zero = F.lit(0).cast("bigint")
    none_int = F.lit(None).cast("int")

    def part(df, va=zero, mvs=none_int, ta=zero, it=zero, cf=zero, la=zero, mdr=none_int):
        return df.select("user_id", va.alias("va"), mvs.alias("mvs"), ta.alias("ta"), it.alias("it"),
                         cf.alias("cf"), la.alias("la"), mdr.alias("mdr"))

    velocity = scored_payments(t).filter((F.col("risk_score") > 0) & (F.col("risk_category") != "Normal"))
    velocity = velocity.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.max("risk_score").alias("m"))
    travel = travel_alerts(t).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("anomaly_type") == "Impossible Travel", 1)).alias("i"))
    sent = one_per_transaction(t.transactions.select("transaction_id", "sender_wallet_id"))
    owners = t.wallets.select(F.col("wallet_id").alias("sender_wallet_id"), "user_id")
    confirmed = (t.fraud_flags.filter(F.col("investigation_status") == CONFIRMED).select("transaction_id")
                 .join(sent, "transaction_id", "inner").join(owners, "sender_wallet_id", "inner")
                 .groupBy("user_id").agg(F.count(F.lit(1)).alias("n")))
    loans = scored_loans(t).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"),
                                                    F.max("default_risk_score").alias("m"))
    stacked = (part(velocity, va=F.col("n"), mvs=F.col("m").cast("int"))
               .unionByName(part(travel, ta=F.col("n"), it=F.col("i")))
               .unionByName(part(confirmed, cf=F.col("n")))
               .unionByName(part(loans, la=F.col("n"), mdr=F.col("m").cast("int"))))
    agg = stacked.groupBy("user_id").agg(
        F.sum("va").cast("bigint").alias("velocity_alerts"),
        F.max("mvs").cast("int").alias("max_velocity_score"),
        F.sum("ta").cast("bigint").alias("travel_alerts"),
        F.sum("it").cast("bigint").alias("impossible_travel"),
        F.sum("cf").cast("bigint").alias("confirmed_flags"),
        F.sum("la").cast("bigint").alias("loan_applications"),
        F.max("mdr").cast("int").alias("max_default_risk_score"))
    nonzero = (F.col("velocity_alerts") + F.col("travel_alerts") + F.col("confirmed_flags")
               + F.col("loan_applications")) > 0
    return agg.join(t.users.select("user_id"), "user_id", "left_semi").filter(nonzero)


def approx_amount_quantiles(tx: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of completed amounts per transaction type.

    ``percentile_approx`` merges quantile sketches map-side; with accuracy
    ``a`` the rank error is at most ``n / a``, and the values returned are
    amounts of the group.
    """
    pays = completed(tx, "transaction_type", "amount").filter(F.col("amount").isNotNull())
    agg = pays.groupBy("transaction_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return agg.select("transaction_type", "payments",
                      *[F.col("_q")[i].cast("decimal(15,2)").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def run_payment_success_rates(spark: SparkSession, path: str) -> DataFrame:
    return payment_success_rates(open_tables(spark, path).transactions)


def run_kyc_compliance_summary(spark: SparkSession, path: str) -> DataFrame:
    return kyc_compliance_summary(open_tables(spark, path))


def run_fraud_flag_outcomes(spark: SparkSession, path: str) -> DataFrame:
    return fraud_flag_outcomes(open_tables(spark, path).fraud_flags)


def run_merchant_category_volume(spark: SparkSession, path: str) -> DataFrame:
    t = open_tables(spark, path)
    return merchant_category_volume(t.transactions, t.wallets)


def run_top_sender_wallets(spark: SparkSession, path: str) -> DataFrame:
    return top_sender_wallets(open_tables(spark, path).transactions)


def run_unverified_user_activity(spark: SparkSession, path: str) -> DataFrame:
    return unverified_user_activity(open_tables(spark, path))


def run_engagement_by_country(spark: SparkSession, path: str) -> DataFrame:
    return engagement_by_country(open_tables(spark, path))


def run_retention_cohorts(spark: SparkSession, path: str) -> DataFrame:
    return retention_cohorts(open_tables(spark, path))


def run_velocity_alert_daily_summary(spark: SparkSession, path: str) -> DataFrame:
    return velocity_alert_daily_summary(open_tables(spark, path))


def run_device_change_alerts(spark: SparkSession, path: str) -> DataFrame:
    return device_change_alerts(open_tables(spark, path))


def run_rule_flag_agreement(spark: SparkSession, path: str) -> DataFrame:
    return rule_flag_agreement(open_tables(spark, path))


def run_user_risk_profile(spark: SparkSession, path: str) -> DataFrame:
    return user_risk_profile(open_tables(spark, path))


def run_approx_amount_quantiles(spark: SparkSession, path: str) -> DataFrame:
    return approx_amount_quantiles(open_tables(spark, path).transactions)

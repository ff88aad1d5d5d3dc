"""Customer value reports: lifetime value, value segments and churn risk."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.functions.bands import ladder
from paysight.functions.exact import round_div, round_money, scaled
from paysight.functions.ranking import SortKey, with_rank
from paysight.operators.payments import owned_payments
from paysight.operators.revenue import (INTEREST_DIVISOR, as_of_column, fee_revenue,
                                        loan_interest_revenue, months_active, subscription_revenue,
                                        tier_price)
from paysight.rules import SNAPSHOT_DATE, RevenueRules
from paysight.session import ensure_checkpoint_dir
from paysight.sources.tables import Tables, open_tables

CLV_COLUMNS = ["user_id", "username", "account_tier", "registration_date", "months_active",
               "total_transactions", "total_transaction_volume", "transaction_fee_revenue",
               "loan_interest_revenue", "subscription_revenue", "total_customer_ltv",
               "avg_monthly_revenue", "customer_value_rank"]

SEGMENT_LABELS = ("Top 20%", "Upper 20%", "Middle 20%", "Lower 20%", "Bottom 20%")


def paying_users(t: Tables) -> DataFrame:
    """Fee revenue of every user with a completed payment from an owned wallet."""
    pays = owned_payments(t.transactions, t.wallets, t.users, "amount", "transaction_date")
    return fee_revenue(pays)


def merged_revenue(t: Tables, rules: RevenueRules = RevenueRules()) -> DataFrame:
    """One row per paying user with their profile, fee, loan-interest and subscription revenue, and the total.

    Missing streams are zero. The three are added exactly (the fee has 5 places,
    interest is a fraction over 1200) and the total is rounded once.
    """
    interest = loan_interest_revenue(t.loans, rules.interest_statuses).select(
        "user_id", "total_loans", "interest_numerator", "total_interest_revenue")
    profile = t.users.select("user_id", "username", "account_tier", "registration_date")
    base = paying_users(t).join(profile, "user_id", "inner").join(interest, "user_id", "left")
    months = months_active(F.col("registration_date"), as_of_column(rules.as_of), rules.tenure)
    paid_tier = F.col("account_tier").isin([name for name, _ in rules.tier_prices])
    base = base.withColumn("months_active", months).withColumn(
        "_subs", F.when(paid_tier, F.col("months_active") * tier_price(F.col("account_tier"), rules.tier_prices)))

    # total in units of 1 / (1200 * 10^5): fee has 5 places, interest is numerator(4 places) / 1200
    unit = INTEREST_DIVISOR * 10 ** 5
    numerator = (F.coalesce(scaled(F.col("transaction_fee_revenue"), 5), F.lit(0)) * F.lit(INTEREST_DIVISOR)
                 + F.coalesce(scaled(F.col("interest_numerator"), 4), F.lit(0)) * F.lit(10)
                 + F.coalesce(F.col("_subs").cast("decimal(38,0)"), F.lit(0)) * F.lit(unit))
    return base.select(
        "user_id", "username", "account_tier", "registration_date", "months_active",
        "total_transactions",
        round_money(F.col("total_transaction_volume")).alias("total_transaction_volume"),
        round_money(F.col("transaction_fee_revenue")).alias("transaction_fee_revenue"),
        F.coalesce(F.col("total_loans"), F.lit(0)).cast("bigint").alias("total_loans"),
        F.coalesce(F.col("total_interest_revenue"), F.lit(0)).cast("decimal(38,2)").alias("loan_interest_revenue"),
        F.coalesce(F.col("_subs"), F.lit(0)).cast("decimal(38,2)").alias("subscription_revenue"),
        round_div(numerator, F.lit(unit), 2).alias("total_customer_ltv"),
    )


def combined_revenue(t: Tables, rules: RevenueRules = RevenueRules()) -> DataFrame:
    """The three revenue streams of every paying user and their total, without profile columns."""
    return merged_revenue(t, rules).select(
        "user_id", "total_transactions", "total_transaction_volume", "transaction_fee_revenue", "total_loans",
        "loan_interest_revenue", "subscription_revenue", "total_customer_ltv")


def customer_lifetime_value(t: Tables, rules: RevenueRules = RevenueRules()) -> DataFrame:
    """Revenue per paying user (see :func:`merged_revenue`), ranked by the total.

    ``avg_monthly_revenue`` divides the rounded total by ``months_active`` (NULL
    when 0). The rank is computed without a single-partition window.
    """
    report = merged_revenue(t, rules).drop("total_loans").withColumn(
        "avg_monthly_revenue",
        round_div(scaled(F.col("total_customer_ltv"), 2), F.col("months_active") * F.lit(100), 2,
                  null_on_zero=True))
    # Ranking reads the report twice, so it is stored once.
    ensure_checkpoint_dir(report.sparkSession)
    ranked = with_rank(report.checkpoint(), [SortKey("total_customer_ltv", descending=True)], "customer_value_rank")
    return ranked.select(*CLV_COLUMNS).orderBy(F.col("total_customer_ltv").desc_nulls_first())


def customer_value_segments(clv: DataFrame) -> DataFrame:
    """Five value segments by rank: ``1 + floor(5 (rank - 1) / n)``; equal totals share a segment."""
    n = clv.select(F.count(F.lit(1))).scalar()
    segment = (F.floor(F.lit(5) * (F.col("customer_value_rank") - 1) / n) + 1).cast("int")
    out = clv.select("user_id", "total_customer_ltv", "customer_value_rank", segment.alias("value_segment"))
    label = ladder([(F.col("value_segment") == i + 1, name) for i, name in enumerate(SEGMENT_LABELS)], None)
    return out.withColumn("segment_label", label.cast("string"))


def churn_risk_top_customers(t: Tables, rules: RevenueRules = RevenueRules(),
                             quiet_days: int = 30) -> DataFrame:
    """Top-segment customers without a completed payment in the ``quiet_days`` before ``as_of``."""
    as_of = as_of_column(rules.as_of)
    segments = customer_value_segments(customer_lifetime_value(t, rules)).filter(F.col("value_segment") == 1)
    last = paying_users(t).select("user_id", F.col("last_transaction_date").alias("last_payment"))
    cutoff = F.date_sub(as_of, quiet_days).cast("timestamp_ntz")
    out = segments.join(last, "user_id", "left").filter(
        F.col("last_payment").isNull() | (F.col("last_payment") < cutoff))
    return out.select("user_id", "total_customer_ltv", "last_payment",
                      F.datediff(as_of, F.col("last_payment").cast("date")).cast("int").alias("days_since_last"))


def run_customer_lifetime_value(spark: SparkSession, path: str, as_of: dt.date = SNAPSHOT_DATE) -> DataFrame:
    return customer_lifetime_value(open_tables(spark, path), RevenueRules(as_of=as_of))


def run_customer_lifetime_value_total_tenure(spark: SparkSession, path: str,
                                             as_of: dt.date = SNAPSHOT_DATE) -> DataFrame:
    return customer_lifetime_value(open_tables(spark, path), RevenueRules(as_of=as_of, tenure="total"))


def run_customer_value_segments(spark: SparkSession, path: str, as_of: dt.date = SNAPSHOT_DATE) -> DataFrame:
    return customer_value_segments(customer_lifetime_value(open_tables(spark, path), RevenueRules(as_of=as_of)))


def run_churn_risk_top_customers(spark: SparkSession, path: str, as_of: dt.date = SNAPSHOT_DATE) -> DataFrame:
    return churn_risk_top_customers(open_tables(spark, path), RevenueRules(as_of=as_of))


def run_fee_revenue(spark: SparkSession, path: str) -> DataFrame:
    return paying_users(open_tables(spark, path))


def run_loan_interest_revenue(spark: SparkSession, path: str) -> DataFrame:
    return loan_interest_revenue(open_tables(spark, path).loans).select(
        "user_id", "total_loans", "total_loan_amount", "total_interest_revenue")


def run_subscription_revenue(spark: SparkSession, path: str, as_of: dt.date = SNAPSHOT_DATE) -> DataFrame:
    return subscription_revenue(open_tables(spark, path).users, as_of)


def run_combined_revenue(spark: SparkSession, path: str, as_of: dt.date = SNAPSHOT_DATE) -> DataFrame:
    return combined_revenue(open_tables(spark, path), RevenueRules(as_of=as_of))

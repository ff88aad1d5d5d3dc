"""Engagement reports: daily and monthly actives, stickiness and growth."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysight.functions.exact import round_div, round_money, scaled
from paysight.functions.timeops import month_start
from paysight.operators.engagement import daily_activity, monthly_activity, owner_days, rolling_activity
from paysight.operators.payments import payments_from_known_wallets
from paysight.rules import EngagementRules
from paysight.sources.tables import Tables, open_tables

ENGAGEMENT_COLUMNS = ["activity_date", "dau", "total_transactions", "daily_volume",
                      "avg_transactions_per_user", "avg_volume_per_user", "mau", "dau_mau_ratio",
                      "dau_7_days_ago", "wow_growth_pct"]


def engagement_metrics(t: Tables, rules: EngagementRules = EngagementRules()) -> DataFrame:
    """Daily actives with monthly actives, stickiness and week-over-week growth.

    The day rows are one per calendar date (a bounded table), so the
    unpartitioned ``lag`` over them is cheap. ``rules.lag`` picks "seven rows
    earlier" or "the calendar date seven days earlier". A day whose only
    payments come from ownerless wallets has ``dau`` 0 and fails the job, as
    the per-user averages divide by it.
    """
    days = owner_days(t.transactions, t.wallets)
    daily = daily_activity(days)
    monthly = monthly_activity(days)
    joined = daily.join(monthly, month_start(daily["activity_date"]) == monthly["activity_month"], "left")
    joined = joined.select(daily["*"], monthly["mau"])
    if rules.lag == "calendar":
        earlier = daily.select(F.date_add(F.col("activity_date"), rules.lag_days).alias("_d"),
                               F.col("dau").alias("dau_7_days_ago"))
        joined = joined.join(earlier, joined["activity_date"] == earlier["_d"], "left").drop("_d")
    else:
        order = Window.orderBy(F.col("activity_date").asc_nulls_last())
        joined = joined.withColumn("dau_7_days_ago", F.lag("dau", rules.lag_days).over(order))
    dau, prev = F.col("dau"), F.col("dau_7_days_ago")
    out = joined.select(
        "activity_date", "dau", "total_transactions",
        round_money(F.col("total_volume")).alias("daily_volume"),
        round_div(F.col("total_transactions"), dau, 2).alias("avg_transactions_per_user"),
        round_div(scaled(F.col("total_volume"), 2), dau * F.lit(100), 2).alias("avg_volume_per_user"),
        "mau",
        round_div(dau * F.lit(100), F.col("mau"), 2).alias("dau_mau_ratio"),
        F.col("dau_7_days_ago").cast("bigint").alias("dau_7_days_ago"),
        round_div((dau - prev) * F.lit(100), prev, 2, null_on_zero=True).alias("wow_growth_pct"),
    )
    return out.orderBy(F.col("activity_date").desc_nulls_first())


def engagement_metrics_calendar_lag(t: Tables, rules: EngagementRules = EngagementRules()) -> DataFrame:
    return engagement_metrics(t, replace(rules, lag="calendar"))


def approx_engagement_metrics(t: Tables, lg_registers: int = 14) -> DataFrame:
    """Daily and monthly actives from HyperLogLog sketches, for dashboards at scale.

    Sketches are merged map-side, so no (day, user) shuffle is needed. A sketch
    of ``2 ** lg_registers`` registers lists its first members one by one, which
    makes small counts exact; large ones have a standard error of about 0.8%.
    """
    pays = payments_from_known_wallets(t.transactions, t.wallets, "transaction_date").select(
        F.col("transaction_date").cast("date").alias("activity_date"), "owner_id")
    pays = pays.withColumn("activity_month", month_start(F.col("activity_date")))

    def estimate(key: str) -> DataFrame:
        return pays.groupBy(key).agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("owner_id", F.lit(lg_registers))).alias("_v"),
            F.count(F.lit(1)).alias("_n"))

    days = estimate("activity_date").withColumnRenamed("_v", "dau")
    months = estimate("activity_month").select("activity_month", F.col("_v").alias("mau"))
    joined = days.join(months, month_start(days["activity_date"]) == months["activity_month"], "left")
    return joined.select(
        "activity_date", "dau", "mau",
        F.try_divide(F.col("dau") * F.lit(100.0), F.col("mau")).cast("double").alias("dau_mau_ratio"),
        F.col("_n").cast("bigint").alias("total_transactions"))


def run_engagement_metrics(spark: SparkSession, path: str) -> DataFrame:
    return engagement_metrics(open_tables(spark, path))


def run_engagement_metrics_calendar_lag(spark: SparkSession, path: str) -> DataFrame:
    return engagement_metrics_calendar_lag(open_tables(spark, path))


def run_daily_activity(spark: SparkSession, path: str) -> DataFrame:
    t = open_tables(spark, path)
    return daily_activity(owner_days(t.transactions, t.wallets))


def run_monthly_activity(spark: SparkSession, path: str) -> DataFrame:
    t = open_tables(spark, path)
    return monthly_activity(owner_days(t.transactions, t.wallets))


def run_approx_engagement_metrics(spark: SparkSession, path: str) -> DataFrame:
    return approx_engagement_metrics(open_tables(spark, path))


def run_rolling_active_users(spark: SparkSession, path: str) -> DataFrame:
    t = open_tables(spark, path)
    return rolling_activity(owner_days(t.transactions, t.wallets))

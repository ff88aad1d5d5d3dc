"""Cross-border corridor reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysight.functions.exact import round_div, round_money, scaled
from paysight.operators.corridors import CROSS_BORDER, corridor_totals, payment_routes
from paysight.operators.levels import daily_levels
from paysight.rules import SNAPSHOT_DATE, CorridorRules
from paysight.sources.tables import Tables, open_tables


def routes(t: Tables, rules: CorridorRules = CorridorRules()) -> DataFrame:
    return payment_routes(t.transactions, t.wallets, t.users, rules.fx_rate)


def corridor_report(totals: DataFrame, rules: CorridorRules = CorridorRules()) -> DataFrame:
    """Format corridor totals: rounded money, FX rate and rank by volume (NULLs first)."""
    volume = F.col("volume")
    rate = round_div(scaled(F.col("fx_sum"), 4) * F.lit(100), scaled(volume, 4), 2,
                     null_on_zero=rules.on_zero == "null")
    report = totals.select(
        F.concat(F.col("sender_country"), F.lit(rules.arrow), F.col("receiver_country")).alias("corridor"),
        F.col("transaction_count").cast("bigint").alias("transaction_count"),
        round_money(volume).alias("total_volume"),
        round_div(scaled(volume, 2), F.col("amount_count") * F.lit(100), 2, null_on_zero=True)
        .alias("avg_transaction_amount"),
        round_money(F.col("fx_sum")).alias("fx_revenue"),
        rate.alias("fx_revenue_rate_pct"),
        "first_transaction", "last_transaction",
    )
    # One row per pair of countries: few enough for one task.
    return report.withColumn("corridor_rank", F.rank().over(Window.orderBy(F.col("total_volume").desc_nulls_first())).cast("bigint"))


def payment_corridors(t: Tables, rules: CorridorRules = CorridorRules()) -> DataFrame:
    """Volume, FX revenue and rank of each directed cross-border corridor, by volume descending."""
    report = corridor_report(corridor_totals(routes(t, rules)), rules)
    return report.orderBy(F.col("total_volume").desc_nulls_first())


def corridor_monthly_volume(t: Tables, rules: CorridorRules = CorridorRules()) -> DataFrame:
    """Payments, volume and FX revenue per directed corridor and calendar month."""
    totals = corridor_totals(routes(t, rules), by_month=True)
    return totals.select(
        "sender_country", "receiver_country", "activity_month",
        F.col("transaction_count").cast("bigint").alias("payments"),
        F.col("volume").cast("decimal(25,2)").alias("volume"),
        F.round(F.col("fx_sum"), 2).cast("decimal(25,2)").alias("fx_revenue"))


def corridor_volume_breaks(t: Tables, first: dt.date = dt.date(2024, 1, 1), last: dt.date = SNAPSHOT_DATE) -> DataFrame:
    """Each cross-border corridor's daily payments from ``first`` to ``last``, split into levels where they shifted lastingly."""
    daily = (routes(t).withColumn("date", F.col("transaction_date").cast("date"))
             .filter((F.col("transaction_category") == CROSS_BORDER) & F.col("date").between(F.lit(first), F.lit(last)))
             .groupBy("sender_country", "receiver_country", "date").agg(F.count(F.lit(1)).alias("n")))
    return daily_levels(daily, ["sender_country", "receiver_country"], first, last)


def run_payment_corridors(spark: SparkSession, path: str) -> DataFrame:
    return payment_corridors(open_tables(spark, path))


def run_payment_routes(spark: SparkSession, path: str) -> DataFrame:
    return routes(open_tables(spark, path))


def run_corridor_monthly_volume(spark: SparkSession, path: str) -> DataFrame:
    return corridor_monthly_volume(open_tables(spark, path))


def run_corridor_volume_breaks(spark: SparkSession, path: str) -> DataFrame:
    return corridor_volume_breaks(open_tables(spark, path))

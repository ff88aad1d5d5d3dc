"""Reports in one currency. The other reports add amounts of all currencies as they stand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.functions.exact import round_div, round_money, scaled
from paysight.functions.timeops import month_start
from paysight.operators.corridors import CROSS_BORDER, payment_routes, wallet_countries
from paysight.operators.currency import valid_quotes, with_dollars
from paysight.operators.payments import completed
from paysight.rules import SNAPSHOT_DATE, CorridorRules, RevenueRules
from paysight.sources.tables import Tables, open_tables, read_table


def payments_in_usd(tx: DataFrame, rates: DataFrame, *extra: str) -> DataFrame:
    """Every completed payment with its quote and its amount in US dollars; ``extra`` adds payment columns."""
    found = with_dollars(completed(tx, "transaction_date", "currency", "amount", *extra), rates)
    return found.select("transaction_id", "transaction_date", "currency", "amount", "rate_id", "usd_rate", "amount_usd", *extra)


def monthly_revenue_usd(t: Tables, rates: DataFrame, fees: RevenueRules = RevenueRules(),
                        corridors: CorridorRules = CorridorRules()) -> DataFrame:
    """Per calendar month: volume, transaction fees and cross-border revenue in US dollars.

    Counts payments from wallets with a known owner. One without an
    exchange rate is counted apart and earns nothing.
    """
    pays = payments_in_usd(t.transactions, rates, "sender_wallet_id", "receiver_wallet_id")
    owners = wallet_countries(t.wallets, t.users)
    pays = pays.join(owners.select(F.col("wallet_id").alias("sender_wallet_id"), F.col("country").alias("_from")), "sender_wallet_id")
    pays = pays.join(owners.select(F.col("wallet_id").alias("receiver_wallet_id"), F.col("country").alias("_to")),
                     "receiver_wallet_id", "left")
    abroad = F.when(F.col("_from") != F.col("_to"), F.col("amount_usd"))
    months = pays.groupBy(month_start(F.col("transaction_date")).alias("activity_month")).agg(
        F.count(F.lit(1)).alias("payments"), F.count_if(F.col("amount_usd").isNull()).alias("unconverted_payments"),
        F.coalesce(F.sum(F.col("amount_usd").cast("decimal(25,2)")), F.lit(0)).cast("decimal(32,2)").alias("volume_usd"),
        F.coalesce(F.sum(abroad.cast("decimal(25,2)")), F.lit(0)).cast("decimal(32,2)").alias("_abroad"))
    fee, fx = F.col("volume_usd") * F.lit(fees.fee_rate), F.col("_abroad") * F.lit(corridors.fx_rate)
    return months.select("activity_month", "payments", "unconverted_payments", F.col("volume_usd").cast("decimal(38,2)").alias("volume_usd"),
                         round_money(fee).alias("fee_revenue_usd"), round_money(fx).alias("fx_revenue_usd"),
                         round_money(fee + fx).alias("total_revenue_usd"))


def corridor_currency_mix(t: Tables, rates: DataFrame, rules: CorridorRules = CorridorRules()) -> DataFrame:
    """Per cross-border corridor and payment currency: volume, its share of the corridor in US dollars, and FX revenue."""
    routes = payment_routes(t.transactions, t.wallets, t.users, rules.fx_rate).filter(F.col("transaction_category") == CROSS_BORDER)
    dollars = payments_in_usd(t.transactions, rates)
    rows = routes.select("transaction_id", "sender_country", "receiver_country").join(dollars, "transaction_id")
    corridor = ["sender_country", "receiver_country"]
    mix = rows.groupBy(*corridor, "currency").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(25,2)").alias("volume"),
        F.sum(F.col("amount_usd").cast("decimal(25,2)")).cast("decimal(32,2)").alias("volume_usd"))
    whole = mix.groupBy(*corridor).agg(F.sum("volume_usd").alias("_whole"))
    share = round_div(scaled(F.col("volume_usd"), 2) * F.lit(100), scaled(F.col("_whole"), 2), 2, null_on_zero=True)
    return mix.join(whole, corridor).select(
        *corridor, "currency", "payments", "volume", F.col("volume_usd").cast("decimal(38,2)").alias("volume_usd"),
        share.alias("share_pct"), round_money(F.col("volume_usd") * F.lit(rules.fx_rate)).alias("fx_revenue_usd"))


def wallet_currency_exposure(t: Tables, rates: DataFrame, as_of: dt.date = SNAPSHOT_DATE) -> DataFrame:
    """Per wallet currency: wallets, balance at the last rate up to the end of ``as_of``, and volume sent and received in US dollars."""
    pays = payments_in_usd(t.transactions, rates, "sender_wallet_id", "receiver_wallet_id")
    usd = F.col("amount_usd").cast("decimal(25,2)")
    # Sums per wallet come first, so a busy wallet is one row in the join.
    ends = (pays.select(F.col("sender_wallet_id").alias("wallet_id"), F.lit(1).alias("_out"), usd.alias("_usd"))
            .unionByName(pays.select(F.col("receiver_wallet_id").alias("wallet_id"), F.lit(0).alias("_out"), usd.alias("_usd")))
            .groupBy("wallet_id").agg(
                F.sum("_out").alias("_sent"), F.sum(1 - F.col("_out")).alias("_received"),
                F.sum(F.when(F.col("_out") == 1, F.col("_usd"))).alias("_sent_usd"),
                F.sum(F.when(F.col("_out") == 0, F.col("_usd"))).alias("_received_usd")))
    held = t.wallets.select("wallet_id", "currency", "balance").join(ends, "wallet_id", "left").groupBy("currency").agg(
        F.count(F.lit(1)).alias("wallets"), F.sum("balance").cast("decimal(25,2)").alias("balance"),
        *(F.coalesce(F.sum(f"_{side}"), F.lit(0)).cast("bigint").alias(f"{side}_payments") for side in ("sent", "received")),
        *(F.coalesce(F.sum(f"_{side}_usd"), F.lit(0)).cast("decimal(38,2)").alias(f"{side}_volume_usd") for side in ("sent", "received")))
    end = F.date_add(F.lit(as_of), 1).cast("timestamp_ntz")
    last = (valid_quotes(rates).filter(F.col("quoted_at") < end).groupBy(F.col("currency").alias("_quoted"))
            .agg(F.max_by("usd_rate", F.struct("quoted_at", "rate_id")).alias("_rate")))
    return held.join(last, F.col("currency") == F.col("_quoted"), "left").select(
        "currency", "wallets", "balance", round_money(F.col("balance").cast("decimal(20,2)") * F.col("_rate")).alias("balance_usd"),
        "sent_payments", "sent_volume_usd", "received_payments", "received_volume_usd")


def run_payments_in_usd(spark: SparkSession, path: str) -> DataFrame:
    return payments_in_usd(read_table(spark, path, "wallet_transactions"), read_table(spark, path, "exchange_rates"))


def run_monthly_revenue_usd(spark: SparkSession, path: str) -> DataFrame:
    return monthly_revenue_usd(open_tables(spark, path), read_table(spark, path, "exchange_rates"))


def run_corridor_currency_mix(spark: SparkSession, path: str) -> DataFrame:
    return corridor_currency_mix(open_tables(spark, path), read_table(spark, path, "exchange_rates"))


def run_wallet_currency_exposure(spark: SparkSession, path: str) -> DataFrame:
    return wallet_currency_exposure(open_tables(spark, path), read_table(spark, path, "exchange_rates"))

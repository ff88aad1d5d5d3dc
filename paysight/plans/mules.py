"""Wallets that pass received money on quickly, as money mules do."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.functions.exact import round_div, scaled
from paysight.operators.payments import completed
from paysight.operators.spending import funding_of, placed_stretches
from paysight.session import run_folder
from paysight.sources.tables import read_table


def account_entries(tx: DataFrame) -> DataFrame:
    """Both sides of every completed payment above zero: plus for the receiving wallet, minus for the sending one.

    An account is a wallet and a currency. Payments without a time or currency, and
    from a wallet to itself, are left out.
    """
    pays = completed(tx, "sender_wallet_id", "receiver_wallet_id", "currency", "transaction_date", "amount").filter(
        "transaction_date is not null and currency is not null and amount > 0 and not (sender_wallet_id <=> receiver_wallet_id)")

    def side(wallet: str, amount) -> DataFrame:
        return pays.filter(F.col(wallet).isNotNull()).select(
            F.struct(F.col(wallet).alias("wallet_id"), "currency").alias("account"), "transaction_id", "transaction_date",
            amount.cast("decimal(15,2)").alias("amount"))

    return side("receiver_wallet_id", F.col("amount")).unionByName(side("sender_wallet_id", -F.col("amount")))


def mule_wallets(tx: DataFrame, funding_path: str, hours: int = 24) -> DataFrame:
    """Per wallet and currency: money received, passed on, and passed on within ``hours`` of its receipt.

    Payments spend the oldest received money first. Which receipt funded which
    payment is written to ``funding_path``, for investigators to follow.
    """
    entries = account_entries(tx)
    spans = placed_stretches(entries).persist(StorageLevel.DISK_ONLY)
    try:
        funding_of(spans).select("account.*", "received_id", "received_at", "spent_id", "spent_at", "amount").write.parquet(funding_path)
    finally:
        spans.unpersist()
    spent = tx.sparkSession.read.parquet(funding_path)
    fast = F.col("spent_at") <= F.col("received_at") + F.make_dt_interval(hours=F.lit(hours))
    passed = spent.groupBy("wallet_id", "currency").agg(
        F.sum("amount").alias("passed_on"), F.sum(F.when(fast, F.col("amount"))).alias("passed_on_fast"))
    received = (entries.filter("amount > 0").groupBy("account").agg(F.sum("amount").alias("received"))
                .select("account.*", "received"))
    money = {c: F.coalesce(c, F.lit(0)).cast("decimal(25,2)") for c in ("received", "passed_on", "passed_on_fast")}
    return (received.join(passed, ["wallet_id", "currency"], "left").select("wallet_id", "currency", *(v.alias(c) for c, v in money.items()))
            .withColumn("fast_share", round_div(scaled(F.col("passed_on_fast"), 2), scaled(F.col("received"), 2), 4).cast("decimal(5,4)")))


def run_mule_wallets(spark: SparkSession, path: str) -> DataFrame:
    return mule_wallets(read_table(spark, path, "wallet_transactions"), run_folder(spark, "mule_wallets"))

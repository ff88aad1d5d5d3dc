"""Account statements: every wallet's debits and credits in time order with the running net flow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.operators.payments import completed
from paysight.operators.running import with_running
from paysight.sources.tables import read_table


def wallet_statements(wallets: DataFrame, tx: DataFrame) -> DataFrame:
    """One row per completed payment and wallet it leaves or reaches, numbered per wallet.

    Entries are in order of time (NULL times last), payment id, debit before
    credit; a payment from a wallet to itself gives both. ``running_flow`` adds the
    non-NULL amounts up to the entry, in the payments' own currencies. Only
    wallets of the wallet table have statements.
    """
    pays = completed(tx, "sender_wallet_id", "receiver_wallet_id", "transaction_date", "amount")
    own = ["transaction_id", "transaction_date"]
    entries = (pays.select(F.col("sender_wallet_id").alias("wallet_id"), *own, F.lit("Debit").alias("direction"),
                           (-F.col("amount")).cast("decimal(15,2)").alias("entry_amount"), F.lit(0).alias("_turn"))
               .unionByName(pays.select(F.col("receiver_wallet_id").alias("wallet_id"), *own, F.lit("Credit").alias("direction"),
                                        F.col("amount").alias("entry_amount"), F.lit(1).alias("_turn")))
               .join(wallets.select("wallet_id"), "wallet_id")
               .withColumn("_place", F.col("transaction_id") * 2 + F.col("_turn")))
    found = with_running(entries, "wallet_id", "transaction_date", ["_place"],
                         totals={"entry_number": F.lit(1), "_flow": F.col("entry_amount")})
    return found.select("wallet_id", F.col("entry_number").cast("bigint").alias("entry_number"), "transaction_id", "direction",
                        "transaction_date", "entry_amount",
                        F.coalesce("_flow", F.lit(0)).cast("decimal(25,2)").alias("running_flow"))


def run_wallet_statements(spark: SparkSession, path: str) -> DataFrame:
    return wallet_statements(read_table(spark, path, "wallets"), read_table(spark, path, "wallet_transactions"))

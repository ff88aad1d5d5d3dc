"""Internet addresses that many users pay from at once, as after account takeovers or from bots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.operators.payments import wallet_owners
from paysight.operators.peaks import peaks_and_totals
from paysight.sources.tables import Tables, open_tables


def shared_address_peaks(t: Tables) -> DataFrame:
    """Per address: the most users who paid from it within one hour, when that was, and users and payments in all.

    Payments of every status count, as failed attempts matter too, if a known user owns the
    sending wallet. Addresses are compared as they stand.
    """
    tx = t.transactions.filter("ip_address is not null and transaction_date is not null")
    pays = tx.select("transaction_id", "sender_wallet_id", "ip_address", "transaction_date")
    owners = wallet_owners(t.wallets, t.users).withColumnRenamed("wallet_id", "sender_wallet_id")
    events = pays.join(owners, "sender_wallet_id").select("ip_address", "user_id", F.col("transaction_id").alias("id"),
                                                          F.col("transaction_date").alias("at"))
    return peaks_and_totals(events, "ip_address", "user_id").select(
        "ip_address", F.col("peak_members").alias("peak_users"), "peak_start", F.col("peak_events").alias("peak_payments"),
        F.col("total_members").alias("total_users"), F.col("total_events").alias("total_payments"))


def run_shared_address_peaks(spark: SparkSession, path: str) -> DataFrame:
    return shared_address_peaks(open_tables(spark, path))

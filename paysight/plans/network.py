"""Payment-network reports for fraud-ring and mule investigation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.functions.timeops import epoch_micros
from paysight.operators.graph import (component_sizes, connected_components, hops_from_seeds, influence, triangles,
                                      user_edges, user_pairs)
from paysight.operators.payments import completed, one_per_transaction
from paysight.operators.trail import money_trail
from paysight.sources.tables import Tables, open_tables

CONFIRMED = "Confirmed_Fraud"


def payment_network_components(t: Tables) -> DataFrame:
    """Each user with a payment link: the smallest user id of its component and the component size."""
    comps = component_sizes(connected_components(user_edges(t.transactions, t.wallets, t.users)))
    return comps.select(F.col("node").cast("bigint").alias("user_id"),
                        F.col("component_id").cast("bigint").alias("component_id"), "component_size")


def fraud_seeds(t: Tables) -> DataFrame:
    """Users who own the sender wallet of a transaction (any status) with a confirmed fraud flag."""
    confirmed = t.fraud_flags.filter(F.col("investigation_status") == CONFIRMED).select("transaction_id").distinct()
    sent = one_per_transaction(t.transactions.select("transaction_id", "sender_wallet_id"))
    owners = t.wallets.select(F.col("wallet_id").alias("sender_wallet_id"), "user_id").filter(
        F.col("user_id").isNotNull())
    seeds = confirmed.join(sent, "transaction_id", "inner").join(owners, "sender_wallet_id", "inner")
    return seeds.join(t.users.select("user_id"), "user_id", "left_semi").select("user_id").distinct()


def fraud_proximity(t: Tables, max_hops: int = 3) -> DataFrame:
    """Users within ``max_hops`` payment hops of a confirmed-fraud user, with distance and nearest seed."""
    edges = user_edges(t.transactions, t.wallets, t.users)
    near = hops_from_seeds(edges, fraud_seeds(t), max_hops)
    return near.select(F.col("node").cast("bigint").alias("user_id"), "hops", "nearest_seed")


def fraud_money_trail(t: Tables, days: int = 30) -> DataFrame:
    """Payments that confirmed fraud leads to, each step within ``days`` of the one before, with the number of steps."""
    pays = completed(t.transactions, "sender_wallet_id", "receiver_wallet_id", "transaction_date", "amount").filter(
        F.col("transaction_date").isNotNull())
    confirmed = t.fraud_flags.filter(F.col("investigation_status") == CONFIRMED).select("transaction_id")
    narrow = pays.select("transaction_id", "sender_wallet_id", "receiver_wallet_id", epoch_micros(F.col("transaction_date")).alias("t"))
    return pays.join(money_trail(narrow, confirmed, days), "transaction_id").select(
        "transaction_id", "sender_wallet_id", "receiver_wallet_id", "transaction_date", "amount", "hops",
        F.col("source").alias("source_transaction_id"))


def fraud_influence(t: Tables) -> DataFrame:
    """Every user whose payments connect them to confirmed fraud, however far, with the share of influence they receive.

    ``lift`` compares it with the user's share of all payments among these users.
    """
    edges = user_pairs(t.transactions, t.wallets, t.users).groupBy("a", "b").agg(F.count(F.lit(1)).alias("weight"))
    found = influence(edges, fraud_seeds(t))
    whole = found.select(F.sum("weight")).scalar()
    return found.select(F.col("node").alias("user_id"), "influence", (F.col("influence") * whole / F.col("weight")).alias("lift"))


def payment_triangles(t: Tables) -> DataFrame:
    """Each user's payment partners, the pairs of them that also deal with each other, and the share of such pairs."""
    found = triangles(user_edges(t.transactions, t.wallets, t.users))
    pairs = F.col("neighbours") * (F.col("neighbours") - 1) / 2
    return found.select(F.col("node").alias("user_id"), "neighbours", "triangles",
                        F.when(F.col("neighbours") > 1, F.col("triangles") / pairs).alias("clustering"))


def run_payment_network_components(spark: SparkSession, path: str) -> DataFrame:
    return payment_network_components(open_tables(spark, path))


def run_fraud_proximity(spark: SparkSession, path: str) -> DataFrame:
    return fraud_proximity(open_tables(spark, path))


def run_fraud_money_trail(spark: SparkSession, path: str) -> DataFrame:
    return fraud_money_trail(open_tables(spark, path))


def run_fraud_influence(spark: SparkSession, path: str) -> DataFrame:
    return fraud_influence(open_tables(spark, path))


def run_payment_triangles(spark: SparkSession, path: str) -> DataFrame:
    return payment_triangles(open_tables(spark, path))

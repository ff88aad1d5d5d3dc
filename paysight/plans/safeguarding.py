"""Customer money held in the wallets on every date, which the company must keep in reserve."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paysight.functions.exact import round_div, scaled
from paysight.operators.currency import with_dollars
from paysight.operators.payments import completed
from paysight.rules import SNAPSHOT_DATE
from paysight.sources.tables import read_table


def wallet_moves(wallets: DataFrame, tx: DataFrame, rates: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Net flow per ``wallet_id`` and ``date``, in the wallet's currency, from ``first`` to ``last``.

    A payment in another currency is converted at the two rates in force at its
    time; without both it moves nothing.
    """
    day = F.col("transaction_date").cast("date")
    pays = completed(tx, "sender_wallet_id", "receiver_wallet_id", "transaction_date", "currency", "amount").filter(
        day.between(F.lit(first), F.lit(last)) & F.col("amount").isNotNull())
    own = ["transaction_id", "transaction_date", "currency", "amount"]
    # Both sides come from one row, so that payments are only shuffled once to drop their copies.
    both = F.array(*(F.struct(F.col(c).alias("wallet_id"), F.lit(sign).alias("_sign")) for c, sign in (("sender_wallet_id", -1), ("receiver_wallet_id", 1))))
    sides = (pays.select(F.explode(both).alias("_side"), *own).select("_side.*", *own)
             .join(wallets.select("wallet_id", F.col("currency").alias("_held_in")), "wallet_id"))
    alike = F.col("currency").eqNullSafe(F.col("_held_in"))
    columns = ["wallet_id", "_sign", "transaction_id", "transaction_date", "amount"]
    # The first rate is that of the payment's currency, the second that of the wallet's.
    foreign = with_dollars(sides.filter(~alike), rates).select(*columns, F.col("_held_in").alias("currency"), F.col("usd_rate").alias("_paid_rate"))
    foreign = with_dollars(foreign, rates)
    converted = round_div(scaled(F.col("amount"), 2) * scaled(F.col("_paid_rate"), 8), scaled(F.col("usd_rate"), 8) * F.lit(100), 2)
    moves = (sides.filter(alike).select("wallet_id", "_sign", "transaction_date", F.col("amount").cast("decimal(25,2)").alias("amount"))
             .unionByName(foreign.select("wallet_id", "_sign", "transaction_date", converted.cast("decimal(25,2)").alias("amount"))))
    return moves.filter("amount is not null").groupBy("wallet_id", day.alias("date")).agg(F.sum(F.when(F.col("_sign") > 0, F.col("amount")).otherwise(-F.col("amount"))).alias("net"))


def safeguarded_funds(wallets: DataFrame, tx: DataFrame, rates: DataFrame, first: dt.date = dt.date(2024, 1, 1),
                      last: dt.date = SNAPSHOT_DATE) -> DataFrame:
    """Per date from ``first`` to ``last`` and wallet currency: balances above zero, below zero, and wallets below zero.

    Stored balances are those at the end of ``last``; earlier ones follow by
    taking back the later payments. A wallet only adds a row for a date on which its
    balance changed, with what the change did to the three sums; the sums of all
    wallets are then carried back from date to date.
    """
    held = wallets.filter("balance is not null").select("wallet_id", "currency", F.col("balance").cast("decimal(28,2)").alias("balance"))
    moves = wallet_moves(held, tx, rates, first + dt.timedelta(days=1), last)
    later = Window.partitionBy("wallet_id").orderBy(F.col("date").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = (moves.withColumn("_back", F.sum("net").over(later)).join(held, "wallet_id")
             .withColumn("_before", F.col("balance") - F.col("_back")).withColumn("_after", F.col("_before") + F.col("net")))

    zero = F.lit(0)
    sums = {"customer_funds": lambda b: F.greatest(b, zero), "overdrafts": lambda b: F.least(b, zero),
            "overdrawn_wallets": lambda b: (b < 0).cast("bigint")}
    changes = steps.groupBy("currency", "date").agg(*(F.sum(f(F.col("_before")) - f(F.col("_after"))).alias(c) for c, f in sums.items()))
    # The stored balances are one more change, dated after the last date.
    end = held.groupBy("currency").agg(F.lit(last + dt.timedelta(days=1)).alias("date"), *(F.sum(f(F.col("balance"))).alias(c) for c, f in sums.items()))
    # A change on a date shows in the balances up to the date before. Every date and currency has a row without one.
    dates = end.select("currency", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("balance_date"))
    all_changes = changes.unionByName(end).withColumn("balance_date", F.date_sub("date", 1)).drop("date")
    daily = (dates.unionByName(all_changes, allowMissingColumns=True).groupBy("currency", "balance_date")
             .agg(*(F.coalesce(F.sum(c), zero).alias(c) for c in sums)))
    onward = Window.partitionBy("currency").orderBy(F.col("balance_date").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    types = {"customer_funds": "decimal(38,2)", "overdrafts": "decimal(38,2)", "overdrawn_wallets": "bigint"}
    return daily.select("balance_date", "currency", *(F.sum(c).over(onward).cast(kind).alias(c) for c, kind in types.items()))


def run_safeguarded_funds(spark: SparkSession, path: str) -> DataFrame:
    return safeguarded_funds(*(read_table(spark, path, name) for name in ("wallets", "wallet_transactions", "exchange_rates")))

"""Money followed from payment to payment: what a wallet sends within some days of receiving it.

A payment follows another when it leaves the wallet that the other reached, later
but at most ``days`` later. The search goes step by step from all sources at
once. A step never pairs the arrivals and departures of a wallet: a departure
only needs the smallest source among the arrivals in its window, and the window
is made of three parts that running minimums give. With time cut into hours they are

* the departure's own hour up to its time,
* the hour ``days`` earlier from the same minute on (arrivals send a copy there), and
* the whole hours between, of which each is one row.

So a busy wallet is spread over as many tasks as it has active hours.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysight.functions.timeops import MICROS_PER_DAY, MICROS_PER_HOUR, time_bucket
from paysight.session import ensure_checkpoint_dir


def first_sources(departures: DataFrame, arrivals: DataFrame, days: int) -> DataFrame:
    """``departures(wallet, t, ...)`` with ``source``, the smallest one among the arrivals they follow, or NULL.

    ``arrivals`` has ``wallet``, ``t`` (microseconds, as in ``departures``) and ``source``.
    """
    hours = 24 * days
    here = arrivals.select("wallet", "t", F.col("source").alias("_here"))
    later = arrivals.select("wallet", (F.col("t") + hours * MICROS_PER_HOUR).alias("t"), F.col("source").alias("_later"))
    line = (departures.withColumn("_leaves", F.lit(True)).unionByName(here, allowMissingColumns=True)
            .unionByName(later, allowMissingColumns=True).withColumn("_hour", time_bucket("t", MICROS_PER_HOUR)))
    part = Window.partitionBy("wallet", "_hour")
    line = (line.withColumn("_own", F.min("_here").over(part.orderBy("t").rangeBetween(Window.unboundedPreceding, -1)))
            .withColumn("_first", F.min("_later").over(part.orderBy(F.col("t").desc()).rangeBetween(Window.unboundedPreceding, 0))))
    between = Window.partitionBy("wallet").orderBy("_hour").rangeBetween(1 - hours, -1)
    whole = line.groupBy("wallet", "_hour").agg(F.min("_here").alias("_here")).select(
        "wallet", "_hour", F.min("_here").over(between).alias("_between"))
    return (line.filter("_leaves").join(whole, ["wallet", "_hour"])
            .select(*departures.columns, F.least("_own", "_first", "_between").alias("source")))


def money_trail(payments: DataFrame, sources: DataFrame, days: int = 30) -> DataFrame:
    """``(transaction_id, hops, source)`` for all payments that ``sources(transaction_id)`` lead to, themselves included.

    ``payments`` has ``transaction_id``, ``sender_wallet_id``, ``receiver_wallet_id``
    and ``t``, its time in microseconds, without NULL times. ``hops`` is the smallest number of steps from any source, and
    ``source`` the smallest source at that distance. The number of steps isn't limited.
    """
    ensure_checkpoint_dir(payments.sparkSession)
    marked = payments.join(sources.select("transaction_id", F.col("transaction_id").alias("source")).distinct(),
                           "transaction_id", "left").checkpoint()
    # Kept by sender, so that the steps neither shuffle nor rewrite the payments that the trail doesn't touch.
    others = (marked.filter("source is null and sender_wallet_id is not null")
              .select("transaction_id", F.col("sender_wallet_id").alias("wallet"), "receiver_wallet_id", "t")
              .repartition("wallet").persist(StorageLevel.DISK_ONLY))
    try:
        return _followed(marked.filter("source is not null"), others, days)
    finally:
        others.unpersist()


def _followed(front: DataFrame, others: DataFrame, days: int) -> DataFrame:
    """The steps of :func:`money_trail` from the payments ``front`` through ``others``."""
    front = front.select("transaction_id", "receiver_wallet_id", "t", "source")
    reached, hops = front.select("transaction_id", F.lit(0).alias("hops"), "source"), 0
    while not front.isEmpty():
        arrivals = front.filter("receiver_wallet_id is not null").select(F.col("receiver_wallet_id").alias("wallet"), "t", "source")
        times = arrivals.groupBy("wallet").agg(F.min("t").alias("_from"), (F.max("t") + days * MICROS_PER_DAY).alias("_to"))
        # Only what leaves these wallets in time can follow. The hint spares sorting all the others.
        near = others.join(times.hint("shuffle_hash"), "wallet").filter("t > _from and t <= _to").drop("_from", "_to").checkpoint()
        front = (first_sources(near, arrivals, days).filter("source is not null").drop("wallet")
                 .join(reached.select("transaction_id"), "transaction_id", "left_anti").checkpoint())
        hops += 1
        reached = reached.unionByName(front.select("transaction_id", F.lit(hops).alias("hops"), "source"))
    return reached

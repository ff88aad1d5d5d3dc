"""Which received money a wallet's payments spend, oldest first.

All money an account receives is laid out on one line in the order of receipt,
so every receipt covers a stretch of it. Payments use the line up from its
beginning, so each covers a stretch too: it begins where the earlier ones
ended and is as long as the payment, or as the unspent money if that is less.
A receipt funds a payment where their stretches overlap.

The unspent money before a payment follows from running values alone: the net
flow so far, less its lowest point below zero. The overlaps are found in one
pass along the line, where every stretch that begins meets the one of the
other side that is still open. So receipts and payments are never paired, and there
are at most as many overlaps as stretches. Both passes are cut into
slots that carry their last values on, which spreads a busy account over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysight.operators.running import running_in_slots
from paysight.operators.sequence import in_slots

# Stretch of the line in one slot, in units of the currency.
SLOT_LENGTH = 1_000_000
SUM = "decimal(27,2)"


def stretches(entries: DataFrame) -> DataFrame:
    """``entries`` with ``begins`` and ``ends``, the stretch of received money that each receives or spends.

    ``entries`` has ``account``, ``transaction_id``, ``transaction_date`` and ``amount``, above zero for
    money received and below for money sent. Entries that spend no received money are left out.
    """
    # Rows and slots need the same columns and filters below, so that one shuffle can serve both. No slot is NULL.
    rows = (in_slots(entries, "transaction_date", "transaction_id").drop("_t")
            .filter("account is not null and _slot is not null").repartition("account", "_slot"))
    zero = F.lit(0).cast(SUM)
    arrived = F.greatest(F.col("amount").cast(SUM), zero)
    inside = Window.partitionBy("account", "_slot").orderBy("transaction_date", "transaction_id")
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = inside.rowsBetween(Window.unboundedPreceding, -1)
    rows = (rows.withColumn("_net", F.sum("amount").over(upto).cast(SUM))
            .withColumn("_received", F.coalesce(F.sum(arrived).over(before), zero).cast(SUM))
            .withColumn("_low", F.min("_net").over(before)))

    slots = rows.groupBy("account", "_slot").agg(F.sum("amount").alias("_net"), F.sum(arrived).alias("_received"),
                                                 F.min("_net").alias("_low"))
    earlier = Window.partitionBy("account").orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = (slots.withColumn("_net_from", F.coalesce(F.sum("_net").over(earlier), zero).cast(SUM))
             .withColumn("_received_from", F.coalesce(F.sum("_received").over(earlier), zero).cast(SUM))
             .withColumn("_low_from", F.min(F.col("_net_from") + F.col("_low")).over(earlier)))
    rows = rows.join(slots.select("account", "_slot", "_net_from", "_received_from", "_low_from"), ["account", "_slot"])

    received = (F.col("_received_from") + F.col("_received")).cast(SUM)
    # least() passes over NULLs, which stand for no earlier row.
    low = F.least(zero, F.col("_low_from"), F.col("_net_from") + F.col("_low"))
    unspent = F.col("_net_from") + F.col("_net") - F.col("amount") - low
    begins = F.when(F.col("amount") > 0, received).otherwise(received - unspent).cast(SUM)
    length = F.when(F.col("amount") > 0, F.col("amount")).otherwise(F.least(-F.col("amount"), unspent))
    return (rows.select(*entries.columns, begins.alias("begins"), (begins + length).cast(SUM).alias("ends"))
            .filter("ends > begins"))


def funding(entries: DataFrame) -> DataFrame:
    """``(account, received_id, received_at, spent_id, spent_at, amount)``: what each receipt gave to each payment.

    ``entries`` is as for :func:`stretches`.
    """
    return funding_of(placed_stretches(entries))


def placed_stretches(entries: DataFrame) -> DataFrame:
    """:func:`stretches` of ``entries``, each in the partition of its ``_slot`` of the line."""
    slot = F.expr(f"begins div {SLOT_LENGTH}")
    return stretches(entries).withColumn("_slot", slot).repartition("account", "_slot")


def funding_of(spans: DataFrame) -> DataFrame:
    """As :func:`funding`, from :func:`placed_stretches`, which are read twice and so worth keeping meanwhile."""
    spans = spans.withColumn("_spends", (F.col("amount") < 0).cast("int"))
    side = F.struct(F.col("transaction_id").alias("id"), F.col("transaction_date").alias("at"), "ends")
    is_receipt = F.col("_spends") == 0
    line = running_in_slots(
        spans, "account", ["begins", "_spends"],
        latest={"_receipt": F.when(is_receipt, side), "_payment": F.when(~is_receipt, side)})
    line = (line.withColumn("_receipt", F.when(is_receipt, side).otherwise(F.col("_receipt")))
            .withColumn("_payment", F.when(is_receipt, F.col("_payment")).otherwise(side)))
    shared = F.least("_receipt.ends", "_payment.ends") - F.col("begins")
    return line.filter(F.col("_receipt").isNotNull() & F.col("_payment").isNotNull() & (shared > 0)).select(
        "account", F.col("_receipt.id").alias("received_id"), F.col("_receipt.at").alias("received_at"),
        F.col("_payment.id").alias("spent_id"), F.col("_payment.at").alias("spent_at"),
        shared.cast("decimal(15,2)").alias("amount"))

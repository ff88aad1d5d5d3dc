"""Trailing-hour velocity features and the three-factor velocity score.

A trailing ``RANGE`` frame partitioned by wallet would put a busy wallet (a
payout business can send a tenth of all payments) into one task, and a
sliding frame re-aggregates every row of the frame for every payment. Both
problems are avoided by partitioning on (wallet, one-hour slot) and using
only running totals:

* each payment stays in its own slot and also sends a copy to the next slot,
  its time shifted by one hour plus one microsecond;
* for a payment at ``t`` in slot ``b``, the frame ``[t - 1h, t]`` holds the
  slot's own payments up to ``t`` (peers included) and the payments of slot
  ``b - 1`` at or after ``t - 1h``, which are exactly the shifted copies with
  key ``> t``; so count = own running count + copies in slot - copies up to
  ``t``, and the same for the sum;
* the wallet's whole-history and strictly-earlier totals come from a small
  per-(wallet, slot) aggregate with a running window over slots;
* payments without a time are cut into slots by their ids, and what they count
  comes from the same aggregate.

Every window frame is a running frame (unbounded preceding), which Spark
evaluates in one pass, and no task sees more than two hours of one wallet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paysight.functions.bands import label_at_least, ladder, points_above
from paysight.operators.sequence import in_slots
from paysight.rules import VelocityRules


def velocity_features(payments: DataFrame, window_micros: int = 3_600_000_000,
                      carry: tuple = ()) -> DataFrame:
    """Trailing-window count and sum, and wallet totals, for each payment (replayed copies merged).

    ``payments`` needs ``transaction_id, sender_wallet_id, amount,
    transaction_date``; ``carry`` names more columns to keep. Output columns:

    * ``transactions_last_hour``: the wallet's payments timed in
      ``[t - window, t]``, both ends and equal times included; a payment with
      NULL time counts the wallet's NULL-time payments;
    * ``amount_last_hour``: the sum of their non-NULL amounts, NULL if none;
    * ``wallet_amount_sum`` / ``wallet_amount_count``: non-NULL amounts of all
      the wallet's payments, earlier and later;
    * ``prior_amount_sum`` / ``prior_amount_count``: the same over payments
      strictly earlier than ``t`` (NULL for NULL times).
    """
    h = int(window_micros)
    base = in_slots(payments.select("transaction_id", "sender_wallet_id", "amount", "transaction_date", *carry),
                    "transaction_date", "transaction_id", h)

    # Role 0: the payment in its own slot. Role 1: its shifted copy in the next slot.
    roles = F.when(F.col("_t").isNull(), F.array(F.lit(0))).otherwise(F.array(F.lit(0), F.lit(1)))
    expanded = base.select("*", F.explode(roles).alias("_role"))
    expanded = expanded.select(
        "transaction_id", "sender_wallet_id", "amount", "transaction_date", *carry, "_t", "_role",
        F.when(F.col("_role") == 0, F.col("_slot")).otherwise(F.col("_slot") + 1).alias("_slot"))
    # One shuffle of the narrow rows on (wallet, slot) serves the de-duplication, the
    # frames and the per-slot totals: replayed copies share wallet and slot, so they
    # meet in the same task and are merged there.
    unique = (expanded.repartition("sender_wallet_id", "_slot")
              .groupBy("sender_wallet_id", "_slot", "_role", "transaction_id")
              .agg(*[F.first(c).alias(c) for c in ("amount", "transaction_date", *carry, "_t")]))
    own = F.col("_role") == 0
    amount_known = F.col("amount").isNotNull()
    expanded = unique.select(
        *[F.when(own, F.col(c)).alias(c) for c in ("transaction_id", "transaction_date", *carry)],
        "sender_wallet_id", "amount", "_t", "_slot",
        F.when(own, F.coalesce(F.col("_t"), F.lit(0))).otherwise(F.col("_t") + F.lit(h + 1)).alias("_key"),
        F.when(own, 1).otherwise(0).alias("_own"),
        F.when(own, 0).otherwise(1).alias("_copy"),
        F.when(own, F.col("amount")).alias("_own_amt"),
        F.when(~own, F.col("amount")).alias("_copy_amt"),
        F.when(own & amount_known, 1).otherwise(0).alias("_own_nn"),
        F.when(~own & amount_known, 1).otherwise(0).alias("_copy_nn"),
    )

    w = Window.partitionBy("sender_wallet_id", "_slot").orderBy("_key")
    upto = w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rangeBetween(Window.unboundedPreceding, -1)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    zero = F.lit(0)
    framed = expanded.select(
        "*",
        F.sum("_own").over(upto).alias("_own_n"),
        F.sum("_copy").over(upto).alias("_copy_n_upto"),
        F.sum("_copy").over(whole).alias("_copy_n_all"),
        F.sum("_own_nn").over(upto).alias("_own_c"),
        F.sum("_copy_nn").over(upto).alias("_copy_c_upto"),
        F.sum("_copy_nn").over(whole).alias("_copy_c_all"),
        F.coalesce(F.sum("_own_amt").over(upto), zero).alias("_own_s"),
        F.coalesce(F.sum("_copy_amt").over(upto), zero).alias("_copy_s_upto"),
        F.coalesce(F.sum("_copy_amt").over(whole), zero).alias("_copy_s_all"),
        F.coalesce(F.sum("_own_amt").over(before), zero).alias("_own_s_before"),
        F.coalesce(F.sum("_own_nn").over(before), zero).alias("_own_c_before"),
    ).filter(F.col("_own") == 1)

    n_known = F.col("_own_c") + F.col("_copy_c_all") - F.col("_copy_c_upto")
    framed = framed.select(
        "transaction_id", "sender_wallet_id", "amount", "transaction_date", *carry, "_t", "_slot",
        "_own_s_before", "_own_c_before",
        (F.col("_own_n") + F.col("_copy_n_all") - F.col("_copy_n_upto")).cast("bigint")
        .alias("transactions_last_hour"),
        F.when(n_known > 0, F.col("_own_s") + F.col("_copy_s_all") - F.col("_copy_s_upto"))
        .cast("decimal(25,2)").alias("amount_last_hour"),
    )

    # Per (wallet, slot) totals: at most one row per wallet and hour.
    slots = (unique.filter(F.col("_role") == 0).groupBy("sender_wallet_id", "_slot")
             .agg(F.sum("amount").alias("_slot_s"), F.count("amount").alias("_slot_c"),
                  F.count_if(F.col("_t").isNull()).alias("_slot_untimed"),
                  F.sum(F.when(F.col("_t").isNull(), F.col("amount"))).alias("_slot_untimed_s")))
    by_wallet = Window.partitionBy("sender_wallet_id")
    earlier_slots = by_wallet.orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.select(
        "sender_wallet_id", "_slot",
        F.sum("_slot_s").over(by_wallet).alias("wallet_amount_sum"),
        F.sum("_slot_c").over(by_wallet).alias("wallet_amount_count"),
        F.sum("_slot_untimed").over(by_wallet).alias("_untimed"),
        F.sum("_slot_untimed_s").over(by_wallet).alias("_untimed_s"),
        F.coalesce(F.sum("_slot_s").over(earlier_slots), zero).alias("_prev_s"),
        F.coalesce(F.sum("_slot_c").over(earlier_slots), zero).alias("_prev_c"),
    )

    out = framed.join(slots, ["sender_wallet_id", "_slot"], "inner")
    has_time = F.col("_t").isNotNull()
    return out.select(
        "transaction_id", "sender_wallet_id", *carry, "amount", "transaction_date",
        F.when(has_time, F.col("transactions_last_hour")).otherwise(F.col("_untimed")).alias("transactions_last_hour"),
        F.when(has_time, F.col("amount_last_hour")).otherwise(F.col("_untimed_s")).cast("decimal(25,2)").alias("amount_last_hour"),
        F.col("wallet_amount_sum").cast("decimal(25,2)").alias("wallet_amount_sum"),
        F.col("wallet_amount_count").cast("bigint").alias("wallet_amount_count"),
        F.when(has_time, F.col("_prev_s") + F.col("_own_s_before")).cast("decimal(25,2)")
        .alias("prior_amount_sum"),
        F.when(has_time, F.col("_prev_c") + F.col("_own_c_before")).cast("bigint")
        .alias("prior_amount_count"),
    )


def velocity_scores(features: DataFrame, rules: VelocityRules = VelocityRules()) -> DataFrame:
    """Add count, size and sum points, the total ``risk_score`` and ``risk_category``.

    The size factor compares the amount with the wallet mean by
    cross-multiplying (``amount * count > k * sum``), so the mean is never
    rounded before the comparison. ``rules.baseline`` picks the whole-history
    mean or the strictly-earlier one.
    """
    if rules.baseline == "prior":
        s, c = F.col("prior_amount_sum"), F.col("prior_amount_count")
    else:
        s, c = F.col("wallet_amount_sum"), F.col("wallet_amount_count")
    amount = F.col("amount")
    # mean = s / c with c > 0, so amount > k * mean  <=>  amount * c > k * s
    size = ladder([(F.when(c > 0, amount * c > F.lit(k) * s), p)
                   for k, p in rules.size_bands]).cast("int")
    count_pts = points_above(F.col("transactions_last_hour"), rules.count_bands)
    sum_pts = points_above(F.col("amount_last_hour"), rules.sum_bands)
    scored = features.select("*", count_pts.alias("count_points"), size.alias("size_points"),
                             sum_pts.alias("sum_points"))
    score = (F.col("count_points") + F.col("size_points") + F.col("sum_points")).cast("int")
    scored = scored.withColumn("risk_score", score)
    return scored.withColumn("risk_category",
                             label_at_least(F.col("risk_score"), rules.categories, rules.default_category))

"""The payment rows the analyses start from.

The payment feed repeats some rows: replays arrive later as exact copies under
the same ``transaction_id``. Every analysis counts a payment once, so copies
are dropped right after the row filter and projection, when the rows are
narrowest. ``dropDuplicates`` aggregates partially on the map side, so even a
transaction replayed a huge number of times is merged before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysight.rules import COMPLETED


def one_per_transaction(tx: DataFrame) -> DataFrame:
    """One row per ``transaction_id``; copies of a payment are identical."""
    return tx.dropDuplicates(["transaction_id"])


def completed(tx: DataFrame, *columns: str, unique: bool = True) -> DataFrame:
    """Payments whose status is exactly ``Completed`` (case and spaces matter).

    With ``unique=False`` replayed copies are kept, for a caller that merges
    them inside a shuffle it performs anyway.
    """
    rows = tx.filter(F.col("transaction_status") == F.lit(COMPLETED))
    if columns:
        rows = rows.select("transaction_id", *[c for c in columns if c != "transaction_id"])
    return one_per_transaction(rows) if unique else rows


def wallet_owners(wallets: DataFrame, users: DataFrame, *user_columns: str) -> DataFrame:
    """``wallet_id -> user_id`` (plus user columns) for wallets whose owner is in ``users``."""
    owners = wallets.select("wallet_id", "user_id").filter(F.col("user_id").isNotNull())
    return owners.join(users.select("user_id", *user_columns), "user_id", "inner")


def completed_payments(tx: DataFrame, wallets: DataFrame, users: DataFrame,
                       *extra: str) -> DataFrame:
    """Completed payments whose sender wallet has an owner present in ``users``.

    Columns: the payment's own values plus the owner's ``user_id`` and
    ``username``. NULL times and amounts are kept. ``extra`` adds more
    transaction columns (such as ``device_type``).
    """
    cols = ["sender_wallet_id", "receiver_wallet_id", "amount", "currency",
            "transaction_date", "country_code", *extra]
    pays = completed(tx, *cols)
    owners = wallet_owners(wallets, users, "username").withColumnRenamed("wallet_id", "sender_wallet_id")
    out = pays.join(owners, "sender_wallet_id", "inner")
    return out.select("transaction_id", "sender_wallet_id", "receiver_wallet_id", "user_id",
                      "username", "amount", "currency", "transaction_date", "country_code", *extra)


def owned_payments(tx: DataFrame, wallets: DataFrame, users: DataFrame, *columns: str,
                   unique: bool = True) -> DataFrame:
    """Narrow form of :func:`completed_payments`: only ``columns`` plus the owner's ``user_id``.

    Used by the windowed analyses, which shuffle these rows and should not
    carry user names through the shuffle. ``unique=False`` keeps replayed
    copies (see :func:`completed`).
    """
    pays = completed(tx, "sender_wallet_id", *[c for c in columns if c != "sender_wallet_id"], unique=unique)
    owners = wallet_owners(wallets, users).withColumnRenamed("wallet_id", "sender_wallet_id")
    return pays.join(owners, "sender_wallet_id", "inner")


def payments_from_known_wallets(tx: DataFrame, wallets: DataFrame, *columns: str) -> DataFrame:
    """Completed payments whose sender wallet exists; the owner may be NULL or unknown.

    Adds the wallet's ``user_id`` as ``owner_id``.
    """
    pays = completed(tx, "sender_wallet_id", *[c for c in columns if c != "sender_wallet_id"])
    known = wallets.select(F.col("wallet_id").alias("sender_wallet_id"), F.col("user_id").alias("owner_id"))
    return pays.join(known, "sender_wallet_id", "inner")

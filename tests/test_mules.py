"""Money passed on by wallets against a plain queue of received money."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict, deque
from decimal import Decimal as D

import pytest

from paysight.operators import spending
from paysight.plans import mules
from paysight.sources.tables import read_table

DAY = dt.timedelta(hours=24)


def plain_funding(entries):
    """Entries are (account, id, time, signed amount); gives {(account, received id, spent id): (amount, within a day)}."""
    accounts = defaultdict(list)
    for account, *rest in entries:
        accounts[account].append(rest)
    found = {}
    for account, rows in accounts.items():
        held = deque()
        for i, at, amount in sorted(rows, key=lambda r: (r[1], r[0])):
            if amount > 0:
                held.append([i, at, amount])
                continue
            left = -amount
            while left and held:
                part = min(left, held[0][2])
                found[account, held[0][0], i] = (part, at - held[0][1] <= DAY)
                left -= part
                held[0][2] -= part
                if not held[0][2]:
                    held.popleft()
    return found


@pytest.mark.parametrize("slot_length", [7, 1_000_000])
def test_funding_of_random_payments(spark, monkeypatch, slot_length):
    monkeypatch.setattr(spending, "SLOT_LENGTH", slot_length)
    draw = random.Random(5)
    rows = []
    for i in range(1200):
        # Few times and amounts, so equal ones and stretches that end together are frequent.
        at = dt.datetime(2024, 1, 1) + dt.timedelta(hours=draw.randrange(0, 400, 3))
        rows.append((draw.choice([1, 1, 1, 2, 3, 4]), i, at, D(draw.choice([1, 2, 2, 5, 30, 0.01])) .quantize(D("0.01")) * draw.choice([1, -1])))
    entries = spark.createDataFrame(rows, "account long, transaction_id long, transaction_date timestamp_ntz, amount decimal(15,2)")
    found = spending.funding(entries).collect()
    assert len(found) == len({(r.account, r.received_id, r.spent_id) for r in found})
    assert {(r.account, r.received_id, r.spent_id): (r.amount, r.spent_at - r.received_at <= DAY) for r in found} == plain_funding(rows)


def test_stretches_order_the_entries_once(spark):
    entries = spark.range(50).selectExpr("id % 3 account", "id transaction_id", "if(id < 99, timestamp_ntz'2024-01-01', null) transaction_date",
                                         "cast(if(id % 2 = 0, 5, -3) as decimal(15,2)) amount")
    found = spending.stretches(entries)
    # Payment 1 leaves an account that has received nothing yet.
    assert {r.transaction_id for r in found.collect()} == set(range(50)) - {1}
    # The rows and the totals of their slots come from the same shuffle.
    assert "ReusedExchange" in found._jdf.queryExecution().executedPlan().toString()


def test_report_equals_a_plain_queue(spark, sf001, scratch):
    tx = read_table(spark, sf001, "wallet_transactions")
    entries, received = [], Counter()
    pays = {r.transaction_id: r for r in tx.filter("transaction_status = 'Completed'").collect()}
    for r in pays.values():
        if r.transaction_date and r.currency is not None and r.amount and r.amount > 0 and r.sender_wallet_id != r.receiver_wallet_id:
            if r.receiver_wallet_id is not None:
                entries.append(((r.receiver_wallet_id, r.currency), r.transaction_id, r.transaction_date, r.amount))
                received[r.receiver_wallet_id, r.currency] += r.amount
            if r.sender_wallet_id is not None:
                entries.append(((r.sender_wallet_id, r.currency), r.transaction_id, r.transaction_date, -r.amount))
    passed, fast = Counter(), Counter()
    for (account, _, _), (amount, quick) in plain_funding(entries).items():
        passed[account] += amount
        fast[account] += amount * quick
    found = mules.mule_wallets(tx, f"{scratch}/funding").collect()
    assert {(r.wallet_id, r.currency): (r.received, r.passed_on, r.passed_on_fast) for r in found} == {
        a: (total, passed[a], fast[a]) for a, total in received.items()}
    assert all(abs(r.fast_share - r.passed_on_fast / r.received) <= D("0.00005") for r in found)
    assert sum(fast.values()) > 0

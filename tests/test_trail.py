"""The trail of money against a plain search over the same payments."""

from __future__ import annotations

import random
from collections import defaultdict

from paysight.functions.timeops import MICROS_PER_DAY, MICROS_PER_HOUR
from paysight.operators import trail
from paysight.operators.trail import money_trail
from paysight.plans import network
from paysight.sources.tables import open_tables


def plain_trail(payments, sources, days=30):
    """Payments are (id, sender, receiver, time in microseconds)."""
    leaving = defaultdict(list)
    for p in payments:
        if p[1] is not None:
            leaving[p[1]].append(p)
    front = {p[0]: (p, p[0]) for p in payments if p[0] in sources}
    found, hops = {k: (0, k) for k in front}, 0
    while front:
        hops, following = hops + 1, {}
        for p, source in front.values():
            for q in leaving.get(p[2], ()):
                if q[0] not in found and p[3] < q[3] <= p[3] + days * MICROS_PER_DAY:
                    following[q[0]] = (q, min(source, following.get(q[0], (q, source))[1]))
        found |= {k: (hops, s) for k, (_, s) in following.items()}
        front = following
    return found


def test_trail_of_random_payments(spark):
    draw = random.Random(12)
    # Whole hours and days make equal times and payments on the very edge of the window frequent.
    when = lambda: draw.randrange(90) * MICROS_PER_DAY + draw.choice([0, 0, 1, MICROS_PER_HOUR, draw.randrange(MICROS_PER_DAY)])
    wallets = [None, *range(25)] + [1] * 20
    rows = [(k, draw.choice(wallets), draw.choice(wallets), when()) for k in range(1500)]
    sources = set(draw.sample(range(1500), 12)) | {99999}
    payments = spark.createDataFrame(rows, "transaction_id long, sender_wallet_id long, receiver_wallet_id long, t long")
    found = money_trail(payments, spark.createDataFrame([(s,) for s in sources], "transaction_id long"))
    wanted = plain_trail(rows, sources)
    assert {r.transaction_id: (r.hops, r.source) for r in found.collect()} == wanted
    assert max(h for h, _ in wanted.values()) > 2
    assert money_trail(payments, spark.createDataFrame([], "transaction_id long")).count() == 0


def test_trail_of_confirmed_fraud(spark, sf001):
    t = open_tables(spark, sf001)
    pays = t.transactions.filter("transaction_status = 'Completed' and transaction_date is not null").dropDuplicates(["transaction_id"])
    rows = [(r.transaction_id, r.sender_wallet_id, r.receiver_wallet_id, round(r.transaction_date.timestamp() * 1e6))
            for r in pays.collect()]
    confirmed = {r.transaction_id for r in t.fraud_flags.filter("investigation_status = 'Confirmed_Fraud'").collect()}
    found = network.fraud_money_trail(t).collect()
    assert {r.transaction_id: (r.hops, r.source_transaction_id) for r in found} == plain_trail(rows, confirmed)


def test_steps_leave_out_payments_the_trail_cannot_touch(spark, monkeypatch):
    # A chain 0 -> 1 -> 2 -> 3, and many payments between other wallets or from these ones too early or too late.
    chain = [(k, k, k + 1, (k + 1) * MICROS_PER_HOUR) for k in range(3)]
    others = [(100 + k, 50 + k % 7, 60, k * MICROS_PER_HOUR) for k in range(200)] + [(400, 1, 9, 0), (401, 2, 9, 99 * MICROS_PER_DAY)]
    payments = spark.createDataFrame(chain + others, "transaction_id long, sender_wallet_id long, receiver_wallet_id long, t long")
    looked_at = []

    def counted(departures, arrivals, days, find=trail.first_sources):
        looked_at.append(departures.count())
        return find(departures, arrivals, days)

    monkeypatch.setattr(trail, "first_sources", counted)
    found = money_trail(payments, spark.createDataFrame([(0,)], "transaction_id long"))
    assert {tuple(r) for r in found.collect()} == {(0, 0, 0), (1, 1, 0), (2, 2, 0)}
    assert looked_at == [1, 1, 0]

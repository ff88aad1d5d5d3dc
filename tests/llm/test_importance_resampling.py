"""Importance resampling against the same rules written out text by text."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from paysight.llm import importance_resampling
from paysight.llm.importance_resampling import Rules, crcs, feature_buckets, importance, resample

SCHEMA = "doc_id long, text string, score string, rank string"
LOWER = {k: k + 32 for k in range(65, 91)}


def features(text: str | None) -> tuple[int, list[int]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    runs = words + [" ".join(pair) for pair in zip(words, words[1:])]
    return len(words), [zlib.crc32(run.encode()) % 10000 for run in runs]


def made_up(count: int) -> list[str | None]:
    draw = random.Random(4)
    words = ["loan", "Card", "é-x", "漢字", "a1", "pay", "WALLET", "z" * 300, "rate", "x_y"]
    texts = [" ".join(draw.choices(words, k=draw.choice([0, 3, 19, 20, 40]))) for _ in range(count)]
    return [*texts, None, "", " .,- ", "ÉCOLE École école", "long " * 5000, texts[2], texts[2]]


def test_buckets_match_text_by_text():
    texts = made_up(60) + ["ab", "b", "a b", "b a", "ab", None]
    for at in range(0, len(texts), 9):
        part = texts[at:at + 9]
        found, offsets, words = feature_buckets(pa.array(part, pa.string()), 10000)
        for k, text in enumerate(part):
            n, wanted = features(text)
            assert words[k] == n and sorted(found[offsets[k]:offsets[k + 1]]) == sorted(wanted)


def test_crcs_of_all_lengths():
    data = np.frombuffer(random.Random(5).randbytes(5000), np.uint8)
    starts, lengths = np.arange(300), np.array([k * 7 % 400 for k in range(300)])
    assert crcs(data, starts, lengths).tolist() == [zlib.crc32(data[s:s + n]) for s, n in zip(starts, lengths)]


def test_sample_matches_the_rules_written_out(spark, scratch):
    texts, target = made_up(200), ["Pay the card loan", None, "card 漢字"]
    docs = spark.createDataFrame([(k, t, "x", "y") for k, t in enumerate(texts)] + [(None, texts[5], "x", "y")], SCHEMA)
    aim = spark.createDataFrame([(t,) for t in target], "text string")
    corpus = Counter(b for t in [*texts, texts[5]] for b in features(t)[1])
    wanted = Counter(b for t in target for b in features(t)[1])
    s, t = sum(corpus.values()), sum(wanted.values())
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (s + 10000) / ((n + 1) * (t + 10000)))) for b, n in corpus.items()}
    rows = {}
    for k, text in enumerate(texts):
        n, own = features(text)
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"7:{k}".encode()).hexdigest()[:8], 16)
        rows[k] = (n, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))))
    eligible = sorted((k for k in rows if rows[k][0] >= 20), key=lambda k: (-rows[k][3], k))
    place = {k: r for r, k in enumerate(eligible[:25 * len(eligible) // 100], 1)}

    found = {r.doc_id: r for r in importance(docs, aim).collect()}
    assert len(found) == len(texts) + 1 and found[None].score is None and found[None]["rank"] is None
    assert {k: (r.n_words, r.n_features, r.weight, r.score) for k, r in found.items() if k is not None} == rows
    assert {k: r["rank"] for k, r in found.items() if r["rank"]} == place
    assert {r.doc_id for r in resample(docs, aim).collect()} == set(place)
    assert resample(docs, aim).columns == docs.columns
    assert importance(docs.limit(0), aim).count() == 0

    docs.write.parquet(f"{scratch}/documents.parquet")
    aim.write.parquet(f"{scratch}/benchmark.parquet")
    assert {r.doc_id: r["rank"] for r in importance_resampling.run_importance(spark, scratch).collect() if r["rank"]} == place


def test_the_sample_leans_to_the_target(spark):
    draw = random.Random(6)
    near, far = ["card", "loan", "rate", "pay"], ["tree", "river", "stone", "bird"]
    docs = spark.createDataFrame([(k, " ".join(draw.choices(near if k % 2 else far, k=30))) for k in range(400)],
                                 "doc_id long, text string")
    aim = spark.createDataFrame([(" ".join(draw.choices(near, k=30)),) for _ in range(50)], "text string")
    drawn = [r.doc_id % 2 for r in resample(docs, aim, Rules(percent=40)).collect()]
    assert len(drawn) == 160 and sum(drawn) > 150

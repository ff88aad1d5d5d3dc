"""The corpus jobs on small invented rows, against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from paysight.llm import (decontamination, licenses, mixing, near_duplicates, personal_data, quality,
                          subwords, token_files, web_archives)
from paysight.llm.char_tagger import CharTagger
from paysight.llm.components import connected_components
from paysight.llm.storage import WorkFolder, file_system
from paysight.llm.subwords import SubwordEncoder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, u long, v long, key string, size long"
SYLLABLES = ["ba", "ko", "ri", "tem", "su", "lan", "do", "mi", "fer", "wu"]


def prose(draw: random.Random, words: int) -> str:
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(words))


def table(spark, texts, sources=None):
    """Documents with further columns whose names the jobs use themselves."""
    sources = sources or ["a"] * len(texts)
    return spark.createDataFrame([(k, t, "en", s, 1, 7, 7, "x", 5) for k, (t, s) in enumerate(zip(texts, sources))], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Invented texts: copies, near copies, one null, empty, white space, a long one, other scripts."""
    draw = random.Random(1)
    base = [prose(draw, draw.randint(30, 90)) for _ in range(30)]
    near = []
    for text in base[:10]:
        for _ in range(4):
            words = text.split()
            words[draw.randrange(len(words))] = "changed"
            near.append(" ".join(words))
    return [*base, *near, *base[:5], None, "", " \n\t ", "one two", "One TWO", prose(draw, 9000), "naïve ÉTÉ straße 漢字 ​ x"]


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def word_sets(texts, size):
    out = []
    for text in texts:
        words = (text or "").encode().lower().split()
        out.append({tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set())
    return out


def test_near_duplicates_match_all_pairs(spark, texts, empty):
    sets, label = word_sets(texts, 4), list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    found = near_duplicates.near_duplicates(table(spark, texts), near_duplicates.Rules(words=4)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        k: (len(s), label[k], label[k] == k) for k, s in enumerate(sets)}
    assert len(found) == len(texts)
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_components_of_a_long_shuffled_chain(spark):
    order = random.Random(2).sample(range(400), 400)
    links = spark.createDataFrame([*zip(order, order[1:]), (900, 901), (901, 900), (5, 5)], "u long, v long")
    found = connected_components(links, WorkFolder(spark, "test")).collect()
    assert {r.node: r.component for r in found} == {k: 0 for k in range(400)} | {900: 900, 901: 900}


def test_mix_reaches_its_targets(spark, texts, empty):
    sources = [[None, "b", "a", "c", "é"][k % 5] for k in range(len(texts))]
    rows = mixing.mixed_documents(table(spark, texts, sources)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    size, taken, target = Counter(), Counter(), {}
    for r in rows:
        assert r.size == len((texts[r.doc_id] or "").encode().split()) and r.taken <= 2 * r.size
        size[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    weights = dict(zip(sorted(size, key=lambda s: (s is None, s)), [5, 2, 1, 5, 2]))
    free, left = set(weights), 1.5 * sum(size.values())
    while over := {s for s in free if left * weights[s] / sum(weights[x] for x in free) > 2 * size[s]}:
        free, left = free - over, left - sum(2 * size[s] for s in over)
    for s in weights:
        assert target[s] == pytest.approx(left * weights[s] / sum(weights[x] for x in free) if s in free else 2 * size[s])
        # Documents are taken whole, so a source can miss its target by its largest one.
        assert abs(taken[s] - target[s]) <= max(r.size for r in rows if r.source == s)
    assert mixing.mixed_documents(empty).count() == 0


def test_token_files_hold_the_library_s_ids(spark, texts, empty):
    vocabulary = token_files.vocabulary_path()
    library, start = Tokenizer.from_file(vocabulary), 0
    odd = [*texts, "a<|endoftext|>b don't 12", "<|ENDOFTEXT|>", "\x1cx\x85y\xa0z"]
    files = token_files.write_token_files(table(spark, odd), vocabulary)
    found = token_files.read_token_files(files).orderBy("doc_id").collect()
    for text, row in zip(odd, found, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.start, row.n_tokens) == (start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert token_files.read_token_files(token_files.write_token_files(empty, vocabulary)).count() == 0


def test_blocks_of_ids_round_trip():
    draw = np.random.default_rng(0)
    for ids in (np.zeros(5, np.uint32), draw.integers(0, 1 << 32, 700, dtype=np.uint64).astype(np.uint32),
                np.where(draw.random(5000) < 0.03, 1 << 31, draw.integers(0, 60, 5000)).astype(np.uint32)):
        data, lengths = token_files.pack_blocks(ids)
        assert (token_files.unpack_blocks(data, np.cumsum(lengths) - lengths)[:len(ids)] == ids).all()


def test_archives_round_trip_with_revisits(spark):
    long, pages = "<p>é</p>" * 40, []
    for k in range(40):
        pages.append((k, None if k == 3 else f"http://h/{k}\n", [long, f"{long}{k}", "short", None][k % 4], "x"))
    files = web_archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string, digest string"),
                                        web_archives.Rules(frame=500))
    for row in web_archives.read_archives(files).collect():
        payload = (pages[row.page_id][2] or "").encode()
        again = row.page_id % 4 == 0 and row.page_id > 0
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 0) if again else ("response", None))
    pages_seen = 0
    for path in files.toPandas()["path"]:
        system, place = file_system(path)
        with system.open_input_file(place) as source:
            archive = web_archives.Archive(source)
            for page in archive.index["id"]:
                assert archive.record(int(page)).page_id == page
                pages_seen += 1
    assert pages_seen == 40


def test_benchmark_items_are_found_with_edits(spark, empty):
    draw = random.Random(3)
    items = [prose(draw, n) for n in (12, 20, 35, 35, 50)] + [None, "", "too short"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    edited = items[2].split()
    for k in (3, 11, 19, 28):
        edited[k] = "other"
    spoiled = ["other" if k % 3 == 0 else w for k, w in enumerate(items[3].split())]
    docs = [items[0].upper(), f"{prose(draw, 300)} {items[1]} {prose(draw, 40)}", f"{prose(draw, 9)} {' '.join(edited)}",
            " ".join(spoiled), prose(draw, 400), None, "", "too short"]
    found = decontamination.benchmark_matches(table(spark, docs), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.distance, r.first_word) for r in found} == {(0, 0, 0, 0), (1, 1, 0, 300), (2, 2, 4, 9)}
    assert decontamination.benchmark_matches(empty, benchmark).count() == 0
    kept = decontamination.without_benchmark(table(spark, docs), benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6, 7] and kept.columns == empty.columns


def test_license_notices(spark, empty):
    templates = spark.createDataFrame(licenses.NOTICES, "license string, text string")
    draw = random.Random(4)
    docs = [f"{prose(draw, 70)}. released UNDER the mit license {prose(draw, 50)} {licenses.NOTICES[3][1]}", prose(draw, 200),
            None, "", "under the MIT license"]
    found = licenses.license_notices(table(spark, docs), templates).collect()
    assert {(r.doc_id, r.license, r.first_word) for r in found} == {(0, "MIT", 70), (0, "MIT", 125)}
    assert licenses.license_notices(empty, templates).count() == 0


def test_usual_and_short_license_notices(spark):
    templates = spark.createDataFrame(licenses.NOTICES, "license string, text string")
    docs = ["x Licensed under the MIT License y", "All rights reserved.", "Licensed under the GNU General Public License, version 2",
            "Licensed under the GNU Lesser General Public License v3", "SPDX-License-Identifier: ISC", "all rights are reserved"]
    found = {(r.doc_id, r.license) for r in licenses.license_notices(table(spark, docs), templates).collect()}
    assert found == {(0, "MIT"), (1, "All rights reserved"), (2, "GPL"), (2, "GPL-2.0"), (3, "LGPL"), (3, "LGPL-3.0"), (4, "ISC")}


def test_quality_is_learned(spark, empty):
    draw = random.Random(5)
    good = [prose(draw, 60).capitalize() + "." for _ in range(150)]
    bad = [" ".join(w.upper() + "!!" for w in prose(draw, 60).split()) for _ in range(50)]
    docs = table(spark, [*good, *bad, None, ""])
    labels = spark.createDataFrame([(k, int(k < 150), 0) for k in range(200)], "doc_id long, quality int, toxic int")
    model = quality.learn_quality(docs, labels)
    for r in quality.quality_scores(docs, model).collect():
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1
        assert r.doc_id >= 200 or r.predicted == int(r.doc_id < 150)
    assert quality.good_documents(docs, labels).count() == 152
    assert quality.quality_scores(docs, quality.learn_quality(empty, labels)).filter("score <> 0.5").count() == 0


def test_exact_personal_data():
    # Invented addresses and numbers, made up for the test.
    text = "x ann@b.co.uk 10.0.0.1 999.1.1.1 y 4539 1488 0343 6467 z +1 (555) 010-0000 a@b a.b@c.d@e.f"
    assert [(k, text[a:b]) for a, b, k in personal_data.exact_spans(text)] == [
        ("email", "ann@b.co.uk"), ("ip", "10.0.0.1"), ("card", "4539 1488 0343 6467"), ("phone", "+1 (555) 010-0000"), ("email", "a.b@c.d")]


def plain_spans(text):
    """The exact rules, one pattern at a time."""
    digits = lambda x: [int(c) for c in x if c in "0123456789"]
    luhn = lambda d: sum(x if k % 2 == 0 else sum(divmod(2 * x, 10)) for k, x in enumerate(reversed(d))) % 10 == 0
    rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: max(map(int, x.split("."))) <= 255),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 14 <= len(digits(x)) <= 19 and luhn(digits(x))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 10 <= len(digits(x)) <= 15)}
    found = [(m.start(), k, m.end(), kind) for k, (kind, (pattern, good)) in enumerate(rules.items())
             for m in re.finditer(pattern, text or "") if good(m.group())]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]


def test_personal_data_report(spark, scratch):
    draw = random.Random(5)
    # Addresses and numbers made up for this test.
    data = ["ann.b@mail.example.org", "192.0.2.77", "300.1.1.1", "4111 1111 1111 1111", "+1 (555) 010-9999", "+15550109999",
            "4111111111111112", "a@b", "x@y.example@z.example"]
    texts = [" ".join([prose(draw, 12), draw.choice(data), "ß漢", draw.choice(data), prose(draw, 9)]) for _ in range(60)]
    texts += [None, "", " ", prose(draw, 6000) + " " + data[0], texts[0]]
    table(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    found = personal_data.run_personal_data(spark, scratch, personal_data.Rules(steps=20)).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(texts)))
    for row in found:
        spans = plain_spans(texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [row[f"n_{k}"] for k in personal_data.KINDS] == [sum(s.startswith(k) for s in spans) for k in personal_data.KINDS]
        assert set(spans) <= set(row.spans.split(",")) and len(row.spans.split(",")) == max(1, len(spans) + row.n_added)


def test_rare_personal_data_is_in_the_sample(spark):
    # An invented address among texts with numbers only.
    docs = table(spark, [f"number {k}" for k in range(300)] + ["write to ann@b.example now"])
    assert "write to ann@b.example now" in personal_data.training_texts(docs, personal_data.Rules(texts=6))


def test_tagger_learns_spans_in_long_texts():
    # Phone numbers made up for the test.
    draw = random.Random(6)
    samples = [f"{prose(draw, 30)} +1 (555) 010-{draw.randrange(1000, 9999)} {prose(draw, 30)}" for _ in range(300)]
    model = personal_data.learn_personal_data(samples, personal_data.Rules(steps=250))
    texts = ["", f"{prose(draw, 400)} (555) 010-1234 {prose(draw, 400)}", prose(draw, 300)]
    tags = model.tag(texts)
    assert [len(t) for t in tags] == [len(t) for t in texts]
    at = texts[1].index("(555)")
    assert personal_data.added_spans(texts[1], tags[1], []) == [(at, at + 14, "phone")] and not tags[2].any()
    ids = np.random.default_rng(0).integers(0, 128, (5, 40))
    assert np.allclose(model.scores(ids), model._steps(ids), atol=1e-4)


def test_tags_are_the_best_of_all():
    model, draw = CharTagger(3, size=2, seed=4), np.random.default_rng(2)
    for spread in (0.2, 1, 4):
        sizes = draw.integers(0, 8, 30)
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        scores = draw.normal(0, spread, (offsets[-1], 3)).astype(np.float32)
        scores[:, 0] += spread
        found, moves = model.decode(scores, offsets), model.weights["moves"]
        for a, b in zip(offsets, offsets[1:]):
            worth = lambda tags: (sum(scores[a + k, t] for k, t in enumerate(tags)) + sum(moves[x, y] for x, y in zip(tags, tags[1:])))
            assert worth(found[a:b]) == pytest.approx(max(map(worth, itertools.product(range(3), repeat=int(b - a)))), abs=1e-4)


def test_spans_across_windows_stay_whole():
    # Phone numbers made up for the test, at every place around the edge of a window.
    draw = random.Random(6)
    samples = [f"{prose(draw, 30)} +1 (555) 010-{draw.randrange(1000, 9999)} {prose(draw, 30)}" for _ in range(300)]
    model = personal_data.learn_personal_data(samples, personal_data.Rules(steps=250))
    text = prose(draw, 300)
    places = [at for at in range(440, 520) if text[at] == " "]
    texts = [f"{text[:at]} (555) 010-1234{text[at:]}" for at in places]
    for at, whole, tags in zip(places, texts, model.tag(texts)):
        assert personal_data.added_spans(whole, tags, []) == [(at + 1, at + 15, "phone")]


def test_numbers_of_any_length():
    zeros = "0" * 5000
    assert personal_data.exact_spans(f"{zeros}1.2.3.4") == [(0, 5007, "ip")]
    assert personal_data.exact_spans(f"{'9' * 5000}.2.3.4") == []
    assert personal_data.exact_spans(f"0.{zeros}.0.255") == [(0, 5008, "ip")]


def test_tagger_gradients():
    model, draw = CharTagger(3, size=2), np.random.default_rng(1)
    ids, tags = draw.integers(0, 9, (4, 7)), draw.integers(0, 3, (4, 7))
    slopes = model._gradients(ids, tags)[1]
    for name, place in (("state", (1, 0, 3)), ("moves", (1, 2)), ("out", (0, 1, 1)), ("read", (0, int(ids[0, 2]), 5))):
        old, sides = model.weights[name][place], []
        for step in (0.01, -0.01):
            model.weights[name][place] = old + step
            sides.append(model._gradients(ids, tags)[0])
        model.weights[name][place] = old
        assert slopes[name][place] == pytest.approx((sides[0] - sides[1]) / 0.02, abs=2e-3)


def test_licenses_compete_for_each_place_alone(spark):
    # Two licenses made up for the test, which differ in their last words.
    draw = random.Random(9)
    shared = prose(draw, 30)
    one, two = f"{shared} first version of these terms", f"{shared} second edition of this text"
    templates = spark.createDataFrame([("A", one), ("B", two)], "license string, text string")
    texts = [two, f"{one} {prose(draw, 200)} {two}", f"{two} {prose(draw, 200)} {one}", one]
    found = licenses.license_notices(table(spark, texts), templates).collect()
    assert {(r.doc_id, r.license) for r in found} == {(0, "B"), (1, "A"), (1, "B"), (2, "A"), (2, "B"), (3, "A")}


def test_a_longer_license_with_a_typing_error_is_found_beside_its_beginning(spark):
    words = prose(random.Random(10), 60).split()
    templates = spark.createDataFrame([("short", " ".join(words[:12])), ("long", " ".join(words))], "license string, text string")
    changed = [*words[:40], "changed", *words[41:]]
    found = licenses.license_notices(table(spark, [" ".join(changed), " ".join(words[:12])]), templates).collect()
    assert {(r.doc_id, r.license) for r in found} == {(0, "long"), (0, "short"), (1, "short")}


def test_subword_table_keeps_frequent_words_and_stays_small(monkeypatch):
    monkeypatch.setattr(subwords, "_TABLE", 256)
    encoder, whole = SubwordEncoder(token_files.vocabulary_path()), Tokenizer.from_file(token_files.vocabulary_path())
    learned, piece = Counter(), encoder._piece
    monkeypatch.setattr(encoder, "_piece", lambda x: learned.update([x]) or piece(x))
    for k in range(40):
        texts = [f"the payment of user{k}x{n}, was sent" for n in range(60)]
        ids, at = encoder.encode(pa.array(texts))
        for text, a, b in zip(texts, at, at[1:]):
            assert ids[a:b].tolist() == whole.encode(text, add_special_tokens=False).ids
        assert len(encoder.places) <= 256
    assert learned["payment"] == 1 and len(learned) > 2400


def test_quality_examples_are_held_once(spark):
    draw = random.Random(9)
    docs = table(spark, [prose(draw, 30) for _ in range(1000)])
    labels = spark.createDataFrame([(k, k % 2) for k in range(1000)], "doc_id long, quality int")
    tracemalloc.start()
    model = quality.learn_quality(docs, labels)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8 * len(model.labels) * len(model.weights)

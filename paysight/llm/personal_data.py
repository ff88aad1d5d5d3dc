"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Exact patterns with checks (value range, check digit, number of digits) find the
usual forms. A character model, trained on their matches in a sample of the
texts and on rewritten forms of these, adds spans that the patterns miss, such
as ``name (at) host.org`` or a phone number without its country code.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysight.llm.char_tagger import CharTagger, codes
from paysight.llm.storage import WorkFolder
from paysight.llm.words import slices

KINDS = ("email", "ip", "card", "phone")
# A match may start where the one before ended, else only where no character of the name stands before it.
_PATTERNS = {
    "email": regex.compile(r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    "ip": regex.compile(r"[0-9]+(?:\.[0-9]+){3}"),
    "card": regex.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_DIGIT = regex.compile("[0-9]")
_EXCERPT = 600  # characters of a text that the model learns from
Span = tuple[int, int, str]


@dataclass(frozen=True)
class Rules:
    """``texts`` bounds the sample that the model learns from."""

    texts: int = 3000
    steps: int = 500
    seed: int = 7


def _luhn(digits: str) -> bool:
    total = sum(int(d) if k % 2 == 0 else (2 * int(d)) // 10 + 2 * int(d) % 10 for k, d in enumerate(reversed(digits)))
    return total % 10 == 0


def valid(kind: str, text: str) -> bool:
    """Whether a match of a kind's pattern has possible values."""
    if kind == "ip":
        # Leading zeros go first, as there can be more of them than int() reads.
        return all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in text.split(".")))
    digits = "".join(_DIGIT.findall(text)) if kind != "email" else ""
    return kind == "email" or (kind == "phone" and 10 <= len(digits) <= 15) or (
        kind == "card" and 14 <= len(digits) <= 19 and _luhn(digits))


def exact_spans(text: str) -> list[Span]:
    """``(start, end, kind)`` of all valid pattern matches, in order of start and kind."""
    found = []
    first = _DIGIT.search(text)
    for kind in KINDS:
        if kind == "email" and "@" in text or kind == "phone" and first and "+" in text or kind in ("ip", "card") and first:
            begin = 0 if kind in ("email", "phone") else first.start()
            found += [(m.start(), m.end(), kind) for m in _PATTERNS[kind].finditer(text, begin) if valid(kind, m.group())]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def rewritten(kind: str, text: str, form: int) -> str:
    """Another way to write personal data; form 0 leaves it."""
    if kind == "email" and form:
        return text.replace("@", (" at ", " (at) ", "[at]")[form - 1])
    if kind == "phone" and form:
        local = text.split(" ", 1)[-1]
        return (local, local.replace("(", "").replace(")", "").replace(" ", "-"), "00" + text[1:])[form - 1]
    if kind == "card" and form == 1:
        return "/".join(text[k:k + 4] for k in range(0, len(text), 4))
    return text


def learn_personal_data(texts: list[str], rules: Rules = Rules(), length: int = 96) -> CharTagger | None:
    """Train on windows around the spans in ``texts`` and on windows without any; None if there is no span."""
    draw, ids, tags = np.random.default_rng(rules.seed), [], []
    for text in texts:
        spans = exact_spans(text)
        busy = np.zeros(len(text) + 1, bool)
        for start, end, _ in spans:
            busy[start:end] = True
        for start, end, kind in spans:
            for form in (0, int(draw.integers(1, 4))):
                lead = int(draw.integers(8, 40))
                if busy[max(0, start - lead):start].any() or busy[end:end + length].any():
                    continue
                inner = rewritten(kind, text[start:end], form)
                window = (text[max(0, start - lead):start] + inner + text[end:end + length])[:length]
                tag = np.zeros(length, np.int64)
                tag[min(lead, start):min(lead, start) + len(inner)] = KINDS.index(kind) + 1
                ids.append(np.pad(codes(window), (0, length - len(window))))
                tags.append(tag)
        at = int(draw.integers(0, max(1, len(text) - length)))
        if not busy[at:at + length].any():
            ids.append(np.pad(codes(text[at:at + length]), (0, max(0, length - len(text[at:at + length])))))
            tags.append(np.zeros(length, np.int64))
    if not any(t.any() for t in tags):
        return None
    model = CharTagger(len(KINDS) + 1, seed=rules.seed)
    model.train(np.array(ids), np.array(tags), steps=rules.steps)
    return model


def _plausible(kind: str, text: str) -> bool:
    """What a span of the model must have, whatever its form."""
    digits = "".join(_DIGIT.findall(text))
    if kind == "email":
        return bool(regex.fullmatch(r"[\w.%+-]+\s?[\[(]?(?:@|at)[\])]?\s?[\w-]+(?:\.[\w-]+)+", text))
    if kind == "phone":
        return 10 <= len(digits) <= 15 and not regex.search(r"[^\W\d]", text)
    if kind == "ip":
        return bool(regex.fullmatch(r"[0-9]+(?:\.[0-9]+){3}", text)) and valid(kind, text)
    return valid(kind, digits)


def added_spans(text: str, tags: np.ndarray, exact: list[Span]) -> list[Span]:
    """Runs of equal tags as spans, without white space and marks at their ends and apart from the exact ones."""
    if not tags.any():
        return []
    edges = np.flatnonzero(np.diff(tags, prepend=0, append=0))
    out = []
    for start, end in zip(edges, edges[1:]):
        if tags[start]:
            part, kind = text[start:end], KINDS[tags[start] - 1]
            start, end = int(start) + len(part) - len(part.lstrip(" \n\t.,;:")), int(end) - len(part) + len(part.rstrip(" \n\t.,;:"))
            if start < end and not any(a < end and start < b for a, b, _ in exact) and _plausible(kind, text[start:end]):
                out.append((start, end, kind))
    return out


def personal_data(docs: DataFrame, model: CharTagger | None) -> DataFrame:
    """``(doc_id, exact, added)`` for every row of ``docs(doc_id, text, ...)``.

    Both are arrays of ``(start, end, kind)`` in code points, end exclusive, in
    order. Null and empty texts have none; equal texts get equal spans; texts of
    any length are read whole. Without a model nothing is added. Other columns are ignored.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        named = lambda spans: [dict(zip(("start", "end", "kind"), s)) for s in spans]
        for batch in batches:
            for piece in slices(batch, "text", 1 << 19):
                texts = [t or "" for t in piece["text"].to_pylist()]
                exact = [exact_spans(t) for t in texts]
                tags = model.tag(texts) if model else [np.zeros(len(t), np.int8) for t in texts]
                added = [added_spans(*x) for x in zip(texts, tags, exact)]
                yield pa.record_batch([piece["doc_id"], pa.array(map(named, exact), kind), pa.array(map(named, added), kind)],
                                      ["doc_id", "exact", "added"])

    spans = "array<struct<start: long, end: long, kind: string>>"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        find, f"doc_id long, exact {spans}, added {spans}")


def _excerpt(text: str, luck: int, spans: list[Span]) -> str:
    """At most ``_EXCERPT`` characters around one of the spans, or of any place without spans."""
    if len(text) <= _EXCERPT:
        return text
    at = spans[luck % len(spans)][0] - _EXCERPT // 3 if spans else luck % (len(text) - _EXCERPT)
    at = min(max(0, at), len(text) - _EXCERPT)
    # Spans that the cut would halve are left out, or their halves would be learned as clean text.
    begin = max([at, *(e for s, e, _ in spans if s < at < e)])
    end = min([at + _EXCERPT, *(s for s, e, _ in spans if s < at + _EXCERPT < e)])
    return text[begin:end]


def training_texts(docs: DataFrame, rules: Rules = Rules()) -> list[str]:
    """Excerpts of up to ``rules.texts`` texts: most with a span that the exact rules find, the others any with a digit or an @.

    The sample is drawn where the data lies, and only it is sent to the driver.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, luck in zip(batch["text"].to_pylist(), batch["luck"].to_pylist()):
                spans = exact_spans(text)
                rows.append((luck, bool(spans), _excerpt(text, luck, spans)))
            if rows:
                yield pa.record_batch([pa.array(x) for x in zip(*rows)], ["luck", "found", "text"])

    some = docs.select("text", F.xxhash64(F.lit(rules.seed), F.col("doc_id").cast("long"), "text").alias("luck")).filter("text rlike '[0-9@]'")
    work = WorkFolder(docs.sparkSession, "personal_data")
    # Of the texts without a span only a small share is needed, so most are passed over before their excerpt is kept.
    cuts = work.keep(some.mapInArrow(cut, "luck long, found boolean, text string").filter("found or pmod(luck, 16) = 0"), "excerpts")
    found = {r.found: r.n for r in cuts.groupBy("found").agg(F.count(F.lit(1)).alias("n")).collect()}
    others, rows = rules.texts // 6, []
    for kind, wanted in ((True, rules.texts - others), (False, others)):
        # Slightly more than wanted pass the threshold, however many there are; the exact number is taken from those.
        share = min(1.0, (1.2 * wanted + 100) / max(1, found.get(kind, 0)))
        drawn = cuts.filter((F.col("found") == kind) & (F.pmod(F.xxhash64("luck"), F.lit(1 << 20)) < share * (1 << 20)))
        rows += drawn.orderBy("luck", "text").limit(wanted).collect()
    return list(dict.fromkeys(r.text for r in rows))


def run_personal_data(spark: SparkSession, folder: str, rules: Rules = Rules()) -> DataFrame:
    """Personal data in all documents under ``folder``: counts and a digest of the exact spans, and the list of all."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = personal_data(docs, learn_personal_data(training_texts(docs, rules), rules))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    order = lambda a, b: (F.when(a["start"] != b["start"], F.signum(a["start"] - b["start"]))
                          .otherwise(F.signum(F.array_position(F.array(*map(F.lit, KINDS)), a["kind"])
                                              - F.array_position(F.array(*map(F.lit, KINDS)), b["kind"])))).cast("int")
    both = F.array_sort(F.concat("exact", "added"), order)
    count = lambda kind: F.size(F.filter("exact", lambda x: x["kind"] == kind)).cast("long")
    counts = [count(k).alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("exact")).cast("binary"), 256).alias("base_sha256"),
                        listed(both).alias("spans"), F.size("added").cast("long").alias("n_added"))

"""Encoding and decoding against the SentencePiece library, and pieces against the bytes they stand for."""

from __future__ import annotations

import hashlib
import random
from pathlib import Path

import numpy as np
import pytest
import sentencepiece

from paysight.llm import sentence_pieces
from paysight.llm.sentence_pieces import CharacterMap, PieceEncoder, model_path

# Made up for the test: white space of all kinds, ligatures, combining marks, control pieces in plain text.
ODD = [None, "", " ", "   ", "  a  b ", "▁x ▁▁ y", "a\0b\n\tc", "𝕏∑ሴ é", "①②ﬁne ½ ｶﾞ é", "x" * 3000,
       "<s> </s> <unk> <0x0A>", "漢字 한국어", " 　 a​ b  ", "same text", "same text"]


def varied(count: int) -> list[str]:
    draw = random.Random(3)
    return ["".join(draw.choices("ab  \t▁ﬁ½①é́èｶﾞÅ Ǆ 　​漢İßΣ\n", k=draw.randint(0, 12))) for _ in range(count)]


def with_map(folder: str, rule: str, settings: bytes) -> str:
    """The test's model with the character map ``rule``, as a new file."""
    spec = sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_normalizer_spec() + settings
    size, rest = b"", len(spec)
    while rest > 127:
        size, rest = size + bytes([rest & 127 | 128]), rest >> 7
    path = Path(folder) / f"{rule}-{settings.hex()}.model"
    path.write_bytes(Path(model_path()).read_bytes() + b"\x1a" + size + bytes([rest]) + spec)
    return str(path)


def test_pieces_tile_the_bytes_of_their_text():
    encoder, texts = PieceEncoder.at(model_path()), ODD + varied(500)
    ids, begins, ends, at = encoder.encode(texts)
    for k, text in enumerate(texts):
        one = slice(at[k], at[k + 1])
        assert ids[one].tolist() == encoder.whole.encode(text or "")
        assert np.array_equal([0, *ends[one]], [*begins[one], len((text or "").encode())])


# The settings leave out the leading space, keep white space as it is, or both.
@pytest.mark.parametrize("settings", [b"", b"\x18\x00", b"\x20\x00", b"\x18\x00\x20\x00"])
@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
def test_character_maps_and_offsets_match_the_library(scratch, rule, settings):
    encoder, texts = PieceEncoder(with_map(scratch, rule, settings)), ODD + varied(1500)
    ids, begins, ends, at = encoder.encode(texts)
    for k, text in enumerate(t or "" for t in texts):
        one, wanted = slice(at[k], at[k + 1]), encoder.whole.encode_as_offset_mapping(text)
        assert ids[one].tolist() == wanted["ids"], text
        if not any(encoder.whole.is_byte(i) for i in wanted["ids"]):  # the library gives a character's bytes one span
            assert list(zip(begins[one], ends[one])) == [
                (len(text[:a].encode()), len(text[:b].encode())) for a, b in wanted["offsets"]], text


def test_the_longest_entry_wins():
    spec = sentencepiece.SentencePieceNormalizer(norm_map=[("a", "1"), ("ab", "2"), ("abcd", "3"), ("é", "")]).serialized_normalizer_spec()
    found = CharacterMap(dict(sentence_pieces._fields(spec))[2])
    assert [found.longest("abcabcde", k) for k in (0, 1, 3)] == [(2, "2"), None, (4, "3")]
    assert found.longest("é", 0) == (1, "") and found.begins("é") and not found.begins("x")


def test_documents_come_back(spark, scratch):
    rows = [(k, t, "en", [7]) for k, t in enumerate(ODD)] + [(None, "no id", "en", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, ids array<int>")
    pieces = sentence_pieces.encoded(docs, model_path())
    found = {r.doc_id: r for r in sentence_pieces.decoded(pieces, model_path()).collect()}
    whole = PieceEncoder.at(model_path()).whole
    assert len(found) == len(rows)
    for k, text, *_ in rows:
        assert found[k].ids == whole.encode(text or "") and found[k].text == whole.decode(found[k].ids)
    assert sentence_pieces.encoded(docs.limit(0), model_path()).count() == 0

    docs.write.parquet(f"{scratch}/documents.parquet")
    for row in sentence_pieces.run_sentence_pieces(spark, scratch).collect():
        ids = found[row.doc_id].ids
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(found[row.doc_id].text.encode()).hexdigest()

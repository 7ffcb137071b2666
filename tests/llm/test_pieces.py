"""Lattice encoding against the sentencepiece library."""

from __future__ import annotations

import itertools
import os
import random

import pyarrow.compute as pc
import pytest

from eventide.llm import pieces as sp


@pytest.fixture(scope="module")
def model():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(f"{folder}/piece_bpe_32k.model", "rb") as file:
        return file.read()


def test_words(spark, model, sf001):
    """Frequent words, and invented ones that merge in unusual ways."""
    rng = random.Random(2)
    known = sp.load_model(model)
    part = lambda: known.id_to_piece(rng.randrange(259, 20_000)).strip(sp.SPACE)
    words = {sp.SPACE + "".join(part() for _ in range(rng.randint(1, 3))) for _ in range(3000)}
    words |= {sp.SPACE + "a" * n for n in range(1, 40)} | {sp.SPACE + rng.choice("abn") * 2 + "".join(rng.choice("abn") for _ in range(9)) for _ in range(300)}
    words |= {r[0] for r in sp.frequent_words(spark.read.parquet(f"{sf001}/documents.parquet"), 3000).collect()}
    words -= {sp.SPACE}
    pieces = sp.piece_table(spark, model)
    got = {r.word: r.ids for r in sp.encode_words(spark.createDataFrame([(w,) for w in words], "word string"), pieces).collect()}
    assert len(got) > 0.9 * len(words)
    assert got == {w: known.encode(w[1:]) for w in got}


def test_documents(spark, model):
    rng = random.Random(4)
    alphabet = ["a", "the", "tion", "Über", "é", "日本", "\n", " ", "  ", ",", "1", "\t", "ẞ", "😀", "<s>"]
    texts = ["".join(rng.choice(alphabet) + rng.choice(["", " "]) for _ in range(rng.randint(0, 30))) for _ in range(300)]
    texts += ["", " ", "   ", None, "x" * 30_000, "word " * 20_000]
    got = {r.doc_id: r for r in sp.encode_documents(spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int"), model).collect()}
    assert {i: r.ids for i, r in got.items()} == {i: sp.load_model(model).encode(t or "") for i, t in enumerate(texts)}
    assert all(r.same_text for r in got.values())
    assert sp.encode_documents(spark.createDataFrame([], "doc_id long, text string"), model).count() == 0


def test_every_word_has_a_lattice(spark, model, monkeypatch):
    """However many distinct words there are, and in whichever share of the documents."""
    syllables = [a + b for a in "bdlmnprst" for b in "aeiou"]
    words = ["".join(w) for w in itertools.islice(itertools.product(syllables, repeat=3), 60_000)]
    docs = spark.createDataFrame([(i, " ".join(words[i::40])) for i in range(40)], "doc_id long, text string")
    asked, encode_words = [], sp.encode_words
    monkeypatch.setattr(sp, "encode_words", lambda words, *rest: asked.append(words) or encode_words(words, *rest))
    monkeypatch.setattr(sp, "SHARE_CHARS", 100_000, raising=False)
    got = {r.doc_id: r.ids for r in sp.encode_documents(docs, model).collect()}
    assert got == {r.doc_id: sp.load_model(model).encode(r.text) for r in docs.collect()}
    assert {sp.SPACE + w for w in words} <= {r.word for r in asked[0].collect()}


def test_packed_rows(spark):
    """Packed rows all come back, and take much less room than their texts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(500)]
    rows = [(i % 3, i, " ".join(rng.choices(words, k=300))) for i in range(600)]
    packs = sp.packed(spark.createDataFrame(rows, "share int, doc_id long, text string").coalesce(2)).toArrow()
    assert sum(len(d) for d in packs["data"].to_pylist()) < 0.4 * sum(len(r[2]) for r in rows)
    got = [(share, *row.values()) for share in range(3)
           for batch in sp.unpacked(packs.filter(pc.equal(packs["share"], share))) for row in batch.to_pylist()]
    assert sorted(got) == sorted(rows)


def test_runs_and_unknown_characters(spark, model):
    """Runs of one character merge from the left; parts without a space before them keep their ids."""
    known = sp.load_model(model)
    runs = [c * n for c in (sp.SPACE, "=", "a", "-", "0") for n in (*range(1, 40), 63, 64)]
    got = {r.word: r.ids for r in sp.encode_words(spark.createDataFrame([(w,) for w in runs], "word string"), sp.piece_table(spark, model)).collect()}
    assert got == {w: known.encode("\n" + w)[2:] for w in runs}
    encode = sp.PieceEncoder(model, {})
    for text in ["😀", "a😀b", "\x00", "(x)\n\n    y = 'z'", "=" * 200, "end.\tNext"]:
        assert encode(text).tolist() == known.encode(text), text


def test_spaces(model):
    """Spaces at either end and the model's own space mark keep their tokens."""
    encode = sp.PieceEncoder(model, {})
    for text in ["a ", " a", " ", "  ", "a  b", "▁", "a▁", "a \n", "\n a", ""]:
        assert encode(text).tolist() == sp.load_model(model).encode(text), text


def test_decoding(spark, model):
    text = "Über  den\nFluss 😀 "
    rows = spark.createDataFrame([(1, sp.load_model(model).encode(text)), (2, []), (None, None)], "doc_id long, ids array<int>")
    assert {tuple(r) for r in sp.decode_documents(rows, model).collect()} == {(1, text), (2, ""), (None, "")}

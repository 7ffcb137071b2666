"""The corpus pipeline on a small invented corpus."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from eventide.llm import pieces

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def rows(texts: list, ids: list | None = None) -> list[tuple]:
    return [(i, t, "en", "web", len(t or "")) for i, t in zip(ids or range(len(texts)), texts)]


def test_near_duplicates_of_odd_rows(spark):
    """Repeated and null ids stay; of equal texts the smallest id does."""
    docs = spark.createDataFrame(rows(["one two three four", "one two three four", "other words are here", "and these too, again", "one two three four"], [5, 3, 7, 7, None]), SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((str(r.doc_id), r.text[:3]) for r in kept.collect()) == [("3", "one"), ("7", "and"), ("7", "oth"), ("None", "one")]
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), "").count() == 0


def test_run(spark, scratch_dir):
    """Invented texts with a copy, a benchmark passage, an e-mail address and a null text."""
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(3)
    words = ["".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    item = text(40)
    texts = [text(60) for _ in range(6)]
    texts += [texts[0], f"{text(20)} {item} {text(20)}", f"{text(30)} write to jane@example.org {text(9)}", None]
    for name, table in (("documents", spark.createDataFrame(rows(texts), SCHEMA)), ("benchmark", spark.createDataFrame([(1, item)], "item_id long, text string")),
                        ("labels", spark.createDataFrame([], "doc_id long, quality int, toxic int"))):
        table.write.parquet(f"{scratch_dir}/{name}.parquet")
    encoded = corpus_pipeline.run(spark, scratch_dir)
    model = corpus_pipeline.tokenizer_file("piece_bpe_32k.model")
    got = {r.doc_id: r.text for r in pieces.decode_documents(encoded, model).collect()}
    assert set(got) == {0, 1, 2, 3, 4, 5, 8, 9}
    assert all(got[i] == texts[i] for i in range(6)) and got[9] == ""
    assert "jane@example.org" not in got[8]

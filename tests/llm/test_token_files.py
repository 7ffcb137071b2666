"""Round trip of token files against the tokenizer itself."""

from __future__ import annotations

import os
import random
import zlib
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventide.llm import token_files as tf


@pytest.fixture(scope="module")
def model():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as file:
        return file.read()


def test_index():
    keys = [f"{i}#0" for i in range(3000)]
    index = tf.Index(tf.build_index(keys, list(range(3000)), [7] * 3000))
    slots = index.find(keys)
    assert sorted(slots) == list(range(3000))
    assert index.slots["start"][slots].tolist() == list(range(3000))
    assert (index.find([f"x{i}" for i in range(1000)]) == -1).all()


def test_round_trip(spark, model):
    rng = random.Random(3)
    alphabet = ["a", "the", "Über", "don't", "'s", ",", ".", "12", "½", "\n", " ", "  ", "\t", "é", "日本", "<|endoftext|>", " ", "__"]
    texts = ["".join(rng.choice(alphabet) + rng.choice(["", " "]) for _ in range(rng.randint(0, 40))) for _ in range(300)]
    texts += [None, "", " ", "x" * 50_000, "word " * 20_000 + "end"]
    rows = [(i * 7 - 500, t, "en") for i, t in enumerate(texts)]
    rng.shuffle(rows)
    got = {r[0]: tuple(r)[1:] for r in tf.tokenize_to_files(spark.createDataFrame(rows, "doc_id long, text string, shard string"), model).collect()}
    tokenizer = Tokenizer.from_str(model)
    rows.sort()
    ids = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for _, t, _ in rows]
    starts = accumulate(map(len, ids), initial=0)
    assert got == {r[0]: (s, len(i), zlib.crc32(np.array(i, "<u4").tobytes())) for r, i, s in zip(rows, ids, starts, strict=False)}


def test_odd_rows(spark, model):
    schema = "doc_id long, text string"
    assert tf.tokenize_to_files(spark.createDataFrame([], schema), model).count() == 0
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b c"), (None, None)], schema)
    assert sorted((str(r.doc_id), r.n_tokens) for r in tf.tokenize_to_files(rows, model).collect()) == [("1", 2), ("1", 2), ("None", 1), ("None", 3)]

"""Repeated passages against a direct search of all windows."""

from __future__ import annotations

import hashlib
import random

import pytest

from eventide.llm import repeated_passages as rp

SCHEMA = "doc_id long, text string, lang string"


def expected(docs):
    """(doc_id, n_bytes, n_removed, n_spans, sha256) from a table of every window seen so far."""
    seen, out = {}, set()
    for doc, text in sorted(docs, key=lambda d: d[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - 99):
            if data[s: s + 100] in seen:
                gone[s: s + 100] = b"\1" * 100
            seen.setdefault(data[s: s + 100], (doc, s))
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        runs = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out.add((doc, len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


def corpus(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(n) for n in (15, 25, 40, 80)]
    docs = [prose(rng.randint(0, 60)) + rng.choice([" ", "\n"]) + " ".join(rng.sample(shared, rng.randint(0, 3)))
            + " " + prose(rng.randint(0, 40)) for _ in range(60)]
    copy = docs[3].replace("a", "b", 1)
    docs += [docs[5], docs[5], copy, copy[7:], "", None, "x", "a" * 99, "a" * 100, "a" * 350, "ab" * 120, "ab" * 200 + "c", "\0" * 130, shared[3] * 3]
    rng.shuffle(docs)
    return list(enumerate(docs))


@pytest.mark.parametrize("seed,windows", [(1, 200_000), (2, 500)])
def test_matches_a_direct_search(spark, monkeypatch, seed, windows):
    docs = corpus(seed)
    monkeypatch.setattr(rp, "BLOCK_WINDOWS", windows)
    got = rp.repeated_passage_report(spark.createDataFrame([(*d, "en") for d in docs], SCHEMA))
    assert {tuple(r) for r in got.collect()} == expected(docs)


def test_blocks_inside_a_long_text():
    """Cutting a text into blocks leaves every window in exactly one run."""
    import pyarrow as pa
    size, rp.BLOCK_BYTES = rp.BLOCK_BYTES, 1000
    try:
        text = " ".join(str(i * i) for i in range(2000))
        rows = pa.RecordBatch.from_pydict({"doc_id": [4], "text": [text]})
        runs = [r for part in rp._text_runs(iter([rows])) for r in zip(part["at"], part["n"], strict=True)]
    finally:
        rp.BLOCK_BYTES = size
    assert sorted(s for at, n in runs for s in range(at, at + n)) == list(range(len(text) - 99))


def test_odd_rows(spark):
    text = "one two three four five " * 10 + "end"
    empty = rp.remove_repeated_passages(spark.createDataFrame([], SCHEMA))
    assert empty.count() == 0
    rows = [(1, text, None), (1, text, None), (None, text, "en")]
    got = rp.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == 3
    once = {r.n_removed for r in got if r.doc_id == 1}
    assert once == {r[2] for r in expected([(1, text)])}
    assert [r.n_removed for r in got if r.doc_id is None] == [0]

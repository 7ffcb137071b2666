"""Alignment of two tokenizers against a direct computation over whole texts."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import pytest
import sentencepiece
from tokenizers import Tokenizer

from eventide.llm import token_alignment as ta
from eventide.llm.words import byte_letters


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


def direct(text: str | None, files) -> tuple[str, int, int, int, list]:
    """Groups as text, numbers of tokens and groups, and links, from the libraries and byte offsets."""
    known, model = Tokenizer.from_str(files[0]), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    known.encode_special_tokens = True
    byte = {c: b for b, c in enumerate(byte_letters())}
    a, b = (known.encode(" " + text, add_special_tokens=False).ids, model.encode(text)) if text else ([], [])
    a_bytes = [bytes(byte[c] for c in known.id_to_token(i)) for i in a]
    b_bytes = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [model.id_to_piece(i)]]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return "", 0, 0, 0, []
    spans = []
    for parts in (a_bytes, b_bytes):
        ends = [sum(map(len, parts[:k + 1])) for k in range(len(parts))]
        spans.append(list(zip([0, *ends], ends)))
    cuts = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]})
    inside = lambda ids, own, s, e: ",".join(str(i) for i, (x, y) in zip(ids, own) if s <= x and y <= e)
    groups = ";".join(f"{inside(a, spans[0], s, e)}|{inside(b, spans[1], s, e)}" for s, e in zip([0, *cuts], cuts))
    links = [(i, j) for i, (s, e) in zip(a, spans[0]) for j, (x, y) in zip(b, spans[1]) if s < y and x < e]
    return groups, len(a), len(b), len(cuts), links


def test_report(spark, files):
    rng = random.Random(8)
    alphabet = ["a", "the", "tion", "Über", "é", "日本", "\n", " ", "  ", ",", "1", "\t", "½", "😀", "<|endoftext|>", "<s>", "'s", "\u0085", "\x1c"]
    texts = ["".join(rng.choice(alphabet) + rng.choice(["", " "]) for _ in range(rng.randint(0, 30))) for _ in range(200)]
    texts += [None, "", " ", "a ", " a", "a▁b", "▁", "x" * 3000, "the same", "the same", "word " * 300]
    rows = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, pairs string")
    got = Counter(tuple(r) for r in ta.alignment_report(rows, *files).collect())
    found = [direct(t, files) for t in texts]
    counts = Counter(link for f in found for link in f[4])
    best = {j: max(n for (_, other), n in counts.items() if other == j) for _, j in counts}
    assert got == Counter((i // 2, a, b, n, len(links), sum(counts[x] == best[x[1]] for x in links), sum(counts[x] for x in links),
                           sha256(groups.encode()).hexdigest() if groups else "") for i, (groups, a, b, n, links) in enumerate(found))


def test_rare_pairs(spark, files, monkeypatch):
    """Pairs that are looked up by a join give the same sums as shared ones."""
    rows = spark.createDataFrame([(i, f"some words and {i} more words") for i in range(30)], "doc_id long, text string")
    whole = sorted(map(tuple, ta.alignment_report(rows, *files).collect()))
    for common in (1, 20):
        monkeypatch.setattr(ta, "COMMON", common)
        assert sorted(map(tuple, ta.alignment_report(rows, *files).collect())) == whole


def test_empty_table(spark, files):
    assert ta.alignment_report(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0

"""The conversation trie against a direct computation over all prefixes."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from eventide.llm import prefix_trie as pt

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, path string"


def direct(conversations: list[tuple]) -> list[tuple]:
    members = defaultdict(list)
    for conv, turns, *_ in conversations:
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append((conv, len(turns) == d))
    below = lambda p: [q for q in members if q[:len(p)] == p]
    childless = lambda p: not any(len(q) == len(p) + 1 and q[:-1] == p for q in members)
    return sorted((min(own)[0], len(p), min(members[p[:-1]])[0] if p else None, len(own), sum(len(q) == len(p) + 1 for q in below(p)), sum(map(childless, below(p))),
                   sum((len(members[q]) - 1) * len(q[-1][1]) for q in below(p) if q), sha256(",".join(str(c) for c, ends in sorted(own) if ends).encode()).hexdigest())
                  for p, own in members.items())


@pytest.mark.parametrize("ranges", [1, 8, 40])
def test_trie(spark, ranges):
    """Invented turns; many conversations start alike, and copies of one fill several ranges."""
    rng = random.Random(ranges)
    turns = [("user", "hi"), ("user", "Grüße 😀"), ("assistant", ""), ("", "hi"), ("u", "serhi")]
    rows = [(c, [rng.choice(turns) for _ in range(rng.randint(0, 6))], "x") for c in range(150)]
    rows += [(c, [turns[0]] * 3, "x") for c in range(1000, 1100)] + [(5000, [turns[1]] * 300, "x")]
    rng.shuffle(rows)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(ranges))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = pt.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    key = lambda r: (r[1], r[0], r[3:], r[2] or -1)
    assert sorted(map(tuple, got), key=key) == sorted(direct(rows), key=key)


def test_ordered_turns(spark):
    rows = [(1, 2, "user", "c"), (1, None, "x", "a"), (1, 1, None, None), (1, 2, "user", "b"), (None, 1, "user", "lost")]
    got = pt.ordered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [(r.conv_id, [tuple(t) for t in r.turns]) for r in got] == [(1, [("x", "a"), ("", ""), ("user", "b"), ("user", "c")])]


def test_empty_table(spark):
    assert pt.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0

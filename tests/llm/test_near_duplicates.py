"""Fingerprints and their groups against direct computations."""

from __future__ import annotations

import random

import xxhash
from pyspark.sql import functions as F

from eventide.llm import near_duplicates as nd
from eventide.llm.components import connected_components


def plain_simhash(text, n=3):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i: i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, linked):
    """Smallest member reachable from each node."""
    out = {}
    for n in sorted(nodes):
        if n not in out:
            todo = [n]
            while todo:
                x = todo.pop()
                if x not in out:
                    out[x] = n
                    todo += [y for y in nodes if linked(x, y)]
    return out


def test_simhash():
    texts = ["", " \n", "One", "one TWO", "Ärger ist Éa b\x0bc\x1cd  e", "a b c d e f g " * 40, "x " * 70_000]
    assert [nd.simhash(t) for t in texts] == [plain_simhash(t) for t in texts]


def test_shingle_hash_is_the_sql_function(spark):
    value = spark.range(1).select(F.xxhash64(F.lit("one two ärger"))).first()[0]
    assert value % 2**64 == xxhash.xxh64_intdigest("one two ärger", 42)


def test_groups_of_close_fingerprints(spark):
    rng = random.Random(5)
    signed = lambda x: x - 2**64 if x >> 63 else x
    prints = {0, 1, 3, 2**64 - 1}
    for _ in range(12):
        p = rng.getrandbits(64)
        for _ in range(25):
            prints.add(p)
            for _ in range(rng.randint(1, 4)):
                p ^= 1 << rng.randrange(64)
    base = rng.getrandbits(64)  # one crowded index entry
    prints |= {base ^ x for x in rng.sample(range(2048), 400)}
    ids = dict(enumerate(rng.sample(sorted(prints), len(prints))))
    expected = groups(ids, lambda a, b: (ids[a] ^ ids[b]).bit_count() <= 2)
    table = spark.createDataFrame([(i, signed(p)) for i, p in ids.items()], "id long, print long")
    got = {r.node: r.component for r in connected_components(nd.fingerprint_links(table)).collect()}
    assert {i: got.get(i, i) for i in ids} == expected


def test_long_chain(spark):
    order = random.Random(1).sample(range(500), 500)
    links = [(a, b) for a, b in zip(order, order[1:], strict=False)] + [(1000, 1001), (7, 7), (None, 3)]
    got = {tuple(r) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {(n, 0) for n in range(500)} | {(1000, 1000), (1001, 1000)}


def test_documents(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(5, text), (3, text), (3, text), (9, "other words here"), (None, text), (2, None), (8, " "), (7, "a b")]
    got = nd.link_near_duplicates(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, print string"))
    assert sorted(((r.doc_id, r.component_id) for r in got.collect()), key=str) == sorted(
        [(5, 3), (3, 3), (3, 3), (9, 9), (None, 3), (2, 2), (8, 2), (7, 7)], key=str)
    assert {r.fingerprint for r in got.where("doc_id = 5").collect()} == {f"{plain_simhash(text):016x}"}
    assert nd.link_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0

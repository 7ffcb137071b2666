"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are linked through an inverted index on byte positions. Two
64-bit fingerprints that differ in at most `distance` bits agree in at least
8 - distance of their eight bytes, so a pair is only worth verifying once it
has that many shared (position, byte) entries. The index is therefore keyed by
whole sets of 8 - distance positions: an entry holds exactly the fingerprints
that reach the required count on those positions. Members of an entry differ
only in the `distance` free bytes, so for two free bytes no entry can exceed
65,536 distinct fingerprints, whatever the corpus. Inside an entry a member is
compared with the fingerprints one or two flipped bits away, never with all
others, and only links that join separate groups are kept.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import map_batches, stored, texts
from eventide.llm.components import connected_components

#: Shingles whose bits are counted together.
_CHUNK = 65_536


def simhash(text: str, words: int = 3) -> int:
    """Unsigned 64-bit fingerprint of the text's word shingles.

    Words are runs of anything but ASCII white space, A-Z in lower case. A text
    of fewer words is one shingle; one without words has fingerprint 0.
    """
    parts = text.encode().lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts])
    starts = (ends - [len(p) + 1 for p in parts]).tolist()
    stops = (ends - 1).tolist()[words - 1:] or [len(joined)]
    hashes = [xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, stops)]
    bits = np.zeros(64, np.int64)
    for k in range(0, len(hashes), _CHUNK):
        part = np.array(hashes[k: k + _CHUNK], "<u8").view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """doc_id and its fingerprint as a (signed) long."""
    def run(part: pa.RecordBatch) -> dict:
        prints = np.array([simhash(t, words) for t in part["text"].to_pylist()], np.uint64)
        return {"doc_id": part["doc_id"], "print": prints.view(np.int64)}

    return map_batches(texts(docs), run, "doc_id long, print long")


def _entry_links(members: list[tuple[int, int]], flips: list[int]) -> list[tuple[int, int]]:
    """Ids to link in one index entry of (fingerprint, id): a spanning forest."""
    root = {p: p for p, _ in members}
    ids = dict(members)

    def top(p: int) -> int:
        while root[p] != p:
            root[p] = root[root[p]]
            p = root[p]
        return p

    links = []
    for p in ids:
        if len(ids) <= len(flips):
            near = [q for q in ids if q > p and ((p ^ q) & (1 << 64) - 1).bit_count() <= flips[0]]
        else:
            near = [p ^ f for f in flips[1:] if p ^ f in ids]
        for q in near:
            a, b = top(p), top(q)
            if a != b:
                root[b] = a
                links.append((ids[p], ids[q]))
    return links


def fingerprint_links(prints: DataFrame, distance: int = 2) -> DataFrame:
    """Links (a, b) that join all fingerprints within `distance` bits (1 to 3) into groups.

    `prints` has distinct `print` values, each with an `id`.
    """
    masks = [(k, sum(255 << 8 * x for x in free)) for k, free in enumerate(combinations(range(8), distance))]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    keys = F.array(*[F.struct(F.lit(k).alias("positions"), F.col("print").bitwiseAND(F.lit(signed(~m & (1 << 64) - 1))).alias("bytes")) for k, m in masks])
    entries = (prints.select("id", "print", F.explode(keys).alias("entry")).groupBy("entry")
               .agg(F.collect_list(F.struct("print", "id")).alias("members")).where(F.size("members") > 1))

    def run(part: pa.RecordBatch) -> dict:
        links = []
        for entry, members in zip(part["positions"].to_pylist(), part["members"].to_pylist(), strict=True):
            free = [b for b in range(64) if masks[entry][1] >> b & 1]
            flips = [distance] + [signed(sum(1 << b for b in some)) for n in range(1, distance + 1) for some in combinations(free, n)]
            links += _entry_links([(m["print"], m["id"]) for m in members], flips)
        return {"a": [a for a, _ in links], "b": [b for _, b in links]}

    return map_batches(entries.select("entry.positions", "members"), run, "a long, b long")


def link_near_duplicates(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every row.

    component_id is the smallest doc_id reachable over links of at most
    `distance` differing bits. Rows without a doc_id keep a fingerprint and
    join a group, but never name one.
    """
    prints = stored(fingerprints(docs, words), "fingerprints")
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("id")), "distinct")
    groups = connected_components(fingerprint_links(distinct.where("id is not null"), distance))
    named = stored(distinct.join(groups, distinct.id == groups.node, "left")
                   .select("print", F.coalesce("component", "id").alias("component_id")), "groups")
    return (prints.join(named, "print")
            .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"))

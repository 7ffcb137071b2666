"""Benchmark items that leaked into documents.

A document is read through windows as long as the items. A window's SimHash
over its word shingles is looked up in a multi-index of the items'
fingerprints: a fingerprint is cut into eight blocks, and any two within
`RADIUS` bits differ by at most two bits in one of them, so looking up each
block finds every item within the radius. Candidates are verified by the exact
weighted similarity of their shingles (shared occurrences over all
occurrences). Only windows that hold some shingle of an item are formed: the
similarity of all others is zero.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import BATCH_ROWS, map_batches, texts

SHINGLE_WORDS, MIN_SIMILARITY = 5, 0.8
#: Largest distance of fingerprints that are compared: two bits in each block, and up to seven more.
RADIUS = 23
#: Items looked for in one pass over the documents.
ITEMS_PER_PASS = 2000
_WORD = re.compile(r"\w+")
_FLIPS = [sum(1 << b for b in some) for n in range(3) for some in combinations(range(8), n)]


def _simhashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Fingerprints of every run of n shingle hashes."""
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    total = np.vstack([np.zeros((1, 64), np.int64), np.cumsum(bits, axis=0, dtype=np.int64)])
    return np.packbits(2 * (total[n:] - total[:-n]) > n, axis=1, bitorder="little").view(np.uint64).ravel()


def _hashes(shingles: list[str]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(s) for s in shingles], np.uint64)


class ItemIndex:
    """Items whose shingles have the same number of words (fewer than SHINGLE_WORDS for shorter items)."""

    def __init__(self, items: list[tuple[int, list[str]]], n: int):
        self.n, self.vocabulary = n, {w: 1 for _, words in items for w in words}
        self.items, self.of_shingle, self.blocks = {}, defaultdict(set), defaultdict(list)
        for key, words in items:
            shingles = self.shingles(words)
            self.items[key] = len(words), Counter(shingles)
            for s in shingles:
                self.of_shingle[s].add(len(words))
            own = int(_simhashes(_hashes(shingles), len(shingles))[0])
            for block in range(8):
                for flip in _FLIPS:
                    self.blocks[len(words), block, own >> 8 * block & 255 ^ flip].append((key, own))

    def shingles(self, words: list[str]) -> list[str]:
        return [" ".join(words[i: i + self.n]) for i in range(len(words) - self.n + 1)]

    def find(self, words: list[str]) -> dict[int, tuple[float, int, int]]:
        """Best (similarity, first word, words) of each item found in the text."""
        known = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words))
        total = np.concatenate([[0], np.cumsum(known)])
        starts: dict[int, set[int]] = defaultdict(set)
        for i in np.flatnonzero(total[self.n:] - total[:-self.n] == self.n).tolist() if len(words) >= self.n else []:
            for size in self.of_shingle.get(" ".join(words[i: i + self.n]), ()):
                last = max(0, len(words) - size)
                starts[size].update(range(max(0, i + self.n - size), min(i, last) + 1))
        best: dict[int, tuple[float, int, int]] = {}
        for size, at in starts.items():
            order = np.array(sorted(at))
            for run in np.split(order, np.flatnonzero(np.diff(order) > 1) + 1):
                lo, hi = int(run[0]), min(len(words), int(run[-1]) + size)
                shingles = self.shingles(words[lo:hi])
                width = min(size, hi - lo) - self.n + 1
                for k, own in enumerate(_simhashes(_hashes(shingles), width).tolist()):
                    near = {c for b in range(8) for c in self.blocks.get((size, b, own >> 8 * b & 255), ())}
                    for key, other in near:
                        if (own ^ other).bit_count() <= RADIUS:
                            count, window = self.items[key][1], Counter(shingles[k: k + width])
                            similarity = (count & window).total() / (count | window).total()
                            if similarity >= MIN_SIMILARITY and similarity > best.get(key, (0,))[0]:
                                best[key] = similarity, lo + k, width + self.n - 1
        return best


def split_words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def _passes(benchmark: DataFrame) -> Iterator[list[ItemIndex]]:
    """Indexes of the items, in blocks of bounded size; there is one block at least."""
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id is not null and text is not null")
    passes = -(-items.count() // ITEMS_PER_PASS) or 1
    for k in range(passes):
        by_size = defaultdict(list)
        for key, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).collect():
            words = split_words(text)
            if words:
                by_size[min(SHINGLE_WORDS, len(words))].append((key, words))
        yield [ItemIndex(some, n) for n, some in sorted(by_size.items())]


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item found in it.

    Returns doc_id, item_id, similarity, first_word and n_words of the best
    window. `benchmark` has item_id (long) and text; items without words are
    never found. It is passed over the documents in blocks of bounded size.
    """
    names = ("item_id", "similarity", "first_word", "n_words")
    schema = "doc_id long, item_id long, similarity double, first_word int, n_words int"
    found = None
    for indexes in _passes(benchmark):
        def run(part: pa.RecordBatch, indexes=indexes) -> dict:
            out: dict = {n: [] for n in ("doc_id", *names)}
            for doc, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist(), strict=True):
                words = split_words(text)
                for index in indexes:
                    for key, hit in sorted(index.find(words).items()):
                        for name, value in zip(out, (doc, key, *hit), strict=True):
                            out[name].append(value)
            return out

        hits = map_batches(texts(docs), run, schema)
        found = hits if found is None else found.unionByName(hits)
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The same table without the documents that hold a benchmark item.

    Each row is judged by its own text, so ids may be null or repeat.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    for indexes in _passes(benchmark):
        def clean(text: str, indexes=indexes) -> bool:
            words = split_words(text)
            return not any(index.find(words) for index in indexes)

        docs = docs.where(F.pandas_udf(lambda s, clean=clean: s.map(clean).astype(bool), "boolean")(F.coalesce("text", F.lit(""))))
    return docs

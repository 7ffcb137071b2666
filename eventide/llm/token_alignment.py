"""Alignment of two tokenizers' ids for the same texts.

Each text is encoded by a byte-level BPE tokenizer (A) and by a SentencePiece
model (B), both with a space before the text. Byte offsets where tokens of both
end cut the text into groups, the smallest stretches that both write with whole
tokens. Within a group, every A and B token whose bytes overlap are linked. How
often two ids are linked in the whole corpus tells which ones stand for each
other.

A text has no tokens if it is null or empty, or if either tokenizer doesn't
give its bytes back (SentencePiece writes the character U+2581 as a space).
Repeated and null doc_ids are kept, a row for each row.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from itertools import accumulate, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import map_batches, stored, texts
from eventide.llm.pieces import PieceDecoder, load_model
from eventide.llm.words import ByteLevelCoder, Remembered, byte_letters, load_tokenizer, split_words

#: Words whose alignment a worker remembers.
WORDS_KEPT = 1_000_000
#: An id pair with over one in so many of all links is shared with every task; so many pairs at most.
COMMON = 1_000_000
#: Links are kept as A id times this plus B id.
BASE = 1 << 32


def align(a: list[int], b: list[int]) -> list[tuple[int, int, int, int]]:
    """Groups of two token sequences over the same bytes, given the tokens' byte lengths.

    A group is (first A token, A end, first B token, B end), ends exclusive.
    """
    a_at = dict(zip(accumulate(a, initial=0), count()))
    b_at = dict(zip(accumulate(b, initial=0), count()))
    common = sorted(a_at.keys() & b_at.keys())
    return [(a_at[s], a_at[e], b_at[s], b_at[e]) for s, e in pairwise(common)]


def overlaps(a: list[int], b: list[int]) -> Iterator[tuple[int, int]]:
    """Positions of the overlapping tokens of one group, given the tokens' byte lengths."""
    i = j = 0
    a_end, b_end = a[0], b[0]
    yield i, j
    while a_end != b_end:  # only the last tokens of a group end together
        if a_end < b_end:
            i += 1
            a_end += a[i]
        else:
            j += 1
            b_end += b[j]
        yield i, j


class Aligner:
    """Groups and links of whole texts, each distinct word aligned once."""

    def __init__(self, tokenizer: str, model: bytes):
        known = load_tokenizer(tokenizer, plain=True)
        byte = {c: b for b, c in enumerate(byte_letters())}
        self.a_bytes = {i: bytes(map(byte.__getitem__, t)) for t, i in known.get_vocab(with_added_tokens=False).items()}
        self.b_bytes = PieceDecoder(model).bytes
        self.a, self.b = ByteLevelCoder(known), load_model(model)
        self.names = list(map(str, range(max(*self.a_bytes, len(self.b_bytes)) + 1)))
        self.words = Remembered(self._word, WORDS_KEPT)

    def _word(self, word: str) -> tuple | None:
        """Groups as text, packed links, and the numbers of A tokens, B tokens and groups."""
        spaced = " " + word
        a, b = self.a(spaced), self.b.encode(word)
        a_bytes, b_bytes = list(map(self.a_bytes.__getitem__, a)), list(map(self.b_bytes.__getitem__, b))
        if not b"".join(a_bytes) == b"".join(b_bytes) == spaced.encode():
            return None
        name = self.names.__getitem__
        a_sizes, b_sizes = list(map(len, a_bytes)), list(map(len, b_bytes))
        groups, links = [], []
        for a0, a1, b0, b1 in align(a_sizes, b_sizes):
            own_a, own_b = a[a0:a1], b[b0:b1]
            groups.append(f"{','.join(map(name, own_a))}|{','.join(map(name, own_b))}")
            if len(own_a) == 1 or len(own_b) == 1:  # a token that fills its group overlaps all others
                links += [i * BASE + j for i in own_a for j in own_b]
            else:
                links += [own_a[i] * BASE + own_b[j] for i, j in overlaps(a_sizes[a0:a1], b_sizes[b0:b1])]
        return ";".join(groups), array("q", links).tobytes(), len(a), len(b), len(groups)

    def __call__(self, text: str) -> tuple[str, np.ndarray, int, int, int]:
        # SentencePiece encodes an empty word to nothing, though it puts a space before others.
        found = list(map(self.words.__getitem__, split_words(text))) if text else []
        if not found or None in found:
            return "", np.zeros(0, np.int64), 0, 0, 0
        groups, links, a, b, n = zip(*found)
        return ";".join(groups), np.frombuffer(b"".join(links), np.int64), sum(a), sum(b), sum(n)


def align_documents(docs: DataFrame, tokenizer: str, model: bytes) -> DataFrame:
    """doc_id, n_a, n_b, n_groups, n_links, groups, and the text's id pairs with how many links hold each.

    `groups` is text: ids within a group are joined by commas, those of A and B
    by a bar, groups by semicolons.
    """
    coder: list[Aligner] = []

    def run(part: pa.RecordBatch) -> dict:
        if not coder:
            coder.append(Aligner(tokenizer, model))
        groups, links, a, b, n = zip(*map(coder[0], part["text"].to_pylist())) if len(part) else [()] * 5
        pairs, times = zip(*[np.unique(own, return_counts=True) for own in links]) if links else ((), ())
        ends = np.cumsum([0, *map(len, pairs)], dtype=np.int32)
        lists = lambda parts, kind: pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, kind), *parts]).astype(kind))
        return {"doc_id": part["doc_id"], "n_a": a, "n_b": b, "n_groups": n, "n_links": list(map(len, links)), "groups": groups,
                "pairs": lists(pairs, np.int64), "times": lists(times, np.int32)}

    return map_batches(texts(docs), run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>")


def link_counts(aligned: DataFrame) -> DataFrame:
    """pair, a, b, how many links of the corpus hold the pair, and whether that is the highest count of its B id."""
    pair = F.explode(F.arrays_zip("pairs", "times")).alias("p")
    counts = aligned.select(pair).groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.times").alias("links"))
    counts = stored(counts.withColumn("a", F.floor(F.col("pair") / BASE)).withColumn("b", F.col("pair") % BASE), "pairs")
    best = counts.groupBy("b").agg(F.max("links").alias("most"))
    return counts.join(best, "b").select("pair", "a", "b", "links", (F.col("links") == F.col("most")).alias("best"))


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """row, n_best and count_sum: links whose count is their B id's highest, and the sum of the links' counts.

    `aligned` has a `row` number besides the columns of align_documents. The
    pairs that hold a millionth of all links or more go to every task; the
    others are joined, and none of them is frequent enough to fill a task.
    """
    total = counts.agg(F.sum("links")).first()[0] or 0
    common = counts.where(F.col("links") * COMMON >= total).select("pair", "links", "best").toPandas().sort_values("pair")
    shared = aligned.sparkSession.sparkContext.broadcast([common[c].to_numpy() for c in common])

    def look_up(part: pa.RecordBatch) -> dict:
        pairs, links, best = shared.value
        own, times = part["pairs"].flatten().to_numpy(), part["times"].flatten().to_numpy()
        row = np.repeat(np.arange(len(part)), part["pairs"].value_lengths().to_numpy())
        at = np.minimum(np.searchsorted(pairs, own), max(len(pairs) - 1, 0))
        known = pairs[at] == own if len(pairs) else np.zeros(len(own), bool)
        at, rest = at[known], ~known
        total_of = lambda values: np.bincount(row[known], values * times[known], len(part)).astype(np.int64)
        ends = np.cumsum([0, *np.bincount(row[rest], minlength=len(part))], dtype=np.int32)
        return {"row": part["row"], "n_best": total_of(best[at]), "count_sum": total_of(links[at]),
                "pairs": pa.ListArray.from_arrays(ends, own[rest]), "times": pa.ListArray.from_arrays(ends, times[rest])}

    looked = stored(map_batches(aligned.select("row", "pairs", "times"), look_up, "row long, n_best long, count_sum long, pairs array<long>, times array<int>"), "links")
    rest = looked.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("p")).select("row", F.col("p.pairs").alias("pair"), F.col("p.times").alias("times"))
    rare = (rest.join(counts.where(F.col("links") * COMMON < total), "pair")
            .select("row", (F.col("best").cast("long") * F.col("times")).alias("n_best"), (F.col("links") * F.col("times")).alias("count_sum")))
    return (looked.select("row", "n_best", "count_sum").unionByName(rare)
            .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))


def alignment_report(docs: DataFrame, tokenizer: str, model: bytes) -> DataFrame:
    """Numbers of tokens, groups and links of each document, how common its links are, and the SHA-256 of its groups."""
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    aligned = align_documents(docs, tokenizer, model).select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "pairs", "times")
    aligned = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    scores = score_links(aligned, link_counts(aligned))
    return aligned.join(scores, "row").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")

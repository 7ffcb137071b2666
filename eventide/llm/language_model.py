"""Scoring texts with a hidden Markov language model.

Each token is drawn by one of a few latent states, and states follow each
other by fixed probabilities. Baum-Welch training repeats two steps: every
partition of the corpus computes expected counts under the current model, Spark
adds them up, and the sums make the next model. A text's score is its exact
likelihood by the scaled forward recursion over the whole text.

Tokens are words with A-Z in lower case, and an end after each text. Words are
counted over the whole corpus. Frequent ones have probabilities of their own in
each state; the others share those of their kind (a hash of their last letters)
and are weighted within it by their counts, so each state's probabilities add
up to one over all known words and one unknown word per kind.

Null texts are empty: a single end. Repeated and null doc_ids are kept, a row
for each row, and a null one is trained on.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import map_batches, map_stream, stored, texts

STATES, ROUNDS = 8, 6
#: Words with over one in so many of all tokens go to every task; so many at most.
COMMON = 500_000
#: Fewer training tokens than this give no word probabilities of its own.
LEAST = 5
KINDS = 1024
#: Distinct words that a task counts before it passes them on.
COUNTED = 300_000
#: Tokens of a text that training takes as one sequence; scoring never cuts.
STRETCH = 64
#: Stretches that training works on side by side.
AT_ONCE = 2000
#: Tokens scored at a time, besides those of a last batch.
SCORED = 1_000_000
#: Added to each expected count.
SMOOTHING = 0.01


def tokens(text: str) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case, then the end, which is empty."""
    return [*text.encode().lower().split(), b""]


def kind_of(word: bytes) -> int:
    return zlib.crc32(word[-3:]) % KINDS


def count_words(docs: DataFrame) -> DataFrame:
    """word, kind, n tokens and how many of them are in training texts; `docs` has text and held_out."""
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        counts = Counter(), Counter()
        def flush():
            for held_out, own in enumerate(counts):
                yield {"word": list(own), "kind": list(map(kind_of, own)), "n": list(own.values()), "trained": [0] * len(own) if held_out else list(own.values())}
                own.clear()
        for part in parts:
            for text, held_out in zip(part["text"].to_pylist(), part["held_out"].to_pylist(), strict=True):
                counts[held_out].update(tokens(text))
            if len(counts[0]) + len(counts[1]) > COUNTED:
                yield from flush()
        yield from flush()

    parts = map_stream(docs.select("text", "held_out"), run, "word binary, kind int, n long, trained long")
    return parts.groupBy("word", "kind").agg(F.sum("n").alias("n"), F.sum("trained").alias("trained"))


class Model:
    """Start, transition and emission probabilities; emissions have a row per token number."""

    def __init__(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray, kind: type = np.float64):
        parts = start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0)
        self.start, self.move, self.emit = (p.astype(kind) for p in parts)

    @classmethod
    def first(cls, counts: np.ndarray) -> Model:
        """Token shares, moved a little at random so that states can part."""
        noise = np.random.default_rng(5).uniform(0.5, 1.5, (len(counts), STATES))
        return cls(np.ones(STATES), np.ones((STATES, STATES)) + 4 * np.eye(STATES), (counts[:, None] + SMOOTHING) * noise)

    def score(self, ids: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """log10 likelihood of each sequence; sequences lie in a row in `ids` and end at `ends`, exclusive.

        The longest come first, so those still running are always the first rows.
        """
        sizes = np.diff(ends, prepend=0)
        order = np.argsort(-sizes, kind="stable")
        at, sizes = (ends - sizes)[order], sizes[order]
        scores, state = np.zeros(len(ends)), np.tile(self.start, (len(ends), 1))
        running = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), side="left")
        for t, n in enumerate(running.tolist()):
            state = (state[:n] @ self.move if t else state[:n]) * self.emit[ids[at[:n] + t]]
            scale = state.sum(axis=1, keepdims=True)
            state /= scale
            scores[:n] += np.log10(scale[:, 0])
        out = np.empty(len(ends))
        out[order] = scores
        return out

    def expect(self, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected start, transition and emission counts, by forward and backward recursion over short stretches."""
        begins = np.concatenate([[0], ends[:-1]])
        pieces = -(-(ends - begins) // STRETCH)
        turn = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        at, until = np.repeat(begins, pieces) + turn * STRETCH, np.repeat(ends, pieces)
        start, moves, emits = np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros_like(self.emit)
        short = Model(self.start, self.move, self.emit, np.float32)  # counts need no more digits
        for a in range(0, len(at), AT_ONCE):
            short._expect(ids, at[a: a + AT_ONCE], until[a: a + AT_ONCE], turn[a: a + AT_ONCE] == 0, start, moves, emits)
        return start, moves * self.move, emits

    def _expect(self, ids, at, until, is_first, start, moves, emits) -> None:
        """Add the counts of the stretches that begin at `at` in texts that end at `until`."""
        where = at + np.arange(STRETCH)[:, None]
        real = (where < until)[:, :, None]
        token = ids[np.minimum(where, len(ids) - 1)]
        emit = np.where(real, self.emit[token], self.emit.dtype.type(1))  # past a text's end, 1 changes nothing
        fore, scale = np.empty_like(emit), np.empty((*real.shape[:2], 1), emit.dtype)
        for t in range(STRETCH):
            now = (fore[t - 1] @ self.move if t else np.where(is_first[:, None], self.start, 1 / STATES)) * emit[t]
            scale[t] = now.sum(axis=1, keepdims=True)
            fore[t] = now / scale[t]
        back, seen = np.ones_like(fore[0]), np.empty_like(fore)
        for t in range(STRETCH - 1, -1, -1):
            seen[t] = fore[t] * back * real[t]
            if t:
                later = emit[t] * back / scale[t]
                moves += fore[t - 1].T @ (later * real[t])
                back = later @ self.move.T
        start += seen[0][is_first].sum(axis=0)
        for k in range(STATES):
            emits[:, k] += np.bincount(token.ravel(), seen[:, :, k].ravel(), len(emits))


def train(encoded: DataFrame, first_counts: np.ndarray) -> Model:
    """Baum-Welch over all rows of `encoded` (ids: array of token numbers)."""
    spark, size = encoded.sparkSession, len(first_counts)
    model = Model.first(first_counts)
    sums = [F.sum(f"s{k}").alias(f"s{k}") for k in range(STATES)]
    # A task adds up its own counts, so fewer and longer tasks pass on fewer rows.
    encoded = encoded.coalesce(max(2, spark.sparkContext.defaultParallelism))
    for _ in range(ROUNDS):
        shared = spark.sparkContext.broadcast(model)

        def run(parts: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            own = np.zeros((size + STATES + 1, STATES))
            for part in parts:
                if len(part):
                    ids, ends = part["ids"].flatten().to_numpy(), np.cumsum(part["ids"].value_lengths().to_numpy())
                    start, moves, emits = shared.value.expect(ids, ends)
                    own += np.concatenate([emits, moves, start[None]])
            used = np.flatnonzero(own.any(axis=1))
            yield {"id": used} | {f"s{k}": own[used, k].astype(np.float32) for k in range(STATES)}

        rows = map_stream(encoded, run, "id int, " + ", ".join(f"s{k} float" for k in range(STATES))).groupBy("id").agg(*sums).toPandas()
        counts = np.full((size + STATES + 1, STATES), SMOOTHING)
        counts[rows["id"]] += rows.drop(columns="id").to_numpy()
        model = Model(counts[-1], counts[size:-1], counts[:size])
        shared.unpersist()
    return model


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score of every text.

    The model learns from the texts for which `held_out` (a condition on doc_id)
    isn't true. n_known counts tokens found in them and train_tokens all their
    tokens. Scores are log10 probabilities: `score` of the hidden Markov model,
    `base_score` of single words by their counts plus one.
    """
    docs = texts(docs).withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    counts = stored(count_words(docs), "words")
    total, trained, known = (x or 0 for x in counts.agg(F.sum("n"), F.sum("trained"), F.sum((F.col("trained") > 0).cast("long"))).first())
    common = F.col("n") * COMMON >= total
    hot = [(bytes(r["word"]), r["trained"]) for r in counts.where(common).select("word", "trained").orderBy("word").collect()]  # COMMON at most
    hot.sort(key=lambda h: h[1] < LEAST)  # words with probabilities of their own come first
    n_own = sum(c >= LEAST for _, c in hot)
    kinds = np.zeros((2, KINDS), np.int64)
    for r in (counts.where(~(common & (F.col("trained") >= LEAST))).groupBy("kind")
              .agg(F.sum("trained").alias("n"), F.sum((F.col("trained") > 0).cast("long")).alias("words")).collect()):
        kinds[:, r["kind"]] = r["n"], r["words"]
    kind_log = np.log10(kinds.sum(axis=0) + 1)
    trained_of = np.array([c for _, c in hot], np.int64)
    shared = docs.sparkSession.sparkContext.broadcast(({w: k for k, (w, _) in enumerate(hot)}, trained_of > 0, np.log10(trained_of + 1)))

    def encode(part: pa.RecordBatch) -> dict:
        """Token numbers; log10 of count plus one, summed over frequent tokens and over those without a number; rarer words."""
        number, known, count_log = shared.value
        out: dict = {c: [] for c in ("ids", "n_known", "hot_log", "kind_log", "rare")}
        for text in part["text"].to_pylist():
            words = tokens(text)
            found = list(map(number.get, words, repeat(-1)))
            ids = np.array(found, np.int32)
            is_hot = ids[ids >= 0]
            shares = (ids < 0) | (ids >= n_own)
            kind = np.array([kind_of(w) for w, k in zip(words, found) if k < 0 or k >= n_own], np.int32)
            ids[shares] = n_own + kind
            out["ids"].append(ids)
            out["n_known"].append(int(known[is_hot].sum()))
            out["hot_log"].append(float(count_log[is_hot].sum()))
            out["kind_log"].append(float(count_log[is_hot[is_hot >= n_own]].sum() - kind_log[kind].sum()))
            out["rare"].append([w for w, k in zip(words, found) if k < 0])
        return {"doc_id": part["doc_id"], "held_out": part["held_out"]} | out

    encoded = map_batches(docs, encode, "doc_id long, held_out boolean, ids array<int>, n_known long, hot_log double, kind_log double, rare array<binary>")
    encoded = stored(encoded.withColumn("row", F.monotonically_increasing_id()), "encoded")

    first = np.concatenate([trained_of[:n_own], kinds[0]]).astype(float)
    model = docs.sparkSession.sparkContext.broadcast(train(encoded.where("not held_out").select("ids"), first))

    def score(parts: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        """Texts run side by side, so many at a time take fewer steps."""
        held: list[pa.RecordBatch] = []
        for part in chain(parts, [None]):
            if part is not None:
                held.append(part)
            if held and (part is None or sum(len(p["ids"].flatten()) for p in held) > SCORED):
                table = pa.Table.from_batches(held).combine_chunks()
                sizes = pc.list_value_length(table["ids"]).to_numpy()
                yield ({c: table[c].to_pylist() for c in ("row", "doc_id", "held_out", "n_known", "hot_log", "kind_log")}
                       | {"n_tokens": sizes, "score": model.value.score(pc.list_flatten(table["ids"]).to_numpy(), np.cumsum(sizes))})
                held = []

    scored = map_stream(encoded.drop("rare"), score, "row long, doc_id long, held_out boolean, n_known long, hot_log double, kind_log double, n_tokens long, score double")
    rare = (encoded.select("row", F.explode("rare").alias("word")).join(counts.where(~common).where("trained > 0").select("word", "trained"), "word")
            .groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("trained") + 1)).alias("rare_log")))
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"), F.lit(trained).cast("long").alias("train_tokens"),
        (F.col("hot_log") + rare_log - F.col("n_tokens") * math.log10(trained + known + 1)).alias("base_score"),
        (F.col("score") + F.col("kind_log") + rare_log).alias("score"))

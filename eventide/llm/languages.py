"""Language identification with string kernels.

A text is the set of its byte strings of one to three bytes, in lower case (a
blended spectrum, presence only). The kernel of two texts is the share of
strings they have in common. A few labelled texts serve as Nyström landmarks:
kernels against them, whitened by the landmarks' own kernel matrix, are the
features of one kernel ridge regression per language. All steps after counting
strings are matrix products over a batch of texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.common import map_batches, texts

#: Buckets that strings are hashed to, and the longest string.
BUCKETS, LONGEST = 16_384, 3
#: Labelled texts learned from, and landmarks, per language.
TEXTS_PER_LANGUAGE, LANDMARKS_PER_LANGUAGE = 300, 24
RIDGE = 1e-2
UNKNOWN = "und"


def presence(texts_: list[str]) -> np.ndarray:
    """A row per text with 1 for each bucket that one of its strings falls into."""
    out = np.zeros((len(texts_), BUCKETS), np.float32)
    for row, text in zip(out, texts_, strict=True):
        data = np.frombuffer(text.lower().encode() + bytes(LONGEST - 1), np.uint8).astype(np.uint32)
        code = data.copy()
        for n in range(1, LONGEST + 1):
            row[(code * np.uint32(2654435761 + 2 * n)) >> np.uint32(18)] = 1
            if n < LONGEST:
                code = code[:-1] * np.uint32(257) + data[n:]
    return out


def kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    sizes = np.outer(a.sum(axis=1), b.sum(axis=1))
    return (a @ b.T) / np.sqrt(np.maximum(sizes, 1))


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def predict(self, texts_: list[str | None]) -> tuple[list[str], list[float]]:
        """Language and score (0 to 1) of each text; `und` and 0 for one without letters."""
        if not self.languages:
            return [UNKNOWN] * len(texts_), [0.0] * len(texts_)
        margins = kernel(presence([t or "" for t in texts_]), self.landmarks.astype(np.float32)) @ self.weights
        best = margins.argmax(axis=1)
        score = np.clip((margins.max(axis=1) + 1) / 2, 0, 1)
        letters = [any(map(str.isalpha, t or "")) for t in texts_]
        return ([self.languages[b] if ok else UNKNOWN for b, ok in zip(best, letters, strict=True)],
                [float(s) if ok else 0.0 for s, ok in zip(score, letters, strict=True)])


def fit(rows: np.ndarray, labels: list[str]) -> LanguageModel:
    """Ridge regression on Nyström features, with targets 1 and -1 for each language."""
    languages = sorted(set(labels))
    own = np.array(labels)
    chosen = np.concatenate([np.flatnonzero(own == x)[:LANDMARKS_PER_LANGUAGE] for x in languages])
    landmarks = rows[chosen]
    values, vectors = np.linalg.eigh(kernel(landmarks, landmarks).astype(float))
    whiten = vectors / np.sqrt(np.maximum(values, 1e-4))
    features = kernel(rows, landmarks) @ whiten
    targets = np.where(own[:, None] == languages, 1.0, -1.0)
    weights = np.linalg.solve(features.T @ features + RIDGE * len(rows) * np.eye(len(chosen)), features.T @ targets)
    return LanguageModel(languages, landmarks.astype(np.uint8), (whiten @ weights).astype(np.float32))


def train_languages(labelled: DataFrame) -> LanguageModel:
    """Learn from (doc_id, text, lang) rows with a language and a text that has letters.

    Takes up to TEXTS_PER_LANGUAGE whole texts of each language, chosen by a
    hash of doc_id; only their presence bits (2 KB each) reach the driver.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    ids = usable.select("doc_id", "lang", turn.alias("turn")).where(F.col("turn") <= TEXTS_PER_LANGUAGE).select("doc_id").distinct()
    sample = usable.join(F.broadcast(ids), "doc_id", "left_semi").select("text", "lang")

    def run(part: pa.RecordBatch) -> dict:
        bits = np.packbits(presence(part["text"].to_pylist()).astype(bool), axis=1)
        return {"lang": part["lang"], "bits": [b.tobytes() for b in bits]}

    rows = sorted(map(tuple, map_batches(sample, run, "lang string, bits binary").collect()))
    if not rows:
        return LanguageModel([], np.zeros((0, BUCKETS)), np.zeros((0, 0)))
    order = np.random.default_rng(1).permutation(len(rows))
    bits = np.frombuffer(b"".join(bytes(rows[i][1]) for i in order), np.uint8).reshape(len(rows), -1)
    return fit(np.unpackbits(bits, axis=1).astype(np.float32), [rows[i][0] for i in order])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score for every row."""
    def run(part: pa.RecordBatch) -> dict:
        languages, scores = model.predict(part["text"].to_pylist())
        return {"doc_id": part["doc_id"], "lang_pred": languages, "score": scores}

    return map_batches(texts(docs), run, "doc_id long, lang_pred string, score double")


def language_report(docs: DataFrame) -> DataFrame:
    """Predicted languages, learned from three quarters of the labelled documents.

    held_out marks the quarter that is never learned from (by a checksum of doc_id).
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(True))
    model = train_languages(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")

"""Cleaning and encoding of a document corpus, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a table; it is written as
Parquet and read again before the next stage starts, so a failed run loses at
most one stage. All stages but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import decontamination, near_duplicates, personal_data, pieces, toxicity
from eventide.llm.common import read, stored
from eventide.llm.jobs import tokenizer_file


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity models accept."""
    return toxicity.without_toxic(docs, read(spark, data_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Documents without an id are kept, and so are all rows of an id that repeats.
    """
    groups = near_duplicates.link_near_duplicates(docs, words=3, distance=2)
    copies = groups.where("doc_id != component_id").select(F.col("doc_id").alias("copy")).distinct()
    return docs.join(copies, F.col("doc_id") == F.col("copy"), "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return decontamination.without_leaks(docs, read(spark, data_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, personal data in their texts replaced by its kind."""
    return personal_data.redact_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id and SentencePiece ids of all documents."""
    return pieces.encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("pieces", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table and return the last one's result."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs

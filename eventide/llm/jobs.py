"""The text operators as jobs over the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import (
    decontamination, language_model, languages, licences, near_duplicates, nearest, personal_data, pieces, repeated_passages, token_alignment, token_files,
    toxicity,
)
from eventide.llm.common import read


def tokenizer_file(name: str) -> bytes:
    """A file of the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items found."""
    return decontamination.benchmark_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of personal data per document."""
    return personal_data.personal_data_report(read(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return near_duplicates.link_near_duplicates(read(spark, data_dir, "documents"), words=3, distance=2)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document."""
    return languages.language_report(read(spark, data_dir, "documents"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences stated in documents."""
    return licences.scan_licences(read(spark, data_dir, "documents"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of each document."""
    return pieces.encode_documents(read(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents judged toxic, with their category probabilities."""
    return toxicity.toxic_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def token_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and report each one as read back."""
    return token_files.tokenize_to_files(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json").decode(), end_id=2)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five nearest vectors of every fiftieth vector."""
    return nearest.nearest_neighbours(read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages seen earlier."""
    return repeated_passages.repeated_passage_report(read(spark, data_dir, "documents"))


def token_alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the ids of two tokenizers line up in each document."""
    return token_alignment.alignment_report(read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json").decode(), tokenizer_file("piece_bpe_32k.model"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document by a model that learns from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return language_model.score_texts(read(spark, data_dir, "documents"), held_out)

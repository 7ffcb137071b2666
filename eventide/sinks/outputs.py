"""Writing one labelled DataFrame as several outputs: clean and quarantine tables, routes.

The label is computed once; each output is the rows with one label value,
written by one partitioned write (one folder per label), so the input is
read once however many outputs there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import job_folder


def write_by_label(df: DataFrame, label: str, path: str, mode: str = "append") -> None:
    """Write rows into <path>/<label>=<value>/ folders, one per label value."""
    df.write.mode(mode).partitionBy(label).parquet(path)


def delivered(df: DataFrame, label: str, name: str) -> DataFrame:
    """Write the rows of each label to an output of their own in the shared folder; returns all of them from there."""
    path = job_folder(df.sparkSession, name)
    write_by_label(df, label, path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def read_label(spark: SparkSession, path: str, label: str, value: str) -> DataFrame:
    """The rows of one output (e.g. the quarantine, or one route)."""
    return spark.read.parquet(path).where(F.col(label) == F.lit(value))


def write_validated(df: DataFrame, path: str, status: str = "status", mode: str = "append") -> None:
    """Accepted rows to <path>/status=accepted, rejected rows with their reason to status=rejected."""
    write_by_label(df, status, path, mode)

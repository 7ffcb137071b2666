"""Results that are replaced window by window.

Each version holds the full result of the windows it names, written under its
number, so a version that is written again after a failure replaces itself.
Readers take every window from the newest version that names it; a window named
without rows has none any more. That is how published rows are withdrawn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_version(rows: DataFrame, windows: DataFrame, version: int, path: str) -> None:
    """Replace the results of `windows` (column window_end_ms) by `rows`, which have that column too."""
    rows.write.mode("overwrite").parquet(f"{path}/rows/version={version}")
    # Named last: a version counts only once all of its rows are there.
    windows.select("window_end_ms").write.mode("overwrite").parquet(f"{path}/windows/version={version}")


def named_windows(spark: SparkSession, path: str) -> DataFrame:
    """window_end_ms and version of every version of every window."""
    return spark.read.schema("window_end_ms bigint, version int").parquet(f"{path}/windows")


def read_newest(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the newest version of each window."""
    newest = named_windows(spark, path).groupBy("window_end_ms").agg(F.max("version").alias("version"))
    return spark.read.parquet(f"{path}/rows").join(newest, ["window_end_ms", "version"]).drop("version")

"""Text and CSV file sources, bounded or as a stream of new files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_lines(spark: SparkSession, path: str, with_file: bool = False) -> DataFrame:
    """One row per line (UTF-8), blank lines kept, as column `line`."""
    df = spark.read.text(path).withColumnRenamed("value", "line")
    if with_file:
        df = df.withColumn("file_name", F.col("_metadata.file_name"))
    return df


def stream_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of text files as they arrive in a folder (the replayable form of a socket source)."""
    r = spark.readStream.format("text")
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.load(folder).withColumnRenamed("value", "line")


def read_csv_with_size(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """CSV with a declared schema plus `fs`, the byte size of the file each row came from."""
    return spark.read.schema(schema).csv(path).withColumn("fs", F.col("_metadata.file_size"))

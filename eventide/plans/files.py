"""File jobs: per-minute text folders of clicks and CSV-to-JSON conversion of sensor rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.plans.clicks import MINUTE_LINES_SQL, minute_lines
from eventide.session import job_folder
from eventide.sinks import files
from eventide.sources.tables import stream_table

SENSOR_CSV_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("vc", T.IntegerType()),
    T.StructField("ts", T.LongType()),
])


def sensor_csv_to_json_from(spark: SparkSession, csv_path: str, json_path: str,
                            threshold: int = 200) -> DataFrame:
    """Read CSV (id, vc, ts) with a declared schema and each file's size; keep vc > threshold;
    write JSON lines; return the rows written, read back from the JSON folder."""
    src = spark.read.schema(SENSOR_CSV_SCHEMA).option("mode", "PERMISSIVE").csv(csv_path)
    rows = src.where(F.col("vc") > threshold).select(
        F.col("id").alias("sensor_id"), "vc", "ts", F.col("_metadata.file_size").alias("fs"))
    files.write_json_lines(rows, json_path)
    out = spark.read.schema("sensor_id STRING, vc INT, ts BIGINT, fs BIGINT").json(json_path)
    return out


def click_minute_files(spark: SparkSession, data_dir: str, out: str | None = None, trigger: dict | None = None,
                       max_bytes: int = 10 << 20, prefix: str = "clicks") -> DataFrame:
    """Stream clicks into one text folder per arrival minute; return what the folders hold.

    Files roll at `max_bytes` and at every trigger (10 s by default when
    running continuously), so no file stays open longer.
    """
    folder = out or job_folder(spark, "click_minute_files")
    clicks = minute_lines(stream_table(spark, data_dir, "click_log"))
    q = files.stream_sized_text(clicks, f"{folder}/text", f"{folder}/checkpoint", max_bytes, prefix,
                                trigger or {"availableNow": True})
    q.awaitTermination()
    return files.read_bucketed_text(spark, f"{folder}/text")


CLICK_MINUTE_FILES_SQL = MINUTE_LINES_SQL

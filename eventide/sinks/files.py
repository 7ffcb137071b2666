"""File sinks: text lines bucketed into time folders, and JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.scan import HotKeyBlocks, running
from eventide.session import cut_lineage


def write_bucketed_text(df: DataFrame, path: str, bucket: str = "bucket", line: str = "line",
                        max_records_per_file: int | None = None) -> None:
    """Write `line` as text files under one folder per `bucket` value (bucket=<value>/).

    Files hold `max_records_per_file` lines at most; `write_sized_text` limits their bytes.
    """
    w = df.select(bucket, line).write.mode("append").partitionBy(bucket)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", str(max_records_per_file))
    w.text(path)


def read_bucketed_text(spark, path: str, bucket: str = "bucket", line: str = "line") -> DataFrame:
    """Read back (bucket, line) rows from a bucketed text folder."""
    return (spark.read.schema(f"value STRING, {bucket} STRING").text(path)
            .select(F.col(bucket), F.col("value").alias(line)))


def write_json_lines(df: DataFrame, path: str) -> None:
    df.write.mode("append").json(path)


def write_sized_text(df: DataFrame, path: str, batch_id: int = 0, bucket: str = "bucket", line: str = "line",
                     max_bytes: int = 10 << 20, prefix: str = "part") -> None:
    """Write `line` as text files of at most `max_bytes`, below one folder per `bucket` value.

    A running sum of line lengths gives each line its file, and each file is
    written by one task, lines in the order of `df`. Only a line longer than
    half of `max_bytes` can make a file larger. File names start with
    `prefix`. Writing the same `batch_id` again replaces its files.
    """
    lines = cut_lineage(df.select(
        F.col(bucket).alias("bucket"), F.coalesce(F.col(line), F.lit("")).alias("line"),
        F.coalesce(F.col(bucket), F.lit("")).alias("key"), F.monotonically_increasing_id().alias("row"))
        .withColumn("bytes", F.octet_length("line") + F.lit(1).cast("bigint")))
    longest = lines.agg(F.max("bytes")).first()[0]
    if longest is None:
        return
    # A file takes the lines that end within its step; the first of them may begin before it.
    step = max(max_bytes - longest, max_bytes // 2, 1)
    files = lines.groupBy("key").agg(F.ceil(F.sum("bytes") / step).alias("files"))
    before = Window.orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    files = cut_lineage(files.withColumn("first_file", F.coalesce(F.sum("files").over(before), F.lit(0))))
    ends = running(lines, ["key"], ["row"], HotKeyBlocks("row", 1, timestamp=False), {"end": ("sum", F.col("bytes"))})
    placed = ends.join(files, "key").withColumn("file", F.col("first_file") + F.floor((F.col("end") - 1) / step))
    (placed.repartitionById(files.agg(F.sum("files")).first()[0], F.col("file").cast("int"))
     .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .sortWithinPartitions("bucket", "batch_id", "row").select("bucket", "batch_id", "line")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("mapreduce.output.basename", prefix).partitionBy("bucket", "batch_id").text(path))


def stream_sized_text(stream: DataFrame, path: str, checkpoint: str, max_bytes: int = 10 << 20,
                      prefix: str = "part", trigger: dict | None = None):
    """Streaming form of `write_sized_text`: every trigger, 10 seconds by default, closes its files."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_sized_text(batch, path, batch_id, max_bytes=max_bytes, prefix=prefix)

    return (stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "10 seconds"})).start())

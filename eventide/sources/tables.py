"""Readers for the event tables, one Parquet dataset per table.

Schemas are declared, not inferred, so a job fails early on a changed input
instead of silently re-typing a column. Only the columns a plan uses reach the
scan: Catalyst prunes the declared schema down to the projection and pushes
filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "click_log": T.StructType([
        T.StructField("click_id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("ts", T.LongType()),
        T.StructField("recv_ts", T.TimestampType()),
    ]),
    "sensor_readings": T.StructType([
        T.StructField("reading_id", T.LongType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("vc", T.IntegerType()),
        T.StructField("ts", T.LongType()),
        T.StructField("recv_ts", T.TimestampType()),
    ]),
    "sensor_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("recv_ts", T.TimestampType()),
    ]),
    "sensor_registry": T.StructType([
        T.StructField("sensor_id", T.StringType()),
        T.StructField("site", T.StringType()),
        T.StructField("display_name", T.StringType()),
        T.StructField("max_level", T.IntegerType()),
        T.StructField("installed_at", T.TimestampType()),
    ]),
    "sensor_config": T.StructType([
        T.StructField("update_id", T.LongType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]),
    "shop_orders": T.StructType([
        T.StructField("order_id", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("ts", T.LongType()),
    ]),
    "order_details": T.StructType([
        T.StructField("detail_id", T.StringType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("sku_name", T.StringType()),
        T.StructField("qty", T.IntegerType()),
        T.StructField("ts", T.LongType()),
    ]),
    "behavior_log": T.StructType([
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("category_id", T.IntegerType()),
        T.StructField("behavior", T.StringType()),
        T.StructField("ts", T.LongType()),
    ]),
    "text_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]),
    "kv_commands": T.StructType([
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("cmd", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("ttl_s", T.IntegerType()),
    ]),
}

EVENT_TABLES = tuple(SCHEMAS)
FILES_PER_BATCH = 64


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def use_utc(spark: SparkSession) -> None:
    """All event-time math and time formatting in the jobs is in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the data set with its declared schema (session time zone set to UTC)."""
    use_utc(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as an unbounded stream of newly arriving files.

    The table may be one file, several ("<table>-0001.parquet", ...) or a
    folder of part files. A micro-batch takes FILES_PER_BATCH files at most
    unless told otherwise, so batches stay bounded however large the table is.
    """
    use_utc(spark)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", str(max_files_per_trigger or FILES_PER_BATCH))
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}*.parquet")

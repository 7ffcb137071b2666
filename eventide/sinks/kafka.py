"""Message-topic sinks: value-only and keyed messages, and the upsert-log format.

Spark's Kafka sink delivers at least once. Exactly-once delivery downstream
rests on a stable record id and deduplication by the reader (see
eventide.streaming.jobs.run_click_relay for the relay form).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def value_messages(df: DataFrame, value: Column) -> DataFrame:
    """One message per row with a UTF-8 text value and no key."""
    return df.select(F.encode(value, "UTF-8").alias("value"))


def keyed_messages(df: DataFrame, key: Column, value: Column) -> DataFrame:
    """One message per row with UTF-8 key and value bytes (nulls stay null).

    Messages with equal keys go to the same partition, which keeps their
    relative order.
    """
    return df.select(F.encode(key, "UTF-8").alias("key"), F.encode(value, "UTF-8").alias("value"))


def upsert_messages(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Keyed CSV messages for a compacted topic: last value per key wins, null deletes."""
    return df.select(F.encode(F.col(key), "UTF-8").alias("key"),
                     F.encode(F.to_csv(F.struct(*[F.col(c) for c in columns])), "UTF-8").alias("value"))


def write_topic(stream: DataFrame, servers: str, topic: str, checkpoint: str, trigger: dict | None = None):
    """Start a streaming write of (key, value) messages to a topic."""
    return (stream.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"}))
            .start())

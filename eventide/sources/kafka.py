"""Message-topic sources and payload decoding.

Transport (`format("kafka")`) and payload handling are kept apart: decoding
works on any DataFrame with Kafka's binary `value` column, so the same code
runs on a topic, on files replaying a topic, or in tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
               committed_only: bool = True) -> DataFrame:
    """Stream a topic; offsets live in the query's checkpoint, so a restart resumes there.

    `starting` applies only when the checkpoint has no offsets yet. With
    committed_only, records of aborted transactions are skipped.
    """
    r = (spark.readStream.format("kafka")
         .option("kafka.bootstrap.servers", servers)
         .option("subscribe", topic)
         .option("startingOffsets", starting))
    if committed_only:
        r = r.option("kafka.isolation.level", "read_committed")
    return r.load()


def decode_csv(messages: DataFrame, schema: str) -> DataFrame:
    """Typed rows from CSV message values, with a declared schema (nothing inferred)."""
    return messages.select(F.from_csv(F.decode("value", "UTF-8"), schema).alias("r")).select("r.*")


def decode_json(messages: DataFrame, schema: str) -> DataFrame:
    return messages.select(F.from_json(F.decode("value", "UTF-8"), schema).alias("r")).select("r.*")

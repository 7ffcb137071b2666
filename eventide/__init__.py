"""eventide: event analytics over tables and streams on Apache Spark.

Operators are plain functions from DataFrame to DataFrame. Batch and
streaming inputs share the same column expressions; planning, shuffles and
state are left to Spark (Catalyst, AQE and the state store).

Subpackages:
    sources    readers for parquet tables, text, CSV, JSON, JDBC, Kafka payloads, generators
    sinks      writers: bucketed files, JSON, JDBC upserts, Kafka payloads, upsert logs
    functions  column-level helpers (time, text, codecs)
    operators  windows, analytic frames, ranking, joins, lateness, key-value replays
    streaming  Structured Streaming jobs with checkpoints and replay-safe sinks
    plans      the named jobs over the event tables
"""

__all__ = ["session"]

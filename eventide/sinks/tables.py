"""Table sinks: insert by column position into an existing catalog table."""

from __future__ import annotations

from pyspark.sql import DataFrame


def insert_select(df: DataFrame, table: str, overwrite: bool = False) -> None:
    """INSERT INTO table SELECT ...: columns are matched by position, not by name."""
    df.write.insertInto(table, overwrite=overwrite)


def insert_select_stream(stream: DataFrame, table: str, checkpoint: str, trigger: dict | None = None):
    """Streaming form: append each micro-batch to a catalog table."""
    return (stream.writeStream.option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).toTable(table))

"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from eventide.session import job_folder

#: Documents handed to a Python worker at once; texts can be megabytes long.
BATCH_ROWS = 500


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def texts(docs: DataFrame) -> DataFrame:
    """doc_id and text only, null texts as empty ones."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


def free_name(df: DataFrame, name: str) -> str:
    """`name`, or a longer one if the table already has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def map_stream(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[dict]], schema: str) -> DataFrame:
    """One Python call per partition: `run` takes its batches and yields dicts of columns."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    kind = T.StructType.fromDDL(schema)
    arrow = to_arrow_schema(kind)

    def batches(parts):
        for columns in run(parts):
            arrays = [c if isinstance(c := columns[f.name], pa.Array) else pa.array(c, f.type) for f in arrow]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return df.mapInArrow(batches, kind)


def map_batches(df: DataFrame, run: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """`run` turns each batch into a dict of columns."""
    return map_stream(df, lambda parts: map(run, parts), schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs no more than its running tasks.
    """
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Generated inputs: literal rows, index sequences and rule-based data generation.

Values come from hashing the row index with a seed, never from a random
generator's state, so the same seed gives the same rows however the range
is split into partitions, and a recomputed partition after a lost executor
produces the same rows again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALPHANUMERIC = "abcdefghijklmnopqrstuvwxyz0123456789"


def source_values(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """A bounded input from literal rows with a declared schema."""
    return spark.createDataFrame(list(rows), schema)


def _h(idx: Column, seed: int, salt: int) -> Column:
    return F.xxhash64(idx, F.lit(seed), F.lit(salt))


def random_string(idx: Column, seed: int, length: int = 5, salt: int = 0) -> Column:
    """A string of `length` characters drawn by hashing (index, seed, position)."""
    chars = [F.substring(F.lit(ALPHANUMERIC),
                         (F.pmod(_h(idx, seed, salt * 1000 + i), F.lit(len(ALPHANUMERIC))) + 1).cast("int"), 1)
             for i in range(length)]
    return F.concat(*chars)


def random_int(idx: Column, seed: int, lo: int = 0, hi: int = 2**31 - 1, salt: int = 1) -> Column:
    """An int in [lo, hi] drawn by hashing (index, seed)."""
    return (F.pmod(_h(idx, seed, salt), F.lit(hi - lo + 1)) + F.lit(lo)).cast("int")


def random_uuid(idx: Column, seed: int) -> Column:
    """A canonical lower-case 36-character UUID built from two 64-bit hashes of the index."""
    hexs = F.concat(F.lpad(F.hex(_h(idx, seed, 11)), 16, "0"), F.lpad(F.hex(_h(idx, seed, 12)), 16, "0"))
    hexs = F.lower(hexs)
    return F.concat_ws("-", F.substring(hexs, 1, 8), F.substring(hexs, 9, 4),
                       F.substring(hexs, 13, 4), F.substring(hexs, 17, 4), F.substring(hexs, 21, 12))


def source_datagen(spark: SparkSession, start: int = 1000, end: int = 10000, seed: int = 0,
                   id_length: int = 5) -> DataFrame:
    """Sensor-shaped rows: ts takes every value in [start, end]; id and vc come from field rules."""
    idx = F.col("id")
    return spark.range(start, end + 1).select(
        idx.alias("ts"), random_string(idx, seed, id_length).alias("id"),
        random_int(idx, seed).alias("vc")).select("ts", "id", "vc")


def source_sequence(spark: SparkSession, n: int = 100, seed: int = 0) -> DataFrame:
    """Rows i = 0..n-1 with value '<uuid> -> <i>'."""
    i = F.col("id")
    return spark.range(n).select(i.alias("i"), F.concat(random_uuid(i, seed), F.lit(" -> "),
                                                        i.cast("string")).alias("value"))


def stream_sequence(spark: SparkSession, n: int = 100, rows_per_second: int = 1,
                    seed: int = 0) -> DataFrame:
    """The sequence as a rate-limited stream, stopping after index n - 1."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second)).load()
    i = F.col("value")
    return rate.where(i < n).select(i.alias("i"), F.concat(random_uuid(i, seed), F.lit(" -> "),
                                                           i.cast("string")).alias("value"))

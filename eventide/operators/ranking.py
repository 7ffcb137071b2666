"""Top-N per group and deduplication.

Top-N uses `row_number() <= n`, which Spark plans as a WindowGroupLimit: each
task keeps only its local top n per group before the shuffle, so a group with
many candidates never reaches one task whole. Deduplication is an aggregate
(`min_by`/`max_by` over a struct), which combines map-side; no window over
raw rows is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
          rank: str = "rank") -> DataFrame:
    """Keep the first n rows of each group in `order`, numbered 1..n in `rank`."""
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank, F.row_number().over(w))
            .where(F.col(rank) <= n))


def keep_extreme(df: DataFrame, keys: Sequence[str], by: Sequence[str | Column],
                 cols: Sequence[str], which: str = "first") -> DataFrame:
    """One row per key: the row with the smallest (`first`) or greatest (`last`) `by`.

    `by` should make the choice unique per key (rows that tie on every `by`
    field must be interchangeable).
    """
    order = F.struct(*[F.col(b) if isinstance(b, str) else b for b in by])
    payload = F.struct(*[F.col(c) for c in cols])
    pick = F.min_by if which == "first" else F.max_by
    g = df.groupBy(*keys).agg(pick(payload, order).alias("_row"))
    return g.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols if c not in keys])

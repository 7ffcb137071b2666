"""Filters, routing to side outputs, unions and connected streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route(df: DataFrame, rules: Sequence[tuple[Column, str]], default: str = "main",
          name: str = "route") -> DataFrame:
    """Label each row with the first rule whose predicate is true, else `default`.

    A null predicate counts as false, so rows with null fields fall through to
    the default route. The routes partition the input.
    """
    expr = F.lit(default)
    for pred, label in reversed(list(rules)):
        expr = F.when(F.coalesce(pred, F.lit(False)), F.lit(label)).otherwise(expr)
    return df.withColumn(name, expr)


def split_routes(df: DataFrame, labels: Sequence[str], name: str = "route") -> dict[str, DataFrame]:
    """One DataFrame per route label (side outputs plus main), sharing one routed input."""
    return {label: df.where(F.col(name) == label).drop(name) for label in labels}


def union_all(*dfs: DataFrame) -> DataFrame:
    """Merge same-typed inputs by column name, duplicates kept."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def connect_map(a: DataFrame, b: DataFrame, fa: Column, fb: Column,
                name: str = "value", tag: str | None = None,
                tags: tuple[str, str] = ("a", "b")) -> DataFrame:
    """Map two differently typed inputs to one column each and merge them."""
    left = a.select(fa.alias(name))
    right = b.select(fb.alias(name))
    if tag:
        left = left.withColumn(tag, F.lit(tags[0]))
        right = right.withColumn(tag, F.lit(tags[1]))
    return left.unionByName(right)

"""Per-key running state over an ordered stream, computed on tables.

These are the table forms of keyed-state jobs: a value per key that is
updated after each row (alert on consecutive highs, distinct values so far,
top-k so far, history). All of them cut the order into blocks (see
operators.scan) so that no task holds a whole key: a block is processed
locally, and a small table of per-block summaries carries the state of all
earlier blocks into each block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators.scan import BLK, HotKeyBlocks, _order_cols, lag_in_order, running, with_block
from eventide.session import cut_lineage


def consecutive_alert(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                      block: Column, value: str, threshold: int,
                      prev: str = "prev_value", alert: str = "alert") -> DataFrame:
    """Flag rows whose value and the key's previous value both exceed `threshold`."""
    out = lag_in_order(df, keys, order, block, 1, {value: prev})
    flag = F.coalesce((F.col(value) > F.lit(threshold)) & (F.col(prev) > F.lit(threshold)),
                      F.lit(False))
    return out.withColumn(alert, flag)


def running_distinct(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                     block: Column | HotKeyBlocks, value: str, out: str = "levels") -> DataFrame:
    """Ascending array of the distinct values of the key up to and including each row.

    The array only changes where a value occurs for the first time, so one
    array is built per first occurrence. Rows find theirs by the number of
    first occurrences so far, a running maximum. Null values add nothing;
    rows before the first value get an empty array.
    """
    keys = list(keys)
    firsts = (df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_value"))
              .agg(F.min(F.struct(*order)).alias("_at")))
    so_far = Window.partitionBy(*keys).orderBy("_at", "_value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    changes = cut_lineage(firsts.select(*keys, "_at", F.count(F.lit(1)).over(so_far).alias("_change"),
                                        F.array_sort(F.collect_list("_value").over(so_far)).alias(out)))
    marks = changes.select(*keys, *[F.col(f"_at.{o}").alias(o) for o in order], "_change", F.lit(True).alias("_mark"))
    rows = running(df.unionByName(marks, allowMissingColumns=True), keys, order, block,
                   {"_seen": ("max", F.col("_change"))}, peers=True).where(F.col("_mark").isNull()).drop("_change", "_mark")
    arrays = changes.select(*keys, F.col("_change").alias("_seen"), out)
    none = F.array().cast(T.ArrayType(df.schema[value].dataType))
    return rows.join(arrays, [*keys, "_seen"], "left").withColumn(out, F.coalesce(out, none)).drop("_seen")


def running_top_k(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  block: Column, value: str, k: int = 3, out: str = "top") -> DataFrame:
    """The k largest values of the key so far, descending, duplicates kept, after each row.

    Returns the key, order and value columns with the array in `out`.

    A chain of k running maxima: what a row doesn't add to one maximum, the
    smaller of its value and the maximum before it, goes on to the next. Rows
    are scanned per (key, block); the k largest values of earlier blocks come
    from the far smaller table of one row per block.
    """
    keys, order = list(keys), list(order)
    part = [*keys, BLK]
    d = with_block(df, keys, block)
    d = d.select(*dict.fromkeys([*part, *order, value]))
    earlier = Window.partitionBy(*part).orderBy(*_order_cols(order)).rowsBetween(Window.unboundedPreceding, -1)
    local = d.withColumn("_v", F.col(value))
    for i in range(k):
        local = local.withColumn("_m", F.max("_v").over(earlier))
        local = local.withColumn(f"_t{i}", F.greatest("_v", "_m")).withColumn(
            "_v", F.when(F.col("_v").isNotNull() & F.col("_m").isNotNull(), F.least("_v", "_m")))
    local = local.withColumn("_local", F.array_compact(F.array(*[f"_t{i}" for i in range(k)]))).drop("_v", "_m", *[f"_t{i}" for i in range(k)])

    best = lambda values: F.slice(F.sort_array(values, asc=False), 1, k)
    blocks = local.groupBy(*part).agg(F.max_by("_local", F.struct(*order)).alias("_bt"))
    before = Window.partitionBy(*(keys or [F.lit(0)])).orderBy(BLK).rowsBetween(Window.unboundedPreceding, -1)
    prior = blocks.select(*part, best(F.flatten(F.collect_list("_bt").over(before))).alias("_prior"))
    return local.join(prior, on=part, how="left").withColumn(out, best(F.concat("_local", "_prior"))).drop(BLK, "_local", "_prior")


def history(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
            out: str = "history", size: str = "size") -> DataFrame:
    """All values of each key in order, as one array per key, and its length."""
    g = df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(*[F.col(o) for o in order], F.col(value).alias("_v"))))
        .alias("_h"))
    return g.select(*keys, F.transform("_h", lambda x: x["_v"]).alias(out),
                    F.size("_h").cast("bigint").alias(size))

"""Time windows: tumbling, hopping, session and cumulative, on event or arrival time.

All windows are epoch-aligned and half-open, [window_start, window_end). Time
is handled as integer microseconds (`_t`), computed from an epoch-millisecond
column or from a timestamp column, and the bounds are returned as timestamps.

Aggregates are given as {name: (op, column)} with op in sum/count/max/min, or
as ready Column expressions for the plain grouped forms. Hopping and
cumulative windows pre-aggregate per pane (the greatest common slice of the
windows) before a row is copied into the windows that contain it, so a row is
never duplicated size/slide times before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.time import duration_ms
from eventide.operators.scan import BLK, HotKeyBlocks, with_block

T = "_t"
_OPS = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
_REAGG = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}


def time_micros(df: DataFrame, time_col: str, kind: str = "epoch_ms") -> DataFrame:
    """Add `_t`, the time in microseconds, from an epoch-ms, epoch-s or timestamp column."""
    c = F.col(time_col)
    if kind == "epoch_ms":
        t = c * F.lit(1000)
    elif kind == "epoch_s":
        t = c * F.lit(1_000_000)
    elif kind == "timestamp":
        t = F.unix_micros(c)
    else:
        raise ValueError(kind)
    return df.withColumn(T, t.cast("bigint"))


def _us(d) -> int:
    return duration_ms(d) * 1000


def _bounds(start: Column, size_us: int) -> list[Column]:
    return [F.timestamp_micros(start).alias("window_start"),
            F.timestamp_micros(start + F.lit(size_us)).alias("window_end")]


def _aligned(t: Column, size_us: int) -> Column:
    return t - F.pmod(t, F.lit(size_us))


def _agg_exprs(aggs: dict[str, tuple[str, Column]], prefix: str = "") -> list[Column]:
    return [_OPS[op](c).alias(prefix + n) for n, (op, c) in aggs.items()]


def tumble(df: DataFrame, time_col: str, size, keys: Sequence[str],
           aggs: dict[str, tuple[str, Column]], kind: str = "epoch_ms") -> DataFrame:
    """One row per (keys, tumbling window) with at least one row."""
    size_us = _us(size)
    d = time_micros(df, time_col, kind)
    g = d.groupBy(*keys, _aligned(F.col(T), size_us).alias("_ws")).agg(*_agg_exprs(aggs))
    return g.select(*keys, *_bounds(F.col("_ws"), size_us), *aggs)


def tumble_exprs(df: DataFrame, time_col: str, size, keys: Sequence[str],
                 exprs: Sequence[Column], kind: str = "epoch_ms") -> DataFrame:
    """Tumbling window with arbitrary aggregate expressions (e.g. count_distinct)."""
    size_us = _us(size)
    d = time_micros(df, time_col, kind)
    g = d.groupBy(_aligned(F.col(T), size_us).alias("_ws"), *keys).agg(*exprs)
    names = [c for c in g.columns if c not in ("_ws", *keys)]
    return g.select(*_bounds(F.col("_ws"), size_us), *keys, *names)


def hop(df: DataFrame, time_col: str, size, slide, keys: Sequence[str],
        aggs: dict[str, tuple[str, Column]], kind: str = "epoch_ms") -> DataFrame:
    """Hopping windows of `size` starting every `slide`; a row is in every window covering it."""
    size_us, slide_us = _us(size), _us(slide)
    pane_us = math.gcd(size_us, slide_us)
    d = time_micros(df, time_col, kind)
    panes = (d.groupBy(*keys, _aligned(F.col(T), pane_us).alias("_p"))
             .agg(*_agg_exprs(aggs)))
    # Window starts covering pane [p, p + pane): multiples of slide in (p - size, p].
    last = F.col("_p") - F.pmod(F.col("_p"), F.lit(slide_us))
    n = -(-size_us // slide_us)
    starts = F.sequence(last - F.lit((n - 1) * slide_us), last, F.lit(slide_us))
    ex = (panes.withColumn("_ws", F.explode(starts))
          .where(F.col("_ws") + F.lit(size_us) > F.col("_p")))
    g = ex.groupBy(*keys, "_ws").agg(*[_REAGG[op](F.col(n_)).alias(n_)
                                       for n_, (op, _c) in aggs.items()])
    return g.select(*keys, *_bounds(F.col("_ws"), size_us), *aggs)


def cumulate(df: DataFrame, time_col: str, step, size, keys: Sequence[str],
             aggs: dict[str, tuple[str, Column]], kind: str = "epoch_ms") -> DataFrame:
    """Windows [P, P + step), [P, P + 2 step), ... [P, P + size) for each period P.

    Pre-aggregates per step slice, then adds each slice to the step windows
    that end after it. Requires size to be a multiple of step.
    """
    step_us, size_us = _us(step), _us(size)
    if size_us % step_us:
        raise ValueError("size must be a multiple of step")
    d = time_micros(df, time_col, kind)
    slices = (d.groupBy(*keys, _aligned(F.col(T), step_us).alias("_s"))
              .agg(*_agg_exprs(aggs)))
    period = F.col("_s") - F.pmod(F.col("_s"), F.lit(size_us))
    ends = F.sequence(F.col("_s") + F.lit(step_us), period + F.lit(size_us), F.lit(step_us))
    ex = slices.withColumn("_P", period).withColumn("_we", F.explode(ends))
    g = ex.groupBy(*keys, "_P", "_we").agg(*[_REAGG[op](F.col(n_)).alias(n_)
                                             for n_, (op, _c) in aggs.items()])
    return g.select(*keys, F.timestamp_micros(F.col("_P")).alias("window_start"),
                    F.timestamp_micros(F.col("_we")).alias("window_end"), *aggs)


def session(df: DataFrame, time_col: str, gap, keys: Sequence[str],
            aggs: dict[str, tuple[str, Column]], kind: str = "epoch_ms",
            block_ms: int = 10, start_name: str = "window_start",
            end_name: str = "window_end") -> DataFrame:
    """Per-key sessions: a row more than `gap` after the previous row starts a new one.

    Rows exactly `gap` apart share a session; a session ends at its last row
    plus `gap`. Computed without sending a busy key's rows to one task:
    sessions are first built inside blocks (fragments) - 10 ms time blocks
    for busy keys, the whole key otherwise - then the fragments of a key are
    chained in time order; the fragment table is far smaller than the rows.
    """
    gap_us = _us(gap)
    keys = list(keys)
    d = time_micros(df, time_col, kind)
    d = with_block(d, keys, HotKeyBlocks(T, block_ms * 1000, timestamp=False))
    d = d.withColumnRenamed(BLK, "_b")
    w = Window.partitionBy(*keys, "_b").orderBy(T)
    starts = d.withColumn(
        "_fs", F.when(F.coalesce(F.col(T) - F.lag(T).over(w) > F.lit(gap_us), F.lit(True)),
                      F.col(T)))
    starts = starts.withColumn("_fs", F.max("_fs").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    frags = starts.groupBy(*keys, "_b", "_fs").agg(
        F.max(T).alias("_fe"), *_agg_exprs(aggs))
    wf = Window.partitionBy(*keys).orderBy("_fs")
    frags = frags.withColumn(
        "_new", F.coalesce(F.col("_fs") - F.lag("_fe").over(wf) > F.lit(gap_us), F.lit(True)))
    frags = frags.withColumn("_ss", F.max(F.when(F.col("_new"), F.col("_fs"))).over(
        wf.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    g = frags.groupBy(*keys, "_ss").agg(
        F.max("_fe").alias("_se"),
        *[_REAGG[op](F.col(n)).alias(n) for n, (op, _c) in aggs.items()])
    return g.select(*keys, F.timestamp_micros(F.col("_ss")).alias(start_name),
                    F.timestamp_micros(F.col("_se") + F.lit(gap_us)).alias(end_name), *aggs)

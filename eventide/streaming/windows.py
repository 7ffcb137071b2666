"""Windowed aggregation on streams with Spark's own watermarks.

Event time becomes a timestamp column with a watermark; windows are emitted
once, in append mode, when the watermark passes their end, and the state of
closed windows is dropped. Rows whose event time lies far ahead of their
arrival are filtered before the watermark so that one junk timestamp cannot
move event time into the future and close every open window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def plausible(ts_ms: str = "ts", arrival: str = "recv_ts", ahead_ms: int = 3_600_000) -> Column:
    """Event time no more than `ahead_ms` after arrival."""
    return F.col(ts_ms) * F.lit(1000) <= F.unix_micros(F.col(arrival)) + F.lit(ahead_ms * 1000)


def window_aggregate_stream(stream: DataFrame, ts_ms: str, size: str, keys: Sequence[str],
                            aggs: Sequence[Column], delay: str, slide: str | None = None,
                            arrival: str | None = "recv_ts") -> DataFrame:
    """Tumbling (or hopping, with `slide`) windows on an epoch-ms column under a watermark."""
    s = stream.where(plausible(ts_ms, arrival)) if arrival else stream
    s = s.withColumn("_et", F.timestamp_millis(F.col(ts_ms))).withWatermark("_et", delay)
    w = F.window("_et", size, slide) if slide else F.window("_et", size)
    g = s.groupBy(w.alias("_w"), *keys).agg(*aggs)
    names = [c for c in g.columns if c not in ("_w", *keys)]
    return g.select(F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                    *keys, *names)


def session_aggregate_stream(stream: DataFrame, ts_ms: str, gap: str, keys: Sequence[str],
                             aggs: Sequence[Column], delay: str,
                             arrival: str | None = "recv_ts") -> DataFrame:
    """Per-key event-time sessions under a watermark (append mode)."""
    s = stream.where(plausible(ts_ms, arrival)) if arrival else stream
    s = s.withColumn("_et", F.timestamp_millis(F.col(ts_ms))).withWatermark("_et", delay)
    g = s.groupBy(F.session_window("_et", gap).alias("_w"), *keys).agg(*aggs)
    names = [c for c in g.columns if c not in ("_w", *keys)]
    return g.select(*keys, F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end"),
                    *names)


def cumulate_aggregate_stream(stream: DataFrame, ts_ms: str, step_ms: int, size_ms: int,
                              keys: Sequence[str], aggs: Sequence[Column], delay_ms: int,
                              arrival: str | None = "recv_ts") -> DataFrame:
    """Windows sharing a start that grow by `step_ms` up to `size_ms`, under a watermark.

    Each row is copied to the step ends that follow it within its period; the
    watermark is set on the step end, with the window size added to the
    delay so that it trails event time by `delay_ms`. A (period, end) window
    is emitted once the watermark passes its end.
    """
    if size_ms % step_ms:
        raise ValueError("size must be a multiple of step")
    s = stream.where(plausible(ts_ms, arrival)) if arrival else stream
    t = F.col(ts_ms)
    first_end = t - F.pmod(t, F.lit(step_ms)) + F.lit(step_ms)
    period = t - F.pmod(t, F.lit(size_ms))
    s = (s.withColumn("_P", period)
         .withColumn("_we", F.explode(F.sequence(first_end, period + F.lit(size_ms), F.lit(step_ms))))
         .withColumn("_wend", F.timestamp_millis(F.col("_we")))
         .withWatermark("_wend", f"{(delay_ms + size_ms) // 1000} seconds"))
    g = s.groupBy(*keys, "_P", "_wend").agg(*aggs)
    names = [c for c in g.columns if c not in ("_P", "_wend", *keys)]
    return g.select(*keys, F.timestamp_millis(F.col("_P")).alias("window_start"),
                    F.col("_wend").alias("window_end"), *names)

"""Late data against a bounded-delay watermark, computed exactly on tables.

For a stream read in arrival order, the watermark seen by a row is the
greatest event time M among valid rows that arrived before it, minus a delay.
A row is *on time* when there is no M or M - delay < window_end, *too late*
when M - delay >= window_end + lateness, and *late* in between. Rows whose
event time lies far ahead of their arrival time are *invalid*: they neither
count nor move M.

M is a running maximum over all keys in arrival order, so it is computed with
the two-level scan over arrival-time blocks of about 100,000 rows each: no
single task sees more than a block of the stream (a stream under the busy
threshold, 1,000,000 rows by default, is scanned in one task).
Rows that share an arrival position are exact repeats; the scan lets them see
each other, which cannot change a label because a row's own event time lies
before its window end.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.operators.scan import HotKeyBlocks, running

ON_TIME, LATE, TOO_LATE, INVALID = "on_time", "late", "too_late", "invalid"


def label_lateness(df: DataFrame, order: Sequence[str], ts_ms: str = "ts",
                   arrival: str = "recv_ts", size_ms: int = 10_000,
                   delay_ms: int = 2_000, lateness_ms: int = 60_000,
                   invalid_ahead_ms: int = 3_600_000, block_ms: int = 10,
                   label: str = "label", initial_max: int | None = None) -> DataFrame:
    """Add `window_end` (timestamp of the row's tumbling window end) and `label`.

    `initial_max` is the greatest valid event time of rows that arrived
    before `df` (e.g. earlier micro-batches), or None.
    """
    ts = F.col(ts_ms)
    valid = ts * F.lit(1000) <= F.unix_micros(F.col(arrival)) + F.lit(invalid_ahead_ms * 1000)
    d = df.withColumn("_valid", valid)
    d = running(d, [], list(order), HotKeyBlocks(arrival, block_ms * 1000),
                {"_m": ("max", F.when(F.col("_valid"), ts))}, peers=True)
    if initial_max is not None:
        d = d.withColumn("_m", F.greatest(F.col("_m"), F.lit(initial_max).cast("bigint")))
    end_ms = ts - F.pmod(ts, F.lit(size_ms)) + F.lit(size_ms)
    wm = F.col("_m") - F.lit(delay_ms)
    lab = (F.when(~F.col("_valid"), F.lit(INVALID))
           .when(F.col("_m").isNull() | (wm < end_ms), F.lit(ON_TIME))
           .when(wm >= end_ms + F.lit(lateness_ms), F.lit(TOO_LATE))
           .otherwise(F.lit(LATE)))
    return (d.withColumn("window_end", F.timestamp_millis(end_ms))
            .withColumn(label, lab)
            .drop("_valid", "_m"))

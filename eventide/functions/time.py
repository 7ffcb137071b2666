"""Event-time helpers.

Epoch fields are kept as bigint milliseconds (or seconds) and converted with
Spark's built-in functions, so window arithmetic stays exact integer math
inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIT_MS = {"ms": 1, "s": 1000}

_DURATION_MS = {
    "ms": 1, "millisecond": 1, "milliseconds": 1,
    "s": 1000, "second": 1000, "seconds": 1000,
    "min": 60_000, "minute": 60_000, "minutes": 60_000,
    "h": 3_600_000, "hour": 3_600_000, "hours": 3_600_000,
    "d": 86_400_000, "day": 86_400_000, "days": 86_400_000,
}


def duration_ms(d: int | str) -> int:
    """'10 seconds', '5 min', '2s' or an int of milliseconds -> milliseconds."""
    if isinstance(d, int):
        return d
    text = d.strip().lower()
    for unit in sorted(_DURATION_MS, key=len, reverse=True):
        if text.endswith(unit):
            num = text[: -len(unit)].strip()
            if num and num.replace(".", "", 1).isdigit():
                return int(float(num) * _DURATION_MS[unit])
    raise ValueError(f"not a duration: {d!r}")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_ms(c: str | Column, unit: str = "ms") -> Column:
    """Epoch number in `unit` ('ms' or 's') -> epoch milliseconds (bigint)."""
    return col_of(c).cast("bigint") * F.lit(_UNIT_MS[unit])


def epoch_to_timestamp(c: str | Column, unit: str = "ms") -> Column:
    """Epoch number -> UTC timestamp; junk values convert as plain numbers."""
    c = col_of(c)
    return F.timestamp_seconds(c) if unit == "s" else F.timestamp_millis(c)


def timestamp_to_ms(c: str | Column) -> Column:
    return F.unix_millis(col_of(c))


def timestamp_to_micros(c: str | Column) -> Column:
    return F.unix_micros(col_of(c))


def processing_time() -> Column:
    """Wall clock at processing; one value per batch or micro-batch."""
    return F.current_timestamp()


def time_bucket(c: str | Column, pattern: str = "yyyy-MM-dd HH-mm") -> Column:
    """Format a timestamp as a folder-style bucket name (UTC session zone)."""
    return F.date_format(col_of(c), pattern)


def with_time_columns(df, epoch_col: str = "ts", unit: str = "ms",
                      et: str = "et", pt: str | None = "pt"):
    """Add an event-time timestamp column and, optionally, a processing-time column."""
    cols = {et: epoch_to_timestamp(epoch_col, unit)}
    if pt:
        cols[pt] = processing_time()
    return df.withColumns(cols)

"""Entry points for a caller's own logic: scalar, table, aggregate, window and keyed functions.

Built-in column expressions are preferred everywhere; these run Python only
where a caller's logic cannot be written with them, always through Arrow
batches (pandas), never row by row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.windows import _bounds, _us, time_micros


def udf_scalar(fn: Callable[..., pd.Series], return_type: str) -> Callable[..., Column]:
    """Wrap a vectorized function (pandas Series in, Series out) as a column function."""
    return F.pandas_udf(fn, return_type)


def udtf_flat_map(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """One input row to any number of output rows, applied to Arrow batches per partition."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            yield fn(pdf)
    return df.mapInPandas(run, schema)


def udaf_window(df: DataFrame, time_col: str, size, keys: Sequence[str], value: str,
                fn: Callable[[pd.Series], object], return_type: str, out: str = "value",
                kind: str = "epoch_ms") -> DataFrame:
    """A caller's aggregate (Series -> scalar) per key and tumbling window."""
    def aggregate(s: pd.Series) -> float:
        return fn(s)

    agg = F.pandas_udf(aggregate, return_type)
    size_us = _us(size)
    d = time_micros(df, time_col, kind)
    g = d.groupBy(*keys, (F.col("_t") - F.pmod(F.col("_t"), F.lit(size_us))).alias("_ws")).agg(
        agg(F.col(value)).alias(out))
    return g.select(*keys, *_bounds(F.col("_ws"), size_us), out)


def process_window(df: DataFrame, time_col: str, size, keys: Sequence[str],
                   fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str,
                   kind: str = "epoch_ms") -> DataFrame:
    """A caller's function over all rows of one key and window, with the window bounds.

    The pandas frame passed to `fn` has the rows plus window_start and
    window_end. Pre-aggregate with built-ins first where the function only
    needs aggregates; this form holds a whole window group in one task.
    """
    size_us = _us(size)
    d = time_micros(df, time_col, kind)
    start = F.col("_t") - F.pmod(F.col("_t"), F.lit(size_us))
    d = d.withColumns({"window_start": F.timestamp_micros(start),
                       "window_end": F.timestamp_micros(start + F.lit(size_us))}).drop("_t")
    return d.groupBy(*keys, "window_start").applyInPandas(fn, schema)


def process_keyed(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  step: Callable[[object, dict], tuple[object, list[dict]]],
                  schema: str, initial: Callable[[], object] = lambda: None) -> DataFrame:
    """A caller's keyed fold in `order`: step(state, row) -> (state, output rows).

    Rows are hash-partitioned by key and sorted within partitions, and the
    fold walks each key's run with its state, batch by batch, so a key is
    never collected into memory at once. An arbitrary fold is sequential per
    key; associative ones should use operators.scan instead, which also
    splits hot keys.
    """
    keys, order = list(keys), list(order)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, state = None, None
        for pdf in batches:
            out: list[dict] = []
            for row in pdf.to_dict("records"):
                k = tuple(row[c] for c in keys)
                if k != last:
                    last, state = k, initial()
                state, emitted = step(state, row)
                out.extend(emitted)
            yield pd.DataFrame(out) if out else pd.DataFrame(columns=[f.split()[0] for f in schema.split(",")])

    return df.repartition(*keys).sortWithinPartitions(*keys, *order).mapInPandas(run, schema)


def process_keyed_stream(stream: DataFrame, keys: Sequence[str],
                         fn: Callable, output_schema: str, state_schema: str,
                         mode: str = "append", timeout: str = "NoTimeout") -> DataFrame:
    """Streaming keyed function with state kept in the state store between micro-batches.

    `fn(key, pdf_iter, state)` follows applyInPandasWithState.
    """
    return stream.groupBy(*keys).applyInPandasWithState(fn, output_schema, state_schema, mode, timeout)


def sink_custom(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                trigger: dict | None = None):
    """Start a stream whose every micro-batch goes to a caller's function with its batch id."""
    return (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(fn)
            .trigger(**(trigger or {"availableNow": True})).start())

"""Keyed state across micro-batches for ordered per-key folds.

Each micro-batch delivers a key's new rows, possibly as several unsorted
Arrow chunks. The helper gathers them, sorts by the order columns and runs a
vectorized step that starts from the key's stored state and returns the
output rows and the new state. Order values must increase across batches
(arrival order does). State lives in the state store and is checkpointed
with the query's progress, so a restart resumes where it stopped.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

Step = Callable[[pd.DataFrame, dict | None], tuple[pd.DataFrame, dict]]


def ordered_state(stream: DataFrame, keys: Sequence[str], order: Sequence[str], step: Step,
                  output_schema: str) -> DataFrame:
    """Apply `step(sorted_rows, state) -> (output_rows, state)` per key and micro-batch.

    The state is a small JSON-serializable dict (e.g. a running sum, the
    last value, the top k), stored as one string per key.
    """
    keys, order = list(keys), list(order)

    def fn(key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(chunks), ignore_index=True).sort_values(order, kind="stable")
        prior = json.loads(state.get[0]) if state.exists else None
        out, new = step(rows, prior)
        state.update((json.dumps(new),))
        for i, k in enumerate(keys):
            if k not in out.columns:
                out.insert(i, k, key[i])
        yield out

    return stream.groupBy(*keys).applyInPandasWithState(
        fn, output_schema, "state string", "append", GroupStateTimeout.NoTimeout)


def running_sum_step(value: str, out: str, carry: Sequence[str]) -> Step:
    """Running sum of `value` in order, continuing from the stored sum."""
    def step(rows: pd.DataFrame, state: dict | None):
        start = (state or {}).get("sum", 0)
        sums = start + np.cumsum(rows[value].astype("int64").to_numpy())
        res = rows[list(carry)].copy()
        res[out] = sums
        return res, {"sum": int(sums[-1]) if len(sums) else start}
    return step


def alert_step(value: str, threshold: int, carry: Sequence[str]) -> Step:
    """prev value and alert (this and previous value above threshold), continuing across batches."""
    def step(rows: pd.DataFrame, state: dict | None):
        vals = rows[value].astype("int64").to_numpy()
        prev = np.empty(len(vals), dtype=object)
        if len(vals):
            prev[0] = (state or {}).get("last")
            prev[1:] = vals[:-1]
        res = rows[list(carry)].copy()
        res["prev_vc"] = pd.array(prev, dtype="Int64")
        res["alert"] = [(p is not None and not pd.isna(p) and p > threshold and v > threshold)
                        for p, v in zip(prev, vals)]
        return res, {"last": int(vals[-1]) if len(vals) else (state or {}).get("last")}
    return step


def top_k_step(value: str, k: int, out: str, carry: Sequence[str]) -> Step:
    """The k largest values so far, descending, duplicates kept, continuing across batches."""
    def step(rows: pd.DataFrame, state: dict | None):
        top = list((state or {}).get("top", []))
        trace = []
        for v in rows[value].astype("int64").tolist():
            if len(top) < k or v > top[-1]:
                top = sorted([*top, v], reverse=True)[:k]
            trace.append(list(top))
        res = rows[list(carry)].copy()
        res[out] = trace
        return res, {"top": top}
    return step


def count_window_step(value: str, n: int, slide: int, full_only: bool, row_id: str) -> Step:
    """Count windows over a key's rows in order: every `slide` rows, the sum of up to the last n.

    With full_only, windows fire only once n rows exist (rows n, n + slide, ...); tumbling count
    windows are slide = n with full_only. Output: row_no, the firing row's id, vc_sum.
    """
    def step(rows: pd.DataFrame, state: dict | None):
        pos = (state or {}).get("pos", 0)
        last = list((state or {}).get("last", []))
        out = []
        for rid, v in zip(rows[row_id].tolist(), rows[value].astype("int64").tolist()):
            pos += 1
            last = [*last, v][-n:]
            fires = (pos >= n and (pos - n) % slide == 0) if full_only else pos % slide == 0
            if fires:
                out.append((pos, rid, sum(last)))
        res = pd.DataFrame(out, columns=["row_no", row_id, "vc_sum"])
        return res, {"pos": pos, "last": last}
    return step


def ttl_sum_step(value: str, ts: str, ttl_ms: int, out: str, carry: Sequence[str]) -> Step:
    """Running sum that restarts when a row's time is ttl_ms or more after the previous row's."""
    def step(rows: pd.DataFrame, state: dict | None):
        total = (state or {}).get("sum", 0)
        last = (state or {}).get("last_ts")
        sums = []
        for v, t in zip(rows[value].astype("int64").tolist(), rows[ts].astype("int64").tolist()):
            if last is None or t >= last + ttl_ms:
                total = 0
            total += v
            last = t
            sums.append(total)
        res = rows[list(carry)].copy()
        res[out] = sums
        return res, {"sum": total, "last_ts": last}
    return step


def distinct_step(value: str, out: str, carry: Sequence[str]) -> Step:
    """Ascending distinct values so far, kept as a set in state."""
    def step(rows: pd.DataFrame, state: dict | None):
        seen = set((state or {}).get("seen", []))
        trace = []
        for v in rows[value].astype("int64").tolist():
            seen.add(v)
            trace.append(sorted(seen))
        res = rows[list(carry)].copy()
        res[out] = trace
        return res, {"seen": sorted(seen)}
    return step

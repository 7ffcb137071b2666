"""Skew-safe ordered scans: running aggregates and lags per key.

A window function partitioned by key sends every row of a key to one task,
so one hot key (a busy sensor, the `guest` user, a shared leaderboard) makes
one task hold a large share of the data. The helpers here compute the same
results in two levels instead:

1. rows are cut into blocks, contiguous ranges of the order (e.g. 10 ms of
   arrival time), and each (key, block) is scanned locally by a window;
2. one row per (key, block) carries the block's total; a window over that
   small table gives each block the total of all earlier blocks;
3. the offsets are joined back on (key, block) and combined with the local
   values.

Every task then holds at most one block of one key. The block table has one
row per non-empty (key, block) and its window per key has one row per block,
which is bounded by the time span over the block grain, not by the data
volume. Keys must be non-null (callers drop or map null keys first).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.session import cut_lineage

BLK = "_blk"

_LOCAL = {
    "sum": F.sum,
    "count": F.count,
    "max": F.max,
    "min": F.min,
}
# How block totals combine over earlier blocks, and with a local value.
_ACROSS = {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}


def _combine(op: str, local: Column, offset: Column) -> Column:
    if op in ("sum", "count"):
        return F.coalesce(local + offset, local, offset)
    if op == "max":
        return F.greatest(local, offset)
    return F.least(local, offset)


def time_block(ts: str | Column, grain_ms: int = 10) -> Column:
    """Block number of a timestamp: floor(micros / grain). Monotone in ts."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(grain_ms * 1000)).cast("bigint")


def int_block(c: str | Column, grain: int) -> Column:
    """Block number of an integral order column: floor(c / grain)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.floor(c / F.lit(grain)).cast("bigint")


def with_range_blocks(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add `_blk`, blocks of about equal size cut from (keys, order) by sampling.

    For orders without a natural grain, such as scores that many rows share:
    later order columns cut ties. The result is written once, so that the
    blocks stay the same however often it is read.
    """
    return cut_lineage(df.repartitionByRange(*keys, *order).withColumn(BLK, F.spark_partition_id().cast("bigint")))


HOT_ROWS_CONF = "eventide.scan.hotRows"
BLOCK_ROWS_CONF = "eventide.scan.blockRows"
DEFAULT_HOT_ROWS = 1_000_000
DEFAULT_BLOCK_ROWS = 100_000
MAX_BLOCKS = 256


class HotKeyBlocks:
    """Blocks that split only busy keys, sized by the key's own row count.

    Keys with more than `hot_rows` rows are cut into blocks of about
    `block_rows` rows at approximate percentiles of the order column, so a few
    junk values far away don't matter. A key gets MAX_BLOCKS blocks at most,
    which keeps finding a row's block cheap; the blocks of still larger keys
    grow. Every other key is one block, so its rows are scanned in a single
    task and the block table has one row for it. At most total_rows / hot_rows
    keys can be busy, which bounds the broadcast list. Blocks are ranges of
    the order, so they are monotone in it as the scans require. A stream
    without keys is cut into equal ranges of at least `grain` order units.

    `order` is the first order column: a timestamp (micros are used) or an
    integral column. Thresholds default to the session settings
    eventide.scan.hotRows (1,000,000) and eventide.scan.blockRows (100,000).

    Finding busy keys reads the scanned rows once or twice more. Where those
    are costly to make, `sizes` names rows to measure instead: any with the
    keys and the order column, and at least as many of each key.
    """

    def __init__(self, order: str, grain: int, hot_rows: int | None = None,
                 timestamp: bool = True, block_rows: int | None = None, sizes: DataFrame | None = None):
        self.order, self.grain, self.timestamp = order, grain, timestamp
        self.hot_rows, self.block_rows, self.sizes = hot_rows, block_rows, sizes
        # Set by apply(): whether any key (or the whole stream) was split.
        self.split = True

    def position(self) -> Column:
        c = F.col(self.order)
        return F.unix_micros(c) if self.timestamp else c

    def _limits(self, spark) -> tuple[int, int]:
        hot = self.hot_rows or int(spark.conf.get(HOT_ROWS_CONF, str(DEFAULT_HOT_ROWS)))
        rows = self.block_rows or int(spark.conf.get(BLOCK_ROWS_CONF, str(DEFAULT_BLOCK_ROWS)))
        return hot, max(1, rows)

    def apply(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        keys = list(keys)
        hot_rows, rows = self._limits(df.sparkSession)
        pos = self.position()
        if not keys:
            # One ordered stream: its span and size are three numbers.
            lo, hi, n = df.agg(F.min(pos), F.max(pos), F.count(F.lit(1))).first()
            self.split = bool(n) and n > hot_rows
            if not self.split or lo is None:
                return df.withColumn(BLK, F.lit(0).cast("bigint"))
            width = max(self.grain, -(-(hi - lo + 1) // -(-n // rows)))
            return df.withColumn(BLK, F.floor((pos - F.lit(lo)) / F.lit(width)).cast("bigint"))
        sizes = df if self.sizes is None else self.sizes
        hot = sizes.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > hot_rows)
        most = hot.agg(F.max("_n")).first()[0]
        self.split = bool(most)
        if not self.split:
            return df.withColumn(BLK, F.lit(0).cast("bigint"))
        pieces = min(MAX_BLOCKS, -(-most // rows))
        shares = F.array(*[F.lit(i / pieces) for i in range(1, max(2, pieces))])
        cuts = cut_lineage(sizes.join(F.broadcast(hot.drop("_n")), on=keys, how="left_semi").groupBy(*keys)
                           .agg(F.array_distinct(F.percentile_approx(pos, shares, F.lit(20 * MAX_BLOCKS))).alias("_cuts")))
        d = df.join(F.broadcast(cuts), on=keys, how="left")
        blk = F.coalesce(F.size(F.filter("_cuts", lambda c: c < pos)), F.lit(0))
        return d.withColumn(BLK, F.greatest(blk, F.lit(0)).cast("bigint")).drop("_cuts")


def _was_split(block: Column | HotKeyBlocks) -> bool:
    return not isinstance(block, HotKeyBlocks) or block.split


def with_block(df: DataFrame, keys: Sequence[str], block: Column | HotKeyBlocks) -> DataFrame:
    """Add the block column `_blk` from a fixed expression or a HotKeyBlocks rule."""
    if isinstance(block, HotKeyBlocks):
        return block.apply(df, keys)
    return df.withColumn(BLK, block)


def _order_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(o) if isinstance(o, str) else o for o in order]


def running(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
            block: Column | HotKeyBlocks, aggs: dict[str, tuple[str, Column]],
            peers: bool = False, keep_block: bool = False, earlier: bool = False) -> DataFrame:
    """Add running aggregates per key in `order`, computed in two levels.

    aggs maps an output name to (op, column) with op in sum/count/max/min.
    With peers=False the frame is ROWS up to the current row, so `order` must
    be a total order within a key for a deterministic result; with peers=True
    rows equal in `order` share their value (RANGE frame). With earlier=True the
    frame ends before the current row, so the max of a struct that starts with
    the order columns is the row just before. `block` must be
    non-decreasing in `order` and constant among peers.
    """
    keys = list(keys)
    part = [*keys, BLK]
    d = with_block(df, keys, block)
    w = Window.partitionBy(*part).orderBy(*_order_cols(order))
    w = (w.rangeBetween(Window.unboundedPreceding, Window.currentRow) if peers
         else w.rowsBetween(Window.unboundedPreceding, -1 if earlier else Window.currentRow))
    if not _was_split(block):
        # No key is busy: one block per key, and the local scan is the answer.
        out = d.select("*", *[_LOCAL[op](c).over(w).alias(n) for n, (op, c) in aggs.items()])
        return out if keep_block else out.drop(BLK)
    local = d.select("*", *[_LOCAL[op](c).over(w).alias(f"_l_{n}")
                            for n, (op, c) in aggs.items()])
    # Block totals: a map-side partial aggregate of the input, then a small
    # shuffle of one row per (key, block).
    totals = d.groupBy(*part).agg(*[_LOCAL[op](c).alias(f"_t_{n}")
                                    for n, (op, c) in aggs.items()])
    wb = (Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0)))
    wb = wb.orderBy(BLK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*part, *[_ACROSS[op](F.col(f"_t_{n}")).over(wb).alias(f"_o_{n}")
                                     for n, (op, _c) in aggs.items()])
    joined = local.join(offsets, on=part, how="left")
    out = joined.withColumns({n: _combine(op, F.col(f"_l_{n}"), F.col(f"_o_{n}"))
                              for n, (op, _c) in aggs.items()})
    drop = [f"_l_{n}" for n in aggs] + [f"_o_{n}" for n in aggs]
    if not keep_block:
        drop.append(BLK)
    return out.drop(*drop)


def row_numbers(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                block: Column, name: str = "rn", keep_block: bool = False) -> DataFrame:
    """1-based position of each row within its key in `order` (a total order)."""
    return running(df, keys, order, block, {name: ("count", F.lit(1))}, keep_block=keep_block)


def lag_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                 block: Column, k: int, cols: dict[str, str],
                 rn: str = "rn", aggs: dict[str, tuple[str, Column]] | None = None) -> DataFrame:
    """Attach the values of the row k places earlier in the same key (null if none).

    Also adds `rn`, the 1-based position within the key, and any running
    `aggs` (as in `running`), computed in the same scan; `cols` may name
    those running columns, e.g. to lag a running sum. Rows take the lag
    from a window inside their block; only the first k rows of each block
    look further back, through a join against the last k rows of every
    block. Both sides of that join hold at most k rows per (key, block), so
    the big table is never shuffled by position.
    """
    keys = list(keys)
    part = [*keys, BLK]
    d = running(df, keys, order, block, {rn: ("count", F.lit(1)), **(aggs or {})}, keep_block=True)
    w = Window.partitionBy(*part).orderBy(*_order_cols(order))
    if not _was_split(block):
        # One block per key: the window lag is already exact.
        return d.withColumns({dst: F.lag(F.col(src), k).over(w) for src, dst in cols.items()}).drop(BLK)
    d = d.withColumn("_lp", F.row_number().over(w))
    d = d.withColumn("_bn", F.count(F.lit(1)).over(Window.partitionBy(*part)))
    d = d.withColumns({dst: F.lag(F.col(src), k).over(w) for src, dst in cols.items()})
    # The rows feed three branches (body, heads, tails): materialize them once.
    d = cut_lineage(d)
    body = d.where(F.col("_lp") > k)
    heads = d.where(F.col("_lp") <= k).drop(*cols.values())
    tails = d.where(F.col("_lp") > F.col("_bn") - k).select(
        *keys, (F.col(rn) + F.lit(k)).alias(rn),
        *[F.col(src).alias(dst) for src, dst in cols.items()])
    fixed = heads.join(tails, on=[*keys, rn], how="left")
    return body.unionByName(fixed).drop("_lp", "_bn", BLK)


def trailing_range_sums(df: DataFrame, keys: Sequence[str], ts: str, width: int,
                        aggs: dict[str, tuple[str, Column]], grain: int = 10) -> DataFrame:
    """Per row with time t, sums or counts over the key's rows with t - width <= time <= t.

    Each row enters at its time with +v and leaves at time + width + 1 with -v;
    a running sum over these events (peers share) is the frame's total. This
    is one two-level scan, so the cost stays linear however dense a key is.
    aggs maps an output name to ('sum' | 'count', column).
    """
    keys = list(keys)
    vals = {n: (F.when(c.isNotNull(), F.lit(1)) if op == "count" else c).cast("bigint")
            for n, (op, c) in aggs.items()}
    # Each row becomes an enter event and a leave event (one pass, no union);
    # leave events keep only the key so the shuffle stays narrow.
    d = df.withColumn("_row", F.explode(F.array(F.lit(True), F.lit(False))))
    enter = F.col("_row")
    ev = d.select(*keys, *[F.when(enter, F.col(c)).alias(c) for c in df.columns if c not in keys],
                  "_row",
                  F.when(enter, F.col(ts)).otherwise(F.col(ts) + F.lit(width + 1)).alias("_et"),
                  *[F.when(enter, v).otherwise(-v).alias(f"_v_{n}") for n, v in vals.items()])
    out = running(ev, keys, ["_et"], HotKeyBlocks("_et", grain, timestamp=False),
                  {n: ("sum", F.col(f"_v_{n}")) for n in aggs}, peers=True)
    out = out.where(F.col("_row"))
    return out.withColumns({n: F.coalesce(F.col(n), F.lit(0)).cast("bigint") for n in aggs}).drop(
        "_et", "_row", *[f"_v_{n}" for n in aggs])


def trailing_range_extrema(df: DataFrame, keys: Sequence[str], ts: str, width: int, value: str,
                           row_id: str, max_name: str = "max_value",
                           min_name: str = "min_value") -> DataFrame:
    """Max and min of `value` over the key's rows with t - width <= time <= t, in linear time.

    Rows are grouped in panes of `width`. For a row at t in pane p the frame
    is the rows of pane p up to t (a running max/min in time order) plus the
    rows of pane p - 1 from t - width on (a running max/min in reverse time
    order, read at a probe placed at t - width). Pane p - 1 is copied into
    pane p's partition and the probes are copies of the rows, so the windows
    are partitioned by (key, pane) and only use incremental frames; the two
    halves of each row meet in an aggregate on (key, pane, row id) that needs
    no further shuffle. `row_id` must identify rows.
    """
    keys = list(keys)
    cols = df.columns
    v = F.col(value)
    base = df.withColumn("_pane", F.floor(F.col(ts) / F.lit(width)).cast("bigint"))
    # Each row appears as itself (kind 0), as a copy in the next pane (1) and
    # as a probe at t - width (2): one pass over the input, no union.
    u = base.withColumn("_kind", F.explode(F.array(F.lit(0), F.lit(1), F.lit(2))))
    u = u.withColumns({
        "_pane": F.col("_pane") + F.when(F.col("_kind") == 1, F.lit(1)).otherwise(F.lit(0)),
        "_o": F.col(ts) - F.when(F.col("_kind") == 2, F.lit(width)).otherwise(F.lit(0)),
    })
    part = [*keys, "_pane"]
    up = (Window.partitionBy(*part).orderBy(F.col("_o"))
          .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    down = (Window.partitionBy(*part).orderBy(F.col("_o").desc())
            .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    is_own, is_halo, is_probe = F.col("_kind") == 0, F.col("_kind") == 1, F.col("_kind") == 2
    u = u.select("*",
                 F.max(F.when(is_own, v)).over(up).alias("_amax"),
                 F.min(F.when(is_own, v)).over(up).alias("_amin"),
                 F.max(F.when(is_halo, v)).over(down).alias("_bmax"),
                 F.min(F.when(is_halo, v)).over(down).alias("_bmin"))
    g = u.where(~is_halo).groupBy(*part, row_id).agg(
        F.first(F.when(is_own, F.struct(*[F.col(c) for c in cols])), ignorenulls=True).alias("_row"),
        F.max(F.when(is_own, F.col("_amax"))).alias("_amax"),
        F.min(F.when(is_own, F.col("_amin"))).alias("_amin"),
        F.max(F.when(is_probe, F.col("_bmax"))).alias("_bmax"),
        F.min(F.when(is_probe, F.col("_bmin"))).alias("_bmin"))
    return g.select(*[F.col(f"_row.{c}").alias(c) for c in cols],
                    F.greatest("_amax", "_bmax").alias(max_name),
                    F.least("_amin", "_bmin").alias(min_name))

"""Replaying a key-value command log into final state, for all keys at once.

The log holds commands on strings, counters, lists, sets, sorted sets and
hashes, in `seq` order. Instead of applying commands one at a time, each
structure is reduced with aggregates: the last command that fixes a value
regardless of history (a set, a delete, a reset) is found per key or member,
and only the commands after it are folded, which for these structures is a
sum, a concatenation or a first-match. Lists use prefix sums of their head
and tail pointers (see replay_lists). All steps are grouped aggregates and
equi-joins on the key, so a busy key is combined map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.functions.text import INTEGER
from eventide.operators.scan import BLK, HotKeyBlocks, running, with_block
from eventide.session import cut_lineage

# Finest block width in seq positions; busy keys get blocks of about
# eventide.scan.blockRows commands.
SEQ_BLOCK = 1


def commands(log: DataFrame, prefix: str) -> DataFrame:
    """Commands on keys with `prefix`, one row per seq, with upper-cased `op`.

    The replays read these commands in several branches (per key, per
    member, key lists), so they are materialized once.
    """
    d = log.where(F.col("key").startswith(prefix)).dropDuplicates(["seq"])
    return cut_lineage(d.withColumn("op", F.upper(F.col("cmd"))))


def amount(c: str | Column) -> Column:
    """A strict integer amount (optional sign and digits, in bigint range), else null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(INTEGER), c.try_cast("bigint"))


def last_per(df: DataFrame, keys: Sequence[str], pred: Column, fields: Sequence[str],
             name: str) -> DataFrame:
    """Per key, the fields of the row with the greatest seq among rows matching `pred`."""
    return (df.where(pred).groupBy(*keys)
            .agg(F.max_by(F.struct(F.col("seq"), *[F.col(f) for f in fields]), F.col("seq")).alias(name)))


def concat_in_order(seq: str, value: str) -> Column:
    """Aggregate: the values concatenated in seq order (nulls skipped)."""
    items = F.sort_array(F.collect_list(F.when(F.col(value).isNotNull(),
                                               F.struct(F.col(seq).alias("s"), F.col(value).alias("v")))))
    return F.array_join(F.transform(items, lambda x: x["v"]), "")


def insert_groups(entries: DataFrame) -> DataFrame:
    """`entries` (group_no, key, ...) with `inserted`: whether the group was stored, all of it or nothing.

    Groups apply by rising number; one is stored if none of its keys is yet.
    Groups that don't meet are decided together: in each round, those that come
    first for all of their keys are stored, and others with one of these keys
    are refused. There are as many rounds as the longest chain of stored
    groups of which each waits for the refusal of one between.
    """
    entries = cut_lineage(entries)
    left, stored = entries.select("group_no", "key"), None
    while not left.isEmpty():
        first = left.groupBy("key").agg(F.min("group_no").alias("first"))
        marked = left.join(first, "key").withColumn("is_first", F.col("first") == F.col("group_no"))
        wins = cut_lineage(marked.groupBy("group_no").agg(F.min("is_first").alias("wins")).where("wins").select("group_no"))
        taken = left.join(wins, "group_no", "left_semi").select("key")
        decided = left.join(taken, "key", "left_semi").select("group_no").distinct()
        left = cut_lineage(left.join(decided, "group_no", "left_anti"))
        stored = wins if stored is None else stored.unionByName(wins)
    if stored is None:
        return entries.withColumn("inserted", F.lit(False))
    return entries.join(stored.withColumn("inserted", F.lit(True)), "group_no", "left").withColumn("inserted", F.coalesce("inserted", F.lit(False)))


def _sum_and_floor(d: DataFrame, key: str, block: Column) -> DataFrame:
    """Add _s, the prefix sum of _d in seq order, and _m, the least prefix sum before each row.

    One two-level scan carries both: per block the total of _d and the least
    local prefix sum before a row; across blocks the offset (earlier totals)
    and the least value reached in earlier blocks.
    """
    part = [key, BLK]
    d = with_block(d, [key], block)
    w = Window.partitionBy(*part).orderBy("seq")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = cut_lineage(d.withColumn("_ls", F.sum(F.col("_d").cast("bigint")).over(run))
                        .withColumn("_lm", F.min(F.col("_ls") - F.col("_d")).over(run)))
    totals = local.groupBy(*part).agg(F.sum(F.col("_d").cast("bigint")).alias("_t"),
                                      F.min(F.col("_ls") - F.col("_d")).alias("_low"))
    prior = Window.partitionBy(key).orderBy(BLK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (totals.withColumn("_o", F.coalesce(F.sum("_t").over(prior), F.lit(0).cast("bigint")))
               .withColumn("_pm", F.min(F.col("_o") + F.col("_low")).over(prior))
               .select(*part, "_o", "_pm"))
    j = local.join(offsets, part, "left")
    return (j.withColumn("_s", F.col("_o") + F.col("_ls"))
            .withColumn("_m", F.least(F.col("_pm"), F.col("_o") + F.col("_lm")))
            .drop("_ls", "_lm", "_o", "_pm", BLK))


def replay_lists(cmds: DataFrame, key: str = "key") -> DataFrame:
    """Final (key, pos, value) items of deques built by LPUSH/RPUSH/LPOP/RPOP.

    With d = +1 for a push and -1 for a pop, the list size after each command
    is the clamped walk size_i = max(0, size_(i-1) + d_i), whose closed form is
    S_i - min(0, min_(k<=i) S_k) for the prefix sums S. A pop is effective when
    the size before it is positive. The head pointer moves down on LPUSH and
    up on an effective LPOP; the tail moves up on RPUSH and down on an
    effective RPOP; each push lands at the new pointer. The items left are the
    latest pushes at positions between the final head and tail. All prefix
    quantities are two-level block scans in seq order.
    """
    op = F.col("op")
    push = op.isin("LPUSH", "RPUSH") & F.col("value").isNotNull()
    pop = op.isin("LPOP", "RPOP")
    d = cmds.where(push | pop).withColumn("_d", F.when(push, F.lit(1)).otherwise(F.lit(-1)))
    block = HotKeyBlocks("seq", SEQ_BLOCK, timestamp=False)
    d = _sum_and_floor(d, key, block)
    size_before = F.col("_s") - F.col("_d") - F.least(F.col("_m"), F.lit(0))
    eff_pop = pop & (size_before > 0)
    dh = (F.when(op == "LPUSH", F.lit(-1)).when((op == "LPOP") & eff_pop, F.lit(1)).otherwise(F.lit(0)))
    dt = (F.when(op == "RPUSH", F.lit(1)).when((op == "RPOP") & eff_pop, F.lit(-1)).otherwise(F.lit(0)))
    d = d.withColumns({"_dh": dh.cast("bigint"), "_dt": dt.cast("bigint")})
    d = running(d, [key], ["seq"], block, {"_h": ("sum", F.col("_dh")), "_t": ("sum", F.col("_dt"))})
    d = cut_lineage(d.withColumn("_t", F.col("_t") - F.lit(1)))
    ends = d.groupBy(key).agg(F.max_by(F.struct("_h", "_t"), "seq").alias("_end"))
    pushes = (d.where(push)
              .withColumn("pos", F.when(op == "LPUSH", F.col("_h")).otherwise(F.col("_t")))
              .groupBy(key, "pos").agg(F.max_by("value", "seq").alias("value")))
    live = pushes.join(ends, key).where(F.col("pos").between(F.col("_end._h"), F.col("_end._t")))
    return live.select(key, "pos", "value")

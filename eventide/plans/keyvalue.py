"""Final state of every key after replaying `kv_commands`.

Key prefixes give the structure: `cfg:` strings, `cnt:` counters, `queue:`
lists, `tags:` sets, `board:` sorted sets, `prof:` hashes. Commands are
case-insensitive; log rows repeated with the same seq are one command.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.operators import keyed, scan
from eventide.session import cut_lineage
from eventide.sources.tables import read_table

AS_OF = dt.datetime(2026, 6, 1, 10, 0, 0, tzinfo=dt.timezone.utc)
BASE_SET = "tags:00:0"


def log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kv_commands")


# --- counters --------------------------------------------------------------------------

def kv_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net value of each counter since its last DEL; null when deleted or never set."""
    c = keyed.commands(log(spark, data_dir), "cnt:")
    op = F.col("op")
    delta = (F.when(op == "INCR", F.lit(1).cast("bigint"))
             .when(op == "DECR", F.lit(-1).cast("bigint"))
             .when(op == "INCRBY", keyed.amount("value"))
             .when(op == "DECRBY", -keyed.amount("value")))
    c = c.withColumn("_delta", delta)
    last_del = c.groupBy("key").agg(F.max(F.when(op == "DEL", F.col("seq"))).alias("_del"))
    after = F.col("_del").isNull() | (F.col("seq") > F.col("_del"))
    return (c.join(last_del, "key").groupBy("key")
            .agg(F.sum(F.when(after, F.col("_delta"))).alias("value")))


KV_COUNTERS_SQL = """
WITH c AS (SELECT * FROM (SELECT *, upper(cmd) AS op, row_number() OVER (PARTITION BY seq) AS _r
                          FROM kv_commands WHERE key LIKE 'cnt:%') WHERE _r = 1),
d AS (SELECT *, CASE WHEN op = 'INCR' THEN 1 WHEN op = 'DECR' THEN -1
                     WHEN op = 'INCRBY' AND regexp_matches(value, '^[+-]?[0-9]+$') THEN TRY_CAST(value AS BIGINT)
                     WHEN op = 'DECRBY' AND regexp_matches(value, '^[+-]?[0-9]+$') THEN -TRY_CAST(value AS BIGINT)
                END AS delta,
                max(CASE WHEN op = 'DEL' THEN seq END) OVER (PARTITION BY key) AS last_del FROM c)
SELECT key, CAST(sum(CASE WHEN last_del IS NULL OR seq > last_del THEN delta END) AS BIGINT) AS value
FROM d GROUP BY key
"""


# --- strings ---------------------------------------------------------------------------

def _expiry():
    """Expiry time of the last unconditional write `_w` when it was a SETEX."""
    return F.when(F.col("_w.op") == "SETEX", F.col("_w.ts") + F.make_dt_interval(secs=F.col("_w.ttl_s")))


def _last_writes_and_edits(c: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per key the last unconditional write W, and every APPEND and SETNX after it.

    Edits carry W as `_w`; `_p2`, whether W no longer holds at their time; and
    `_c`, the key's first edit of that kind, which creates the key again.
    """
    op = F.col("op")
    has_val = F.col("value").isNotNull()
    uncond = (op.isin("SET", "GETSET") & has_val) | \
        ((op == "SETEX") & has_val & F.col("ttl_s").isNotNull()) | (op == "DEL")
    w = keyed.last_per(c, ["key"], uncond, ["op", "value", "ts", "ttl_s"], "_w")
    c = c.join(w, "key", "left").where(F.col("_w").isNull() | (F.col("seq") > F.col("_w.seq")))
    c = c.withColumn("_exp", _expiry())
    edit = op.isin("APPEND", "SETNX") & has_val
    c = c.where(edit)
    # Phase 2: the key is absent (no W, W is DEL, or W has expired at the command's time).
    absent_from_start = F.col("_w").isNull() | (F.col("_w.op") == "DEL")
    in_p2 = absent_from_start | (F.col("_exp").isNotNull() & (F.col("ts") >= F.col("_exp")))
    c = c.withColumn("_p2", in_p2)
    first_p2 = c.where(F.col("_p2")).groupBy("key").agg(
        F.min_by(F.struct("seq", "op", "value"), "seq").alias("_c"))
    return w, c.join(first_p2, "key", "left")


def string_values(spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """(key, value, expires_at) of every cfg: key at `as_of`.

    The last unconditional write W (SET, GETSET, SETEX with a value, or DEL)
    fixes the state. If W is SETEX, the key expires at W.ts + ttl; commands
    before that only append. From the expiry on (or after a DEL, or with no
    W) the key is absent: the first SETNX or APPEND creates it again without
    expiry and later APPENDs extend it.
    """
    c = keyed.commands(log(spark, data_dir), "cfg:").where(F.col("ts") <= F.lit(as_of))
    keys = c.select("key").distinct()
    w, c = _last_writes_and_edits(c)
    op = F.col("op")
    appends_p1 = (op == "APPEND") & ~F.col("_p2")
    appends_p2 = (op == "APPEND") & F.col("_p2") & (F.col("seq") > F.col("_c.seq"))
    c = c.withColumns({"_a1": F.when(appends_p1, F.col("value")),
                       "_a2": F.when(appends_p2, F.col("value"))})
    agg = c.groupBy("key").agg(keyed.concat_in_order("seq", "_a1").alias("_app1"),
                               keyed.concat_in_order("seq", "_a2").alias("_app2"),
                               F.first("_c", ignorenulls=True).alias("_c"))
    s = keys.join(w, "key", "left").join(agg, "key", "left")
    exp = _expiry()
    app1 = F.coalesce(F.col("_app1"), F.lit(""))
    app2 = F.coalesce(F.col("_app2"), F.lit(""))
    created = F.col("_c").isNotNull()
    value = (F.when(created, F.concat(F.col("_c.value"), app2))
             .when(F.col("_w.op").isin("SET", "GETSET"), F.concat(F.col("_w.value"), app1))
             .when((F.col("_w.op") == "SETEX") & (exp > F.lit(as_of)), F.concat(F.col("_w.value"), app1)))
    expires = F.when(~created & (F.col("_w.op") == "SETEX") & (exp > F.lit(as_of)), exp)
    return s.select("key", value.alias("value"), expires.cast(T.TimestampType()).alias("expires_at"))


def kv_string_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value and expiry of every string key at the end of the log."""
    return string_values(spark, data_dir)


def kv_text_ops(spark: SparkSession, data_dir: str) -> DataFrame:
    """strlen (UTF-8 bytes) and the first 4 bytes of every present string key."""
    v = string_values(spark, data_dir).where(F.col("value").isNotNull())
    raw = F.encode("value", "UTF-8")
    return v.select("key", F.octet_length("value").cast("bigint").alias("strlen"),
                    F.substring(raw, 1, 4).cast("string").alias("head"))


def kv_text_overwrite(spark: SparkSession, data_dir: str, offset: int = 0) -> DataFrame:
    """Bytes of every present string key when each APPEND overwrites the text from `offset` on instead.

    A text shorter than `offset` is filled up with zero bytes. Of the overwrites
    of a key, only those longer than all later ones leave bytes: a running
    maximum from the last one back finds them, at most one per length.
    """
    c = keyed.commands(log(spark, data_dir), "cfg:").where(F.col("ts") <= F.lit(AS_OF))
    w, edits = _last_writes_and_edits(c.where("op != 'APPEND' or value != ''"))
    edits = cut_lineage(edits)
    applies = (F.col("op") == "APPEND") & F.when(F.col("_c").isNotNull(), F.col("_p2") & (F.col("seq") >= F.col("_c.seq"))).otherwise(~F.col("_p2"))
    writes = edits.where(applies).select("key", "seq", (-F.col("seq")).alias("_back"), F.encode("value", "UTF-8").alias("bytes"))
    longest = F.struct(F.octet_length("bytes").alias("size"), F.col("seq"))
    seen = scan.running(writes, ["key"], ["_back"], scan.HotKeyBlocks("_back", 1, timestamp=False), {"_m": ("max", longest)}).where("_m.seq = seq")
    empty = F.lit("").cast("binary")
    join = lambda done, write: F.concat(done, F.substring(write["bytes"], F.octet_length(done) + 1, F.octet_length(write["bytes"])))
    top = seen.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("_m.size", "bytes"))).alias("_all")).select("key", F.aggregate("_all", empty, join).alias("top"))

    created = edits.groupBy("key").agg(F.first("_c").alias("_c")).where("_c is not null")
    lives = F.col("_w.op").isin("SET", "GETSET") | ((F.col("_w.op") == "SETEX") & (_expiry() > F.lit(AS_OF)))
    base = F.when(F.col("_c.op") == "SETNX", F.col("_c.value")).when(F.col("_c").isNotNull(), "").when(lives, F.col("_w.value"))
    texts = w.join(created, "key", "full").select("key", F.encode(base, "UTF-8").alias("base")).where("base is not null").join(top, "key", "left")
    size = F.octet_length("base")
    head = F.concat(F.substring("base", 1, offset), F.encode(F.repeat(F.lit("\0"), F.greatest(F.lit(offset) - size, F.lit(0))), "UTF-8"))
    tail = F.substring(F.col("base"), F.octet_length("top") + offset + 1, size)
    value = F.when(F.col("top").isNull(), F.col("base")).otherwise(F.concat(head, "top", tail))
    return texts.select("key", value.alias("value")).withColumn("size", F.octet_length("value").cast("bigint"))


def kv_group_insert(spark: SparkSession, data_dir: str, group_size: int = 20) -> DataFrame:
    """Insert groups of keys all or nothing, in the order of their numbers.

    Writes to string keys whose seq lies in the same `group_size` numbers form a group.
    """
    c = keyed.commands(log(spark, data_dir), "cfg:").where(F.col("op").isin("SET", "SETNX", "SETEX", "GETSET") & F.col("value").isNotNull())
    entries = c.groupBy(F.floor(F.col("seq") / group_size).alias("group_no"), "key").agg(F.max_by("value", "seq").alias("value"))
    return keyed.insert_groups(entries)


def kv_first_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest value written to each cfg: key and its seq."""
    c = keyed.commands(log(spark, data_dir), "cfg:")
    writes = c.where(F.col("op").isin("SET", "SETNX", "SETEX", "GETSET", "APPEND")
                     & F.col("value").isNotNull())
    return writes.groupBy("key").agg(F.min_by("value", "seq").alias("value"),
                                     F.min("seq").alias("first_seq"))


KV_FIRST_WRITE_SQL = """
SELECT key, arg_min(value, seq) AS value, min(seq) AS first_seq FROM kv_commands
WHERE key LIKE 'cfg:%' AND upper(cmd) IN ('SET', 'SETNX', 'SETEX', 'GETSET', 'APPEND') AND value IS NOT NULL
GROUP BY key
"""


# --- lists -------------------------------------------------------------------------------

def kv_list_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final items of every queue: key, head to tail."""
    c = keyed.commands(log(spark, data_dir), "queue:")
    items = keyed.replay_lists(c)
    lists = items.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("pos", "value"))).alias("_l"))
    keys = c.select("key").distinct()
    out = keys.join(lists, "key", "left").withColumn(
        "items", F.coalesce(F.transform("_l", lambda x: x["value"]), F.array().cast("array<string>")))
    return out.select("key", "items", F.size("items").cast("bigint").alias("length"),
                      F.get("items", 0).alias("head_item"),
                      F.get("items", F.size("items") - 1).alias("tail_item"))


LIST_EDITS = ("lpop", "rpop", "rotate", "insert_before", "remove")


def kv_list_edit(spark: SparkSession, data_dir: str, edit: str = "rotate", pivot: str | None = None,
                 item: str = "job-new", match: str | None = None, n: int = 1) -> DataFrame:
    """Apply one edit to every queue list at once.

    lpop / rpop drop the head or tail; rotate moves the tail to the head (a
    list popped and pushed onto itself); insert_before puts `item` before the
    first occurrence of `pivot` (no change when absent); remove drops the
    first n occurrences of `match` from the head. Without pivot or match the
    edit uses each list's head item. Output: key, items (head to tail), length.
    """
    if edit not in LIST_EDITS:
        raise ValueError(f"edit must be one of {LIST_EDITS}")
    c = keyed.commands(log(spark, data_dir), "queue:")
    items = keyed.replay_lists(c)
    ends = items.groupBy("key").agg(F.min("pos").alias("_h"), F.max("pos").alias("_t"),
                                    F.min_by("value", "pos").alias("_head"))
    d = items.join(ends, "key")
    if edit == "lpop":
        d = d.where(F.col("pos") > F.col("_h"))
    elif edit == "rpop":
        d = d.where(F.col("pos") < F.col("_t"))
    elif edit == "rotate":
        d = d.withColumn("pos", F.when(F.col("pos") == F.col("_t"), F.col("_h") - 1)
                         .otherwise(F.col("pos")))
    else:
        target = F.lit(pivot if edit == "insert_before" else match) if (pivot or match) else F.col("_head")
        d = d.withColumn("_hit", F.col("value") == target)
        hits = d.where("_hit").groupBy("key").agg(
            F.min("pos").alias("_first"),
            F.sort_array(F.collect_list("pos")).alias("_hits"))
        d = d.join(hits, "key", "left")
        if edit == "insert_before":
            # Positions become pairs (pos, 1); the new item takes (first hit, 0).
            new = (d.where(F.col("pos") == F.col("_first"))
                   .select("key", "_first", F.lit(item).alias("value"))
                   .withColumn("pos", F.col("_first").cast("double") - F.lit(0.5)).drop("_first"))
            d = d.select("key", F.col("pos").cast("double").alias("pos"), "value").unionByName(new)
        else:
            gone = F.array_contains(F.slice(F.coalesce(F.col("_hits"), F.array().cast("array<bigint>")),
                                            1, n), F.col("pos"))
            d = d.where(~gone)
    lists = d.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("pos", "value"))).alias("_l"))
    keys = c.select("key").distinct()
    out = keys.join(lists, "key", "left").withColumn(
        "items", F.coalesce(F.transform("_l", lambda x: x["value"]), F.array().cast("array<string>")))
    return out.select("key", "items", F.size("items").cast("bigint").alias("length"))


# --- sets --------------------------------------------------------------------------------

def set_members(c: DataFrame) -> DataFrame:
    """(key, member) pairs present at the end of the set commands `c`."""
    op = F.col("op")
    last_del = c.groupBy("key").agg(F.max(F.when(op == "DEL", F.col("seq"))).alias("_del"))
    m = (c.where(op.isin("SADD", "SREM") & F.col("field").isNotNull())
         .groupBy("key", F.col("field").alias("member"))
         .agg(F.max_by("op", "seq").alias("_last"), F.max("seq").alias("_seq")))
    m = m.join(last_del, "key")
    return m.where((F.col("_last") == "SADD") & (F.col("_del").isNull() | (F.col("_seq") > F.col("_del")))) \
        .select("key", "member")


def kv_set_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members (ascending) and size of every tags: key."""
    c = keyed.commands(log(spark, data_dir), "tags:")
    keys = c.select("key").distinct()
    sets = set_members(c).groupBy("key").agg(F.sort_array(F.collect_list("member")).alias("m"))
    out = keys.join(sets, "key", "left").withColumn(
        "members", F.coalesce(F.col("m"), F.array().cast("array<string>")))
    return out.select("key", "members", F.size("members").cast("bigint").alias("size"))


_SET_SQL = """
WITH c AS (SELECT * FROM (SELECT *, upper(cmd) AS op, row_number() OVER (PARTITION BY seq) AS _r
                          FROM kv_commands WHERE key LIKE 'tags:%') WHERE _r = 1),
dl AS (SELECT key, max(CASE WHEN op = 'DEL' THEN seq END) AS ld FROM c GROUP BY key),
m AS (SELECT key, field AS member, arg_max(op, seq) AS last_op, max(seq) AS ls FROM c
      WHERE op IN ('SADD', 'SREM') AND field IS NOT NULL GROUP BY key, field),
live AS (SELECT m.key, m.member FROM m JOIN dl USING (key)
         WHERE last_op = 'SADD' AND (ld IS NULL OR ls > ld)),
sets AS (SELECT dl.key, coalesce(list_sort(list(live.member) FILTER (WHERE live.member IS NOT NULL)), []) AS members
         FROM dl LEFT JOIN live USING (key) GROUP BY dl.key)
"""

KV_SET_MEMBERS_SQL = _SET_SQL + "SELECT key, members, CAST(len(members) AS BIGINT) AS size FROM sets"


def kv_set_algebra(spark: SparkSession, data_dir: str, base: str = BASE_SET) -> DataFrame:
    """Intersection, union and difference of one base set with every other set key.

    The base set's members become one array value through a scalar
    subquery, evaluated once; the other sets stay distributed.
    """
    sets = cut_lineage(kv_set_members(spark, data_dir))
    a = sets.where(F.col("key") == base).select(F.col("members").alias("_a"))
    a_arr = F.coalesce(a.scalar(), F.array().cast("array<string>"))
    b = sets.where(F.col("key") != base)
    return b.select(
        "key",
        F.sort_array(F.array_intersect(a_arr, F.col("members"))).alias("inter"),
        F.sort_array(F.array_union(a_arr, F.col("members"))).alias("uni"),
        F.sort_array(F.array_except(a_arr, F.col("members"))).alias("diff"))


KV_SET_ALGEBRA_SQL = _SET_SQL + """,
a AS (SELECT coalesce((SELECT members FROM sets WHERE key = 'tags:00:0'), []::VARCHAR[]) AS am)
SELECT key, list_sort(list_intersect(am, members)) AS inter,
       list_sort(list_distinct(list_concat(am, members))) AS uni,
       list_sort(list_filter(am, lambda x: NOT list_contains(members, x))) AS diff
FROM sets, a WHERE key <> 'tags:00:0'
"""


def set_random_members(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """One member drawn per set key (SRANDMEMBER), repeatable for a seed.

    The draw is the member with the smallest seeded hash: an aggregate, so
    the same seed gives the same member however the data is partitioned.
    """
    return (set_members(keyed.commands(log(spark, data_dir), "tags:")).groupBy("key")
            .agg(F.min_by("member", F.xxhash64("member", F.lit(seed))).alias("member")))


# --- sorted sets -----------------------------------------------------------------------------

def kv_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final score, rank and reverse rank of every member of every board: key."""
    c = keyed.commands(log(spark, data_dir), "board:")
    op = F.col("op")
    valid = F.col("field").isNotNull() & (
        (op.isin("ZADD", "ZINCRBY") & F.col("score").isNotNull()) | (op == "ZREM"))
    c = c.where(valid).withColumnRenamed("field", "member")
    reset = keyed.last_per(c, ["key", "member"], op.isin("ZADD", "ZREM"), ["op", "score"], "_r")
    d = c.join(reset, ["key", "member"], "left")
    incr = d.where((op == "ZINCRBY") & (F.col("_r").isNull() | (F.col("seq") > F.col("_r.seq"))))
    inc = incr.groupBy("key", "member").agg(F.sum("score").alias("_inc"))
    s = reset.join(inc, ["key", "member"], "full")
    base = F.when(F.col("_r.op") == "ZADD", F.col("_r.score")).otherwise(F.lit(0.0))
    present = (F.col("_r.op") == "ZADD") | F.col("_inc").isNotNull()
    s = s.where(present).withColumn("score", base + F.coalesce(F.col("_inc"), F.lit(0.0)))
    # Ranks are positions in (score, member) order per board. Blocks are cut from
    # that order, so a large board is spread over tasks even if all scores are equal.
    s = scan.with_range_blocks(s.select("key", "member", "score"), ["key"], ["score", "member"])
    ranked = scan.running(s, ["key"], ["score", "member"], F.col(scan.BLK), {"_pos": ("count", F.lit(1))})
    sizes = s.groupBy("key").agg(F.count(F.lit(1)).alias("_n"))
    out = ranked.join(sizes, "key").withColumn("rank", (F.col("_pos") - 1).cast("bigint"))
    return out.select("key", "member", "score", "rank",
                      (F.col("_n") - 1 - F.col("rank")).cast("bigint").alias("rev_rank"))


KV_LEADERBOARD_SQL = """
WITH c AS (SELECT * FROM (SELECT *, upper(cmd) AS op, row_number() OVER (PARTITION BY seq) AS _r
                          FROM kv_commands WHERE key LIKE 'board:%') WHERE _r = 1
           AND field IS NOT NULL AND ((op IN ('ZADD', 'ZINCRBY') AND score IS NOT NULL) OR op = 'ZREM')),
r AS (SELECT key, field, max(CASE WHEN op IN ('ZADD', 'ZREM') THEN seq END) AS rs FROM c GROUP BY key, field),
s AS (SELECT c.key, c.field AS member,
             max(CASE WHEN c.seq = r.rs THEN c.op END) AS rop,
             max(CASE WHEN c.seq = r.rs THEN c.score END) AS rscore,
             sum(CASE WHEN c.op = 'ZINCRBY' AND (r.rs IS NULL OR c.seq > r.rs) THEN c.score END) AS inc
      FROM c JOIN r ON c.key = r.key AND c.field = r.field GROUP BY c.key, c.field),
l AS (SELECT key, member, CASE WHEN rop = 'ZADD' THEN rscore ELSE 0.0 END + coalesce(inc, 0.0) AS score
      FROM s WHERE rop = 'ZADD' OR inc IS NOT NULL)
SELECT key, member, score,
       row_number() OVER (PARTITION BY key ORDER BY score, member) - 1 AS rank,
       count(*) OVER (PARTITION BY key) - row_number() OVER (PARTITION BY key ORDER BY score, member) AS rev_rank
FROM l
"""


# --- hashes ----------------------------------------------------------------------------------

def kv_hash_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final value of every field of every prof: key.

    After the last HSET or HDEL of a field: an HSET value is kept and, when
    it is an integer, increased by the later valid HINCRBY amounts; after an
    HDEL (or with neither) the first HSETNX or valid HINCRBY recreates the
    field, and later HINCRBY amounts apply as before.
    """
    c = keyed.commands(log(spark, data_dir), "prof:")
    op = F.col("op")
    c = c.where(F.col("field").isNotNull()).withColumn("_amt", keyed.amount("value"))
    effective = ((op.isin("HSET", "HSETNX") & F.col("value").isNotNull())
                 | (op == "HDEL") | ((op == "HINCRBY") & F.col("_amt").isNotNull()))
    c = c.where(effective)
    reset = keyed.last_per(c, ["key", "field"], op.isin("HSET", "HDEL"), ["op", "value"], "_r")
    d = c.join(reset, ["key", "field"], "left").where(
        F.col("_r").isNull() | (F.col("seq") > F.col("_r.seq")))
    # The creator after a delete: the first HSETNX or HINCRBY.
    creator = (d.where(F.col("_r").isNull() | (F.col("_r.op") == "HDEL"))
               .groupBy("key", "field").agg(F.min_by(F.struct("seq", "op", "value"), "seq").alias("_c")))
    d = d.join(creator, ["key", "field"], "left")
    base_seq = F.coalesce(F.col("_c.seq"), F.col("_r.seq"))
    counted = (op == "HINCRBY") & (F.col("seq") > base_seq)
    incs = d.withColumn("_i", F.when(counted, F.col("_amt"))).groupBy("key", "field").agg(
        F.sum("_i").alias("_inc"), F.first("_c", ignorenulls=True).alias("_c"))
    s = reset.join(incs, ["key", "field"], "full")
    base = (F.when(F.col("_r.op") == "HSET", F.col("_r.value"))
            .when(F.col("_c.op") == "HSETNX", F.col("_c.value"))
            .when(F.col("_c.op") == "HINCRBY", F.lit("0")))
    first_inc = F.when(F.col("_c.op") == "HINCRBY", F.col("_c.value").cast("bigint")).otherwise(F.lit(0))
    total = F.coalesce(F.col("_inc"), F.lit(0)) + first_inc
    has_inc = F.col("_inc").isNotNull() | (F.col("_c.op") == "HINCRBY")
    base_int = keyed.amount(base)
    value = F.when(has_inc & base_int.isNotNull(), (base_int + total).cast("string")).otherwise(base)
    return s.select("key", "field", value.alias("value")).where(F.col("value").isNotNull())

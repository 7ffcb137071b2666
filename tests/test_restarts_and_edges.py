"""Restarts, late redeliveries, folder tables and values at the edge of a pattern."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventide.functions.text import parse_int, split_tokens
from eventide.operators.scan import HotKeyBlocks, _combine
from eventide.plans import keyvalue
from eventide.sources.tables import SCHEMAS, stream_table

START = dt.datetime(2026, 6, 1, 9)


def write_clicks(spark, folder, rows):
    """Invented clicks (id, minutes after START) as one more part file of a folder table."""
    data = [(i, "ann", "/x", i, START + dt.timedelta(minutes=m)) for i, m in rows]
    spark.createDataFrame(data, SCHEMAS["click_log"]).coalesce(1).write.mode("append").parquet(f"{folder}/click_log.parquet")


def test_stream_reads_folder_tables(spark, scratch_dir):
    write_clicks(spark, scratch_dir, [(1, 0), (2, 0)])
    query = (stream_table(spark, scratch_dir, "click_log").writeStream.format("memory").queryName("folder_clicks")
             .option("checkpointLocation", f"{scratch_dir}/cp").trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("folder_clicks").count() == 2


def test_null_sums_across_blocks(spark):
    rows = spark.createDataFrame([(None, None), (None, 4), (3, None), (3, 4)], "a long, b long")
    assert [r[0] for r in rows.select(_combine("sum", F.col("a"), F.col("b"))).collect()] == [None, 4, 3, 7]


def test_patterns_end_at_the_end(spark):
    row = spark.range(1).select(parse_int(F.lit("5\n")).alias("n"), split_tokens(F.lit("a   ")).alias("t")).first()
    assert row.n is None and row.t == ["a", "", " "]


def test_head_of_a_split_character(spark, monkeypatch):
    values = spark.createDataFrame([("cfg:x", "abcé")], "key string, value string")
    monkeypatch.setattr(keyvalue, "string_values", lambda *a: values)
    got = keyvalue.kv_text_ops(spark, "").select("strlen", F.hex(F.col("head").cast("binary"))).first()
    assert tuple(got) == (5, "616263C3")


def test_junk_times_leave_blocks_even(spark):
    """Most rows within seconds, a few at 0 and in the year 2100."""
    rows = spark.createDataFrame([("a", 10**12 + i) for i in range(5000)] + [("a", 0), ("a", 4 * 10**12), ("b", 1), (None, 2)], "k string, t long")
    sizes = HotKeyBlocks("t", 1, hot_rows=1000, timestamp=False, block_rows=100).apply(rows, ["k"]).groupBy("k", "_blk").count().collect()
    assert max(r["count"] for r in sizes) <= 200
    assert len([r for r in sizes if r.k != "a"]) == 2

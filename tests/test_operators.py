"""Operators on small hand-made rows with known answers, including ties, repeats and
boundary values, plus round trips for codecs, generators and sinks."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from eventide.functions.text import split_tokens
from eventide.operators import lateness, parsing, scan, stateful, windows
from eventide.plans import catalog, sensors
from eventide.sinks import kafka
from eventide.sources import generators

ONE_SENSOR = [(1000, 5), (3000, 12), (3000, 12), (5000, 10), (10000, 20), (15001, 11)]


@pytest.fixture()
def one_sensor(spark):
    rows = [(i + 1, "s1", vc, ts, f"2026-06-01 09:00:{i:02d}") for i, (ts, vc) in enumerate(ONE_SENSOR)]
    return (spark.createDataFrame(rows, "reading_id long, sensor_id string, vc int, ts long, r string")
            .withColumn("recv_ts", F.to_timestamp("r")).drop("r"))


def _sums(df, key="window_start"):
    return {int(r[key].timestamp() * 1000) if hasattr(r[key], "timestamp") else r[key]: r["vc_sum"]
            for r in df.collect()}


def test_tumble_hop_session_cumulate(one_sensor):
    agg = {"vc_sum": ("sum", F.col("vc").cast("bigint"))}
    assert _sums(windows.tumble(one_sensor, "ts", "5 seconds", ["sensor_id"], agg)) == \
        {0: 29, 5000: 10, 10000: 20, 15000: 11}
    assert _sums(windows.hop(one_sensor, "ts", "10 seconds", "5 seconds", ["sensor_id"], agg)) == \
        {-5000: 29, 0: 39, 5000: 30, 10000: 31, 15000: 11}
    s = windows.session(one_sensor, "ts", "5 seconds", ["sensor_id"], agg)
    got = sorted((int(r.window_start.timestamp() * 1000), int(r.window_end.timestamp() * 1000), r.vc_sum)
                 for r in s.collect())
    assert got == [(1000, 15000, 59), (15001, 20001, 11)]
    c = windows.cumulate(one_sensor, "ts", "2 seconds", "10 seconds", ["sensor_id"], agg)
    assert _sums(c, "window_end") == {2000: 5, 4000: 29, 6000: 39, 8000: 39, 10000: 39,
                                      12000: 20, 14000: 20, 16000: 31, 18000: 31, 20000: 31}


def _trace(df, col):
    return [r[col] for r in df.orderBy("reading_id").collect()]


def test_running_frames(one_sensor):
    arrival = ["recv_ts", "reading_id"]
    blk = scan.time_block("recv_ts", 1)
    run = scan.running(one_sensor, ["sensor_id"], arrival, blk, {"s": ("sum", F.col("vc").cast("bigint"))})
    assert _trace(run, "s") == [5, 17, 29, 39, 59, 70]
    rng = scan.running(one_sensor, ["sensor_id"], ["ts"], scan.int_block("ts", 1),
                       {"s": ("sum", F.col("vc").cast("bigint"))}, peers=True)
    assert _trace(rng, "s") == [5, 29, 29, 39, 59, 70]
    band = scan.trailing_range_sums(one_sensor, ["sensor_id"], "ts", 2000, {"s": ("sum", F.col("vc"))})
    assert _trace(band, "s") == [5, 29, 29, 34, 20, 11]
    lag = scan.lag_in_order(one_sensor, ["sensor_id"], arrival, blk, 1, {"vc": "prev"})
    assert _trace(lag, "prev") == [None, 5, 12, 12, 10, 20]


def test_keyed_state(one_sensor):
    arrival = ["recv_ts", "reading_id"]
    blk = scan.time_block("recv_ts", 1)
    alert = stateful.consecutive_alert(one_sensor, ["sensor_id"], arrival, blk, "vc", 10)
    assert _trace(alert, "alert") == [False, False, True, False, False, True]
    top = stateful.running_top_k(one_sensor, ["sensor_id"], arrival, blk, "vc", 3)
    assert _trace(top, "top") == [[5], [12, 5], [12, 12, 5], [12, 12, 10], [20, 12, 12], [20, 12, 12]]
    dist = stateful.running_distinct(one_sensor, ["sensor_id"], arrival, blk, "vc")
    assert _trace(dist, "levels")[-1] == [5, 10, 11, 12, 20]


def test_late_labels(spark):
    ts = [1000, 11999, 2000, 12000, 3000, 71999, 4000, 72000, 5000]
    rows = [(i, t, f"2026-06-01 09:00:{i:02d}") for i, t in enumerate(ts)]
    df = (spark.createDataFrame(rows, "click_id long, ts long, r string")
          .withColumn("recv_ts", F.to_timestamp("r")).drop("r"))
    # Event times here are far before arrival; allow any distance ahead check to pass.
    out = lateness.label_lateness(df, ["recv_ts", "click_id"])
    labels = [r.label for r in out.orderBy("click_id").collect()]
    assert labels == ["on_time", "on_time", "on_time", "on_time", "late", "on_time", "late",
                      "on_time", "too_late"]


def test_tokens_follow_java_split(spark):
    df = spark.createDataFrame([("a  b ",), ("",), (" ",), ("x\ty",)], "line string")
    got = [r.t for r in df.select(split_tokens(F.col("line")).alias("t")).collect()]
    assert got == [["a", "", "b"], [""], [], ["x\ty"]]


def test_parse_worked_cases(spark):
    # Made-up raw lines for the parser.
    df = spark.createDataFrame([(" s1 , 1000 , 5 ,extra",), ("s1,1000",), ("s1,x,5",), (None,),
                                ("s1,1000,1O",), ("\ts2\t,+7,-3",)], "line string")
    out = parsing.parse_delimited(df, "line", [("sensor_id", "string"), ("ts", "bigint"), ("vc", "int")])
    got = [(r.status, r.sensor_id, r.ts, r.vc, r.reason) for r in out.collect()]
    assert got == [("accepted", "s1", 1000, 5, None), ("rejected", None, None, None, "too_few_fields"),
                   ("rejected", None, None, None, "bad_ts"), ("rejected", None, None, None, "null_line"),
                   ("rejected", None, None, None, "bad_vc"), ("accepted", "s2", 7, -3, None)]


def test_upper_uses_full_unicode_mapping(spark):
    got = spark.createDataFrame([("zoë straße",)], "s string").select(F.upper("s")).first()[0]
    assert got == "ZOË STRASSE"


def test_row_codec_round_trip(spark, sf001):
    codec = sensors.sensor_row_codec(spark, sf001)
    raw = sensors.readings(spark, sf001).select("reading_id", "sensor_id", "vc", "ts")
    from_csv = codec.select("reading_id", F.from_csv("csv", "sensor_id string, vc int, ts long").alias("r"))
    from_json = codec.select("reading_id", F.from_json("json", "sensor_id string, vc int, ts long").alias("r"))
    for decoded in (from_csv, from_json):
        flat = decoded.select("reading_id", "r.*")
        assert flat.exceptAll(raw).count() == 0 and raw.exceptAll(flat).count() == 0


def test_keyed_messages(spark):
    df = spark.createDataFrame([("ann", "/a"), (None, "/b"), ("zoë", None)], "user_name string, url string")
    out = kafka.keyed_messages(df, F.col("user_name"), F.col("url")).collect()
    assert [(r.key, r.value) for r in out] == [(b"ann", b"/a"), (None, b"/b"), ("zoë".encode(), None)]


def test_datagen_is_deterministic_and_partition_independent(spark):
    a = generators.source_datagen(spark, seed=7)
    b = generators.source_datagen(spark, seed=7).repartition(13)
    c = generators.source_datagen(spark, seed=8)
    assert a.count() == 9001 and a.select("ts").distinct().count() == 9001
    assert a.exceptAll(b).count() == 0
    assert a.exceptAll(c).count() > 0
    assert all(len(r.id) == 5 for r in a.select("id").collect())


def test_sequence_rows(spark):
    rows = generators.source_sequence(spark).collect()
    pat = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12} -> (\d+)$")
    assert [int(pat.match(r.value).group(1)) for r in rows] == list(range(100))
    assert len({r.value[:36] for r in rows}) == 100


def test_catalog_listing(spark, tiny):
    rows = catalog.catalog_table_listing(spark, tiny).collect()
    assert {r.table_name for r in rows} >= {"click_log", "kv_commands"}
    assert all(r.row_count > 0 for r in rows)


def test_text_files_give_the_same_word_counts(spark, sf001, scratch_dir):
    from eventide.plans import text
    from eventide.sources.files import read_lines
    path = os.path.join(scratch_dir, "lines")
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    lines.orderBy("line_id").select("line").coalesce(1).write.text(path)
    from_files = text.word_count(read_lines(spark, path))
    from_table = text.word_count_file(spark, sf001)
    assert from_files.exceptAll(from_table).count() == 0 and from_table.exceptAll(from_files).count() == 0


def test_insert_select_by_position(spark):
    from eventide.sinks.tables import insert_select
    spark.sql("CREATE TABLE IF NOT EXISTS gen_rows (ts BIGINT, id STRING, vc INT) USING parquet")
    rows = generators.source_datagen(spark, seed=3).select("ts", "id", "vc")
    insert_select(rows, "gen_rows", overwrite=True)
    assert spark.table("gen_rows").count() == 9001


def test_outputs_partition_the_input(spark, sf001, scratch_dir):
    from eventide.plans import clicks
    from eventide.sinks import outputs
    routed = clicks.click_user_routing(spark, sf001)
    path = os.path.join(scratch_dir, "routes")
    outputs.write_by_label(routed, "route", path)
    sizes = {r: outputs.read_label(spark, path, "route", r).count() for r in ("crawler", "qa", "ops", "main")}
    assert sum(sizes.values()) == routed.count() and all(v > 0 for v in sizes.values())
    checked = clicks.click_validation(spark, sf001)
    vpath = os.path.join(scratch_dir, "validated")
    outputs.write_validated(checked, vpath)
    bad = outputs.read_label(spark, vpath, "status", "rejected")
    assert bad.where(F.col("reason").isNull()).count() == 0
    assert bad.count() + outputs.read_label(spark, vpath, "status", "accepted").count() == checked.count()


def test_approx_visitors_accuracy(spark, sf001):
    from eventide.plans import clicks
    exact = {r.window_start: r.visitors for r in clicks.window_unique_visitors(spark, sf001).collect()}
    approx = {r.window_start: r.visitors_approx
              for r in clicks.window_unique_visitors_approx(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for w, n in exact.items():
        assert abs(approx[w] - n) <= (1 if n <= 100 else 0.1 * n)


def test_time_columns(spark, sf001):
    import datetime as dt
    start = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None) - dt.timedelta(seconds=1)
    rows = sensors.sensor_time_columns(spark, sf001).select("et", "pt").collect()
    raw = sensors.readings(spark, sf001).select(F.timestamp_millis("ts").alias("et")).collect()
    assert sorted(r.et for r in rows) == sorted(r.et for r in raw)
    assert len({r.pt for r in rows}) == 1 and rows[0].pt >= start


def test_time_helpers(spark):
    from eventide.functions import time as tf
    df = spark.createDataFrame([(1780304402803, 1780304402)], "ms long, s long")
    row = df.select(tf.epoch_to_ms("s", "s").alias("a"), tf.epoch_to_timestamp("ms").alias("t"),
                    tf.timestamp_to_ms(tf.epoch_to_timestamp("ms")).alias("back"),
                    tf.timestamp_to_micros(tf.epoch_to_timestamp("s", "s")).alias("us"),
                    tf.time_bucket(tf.epoch_to_timestamp("ms")).alias("b")).first()
    assert row.a == 1780304402000 and row.back == 1780304402803 and row.us == 1780304402000000
    assert row.b == "2026-06-01 09-00"
    cols = tf.with_time_columns(df, "ms").columns
    assert cols[-2:] == ["et", "pt"]
    assert tf.duration_ms("10 seconds") == 10000 and tf.duration_ms("5 min") == 300000


def test_split_routes_and_payloads(spark, sf001):
    from eventide.operators import routing
    from eventide.plans import clicks
    routed = clicks.click_user_routing(spark, sf001)
    parts = routing.split_routes(routed, ["crawler", "qa", "ops", "main"])
    assert sum(p.count() for p in parts.values()) == routed.count()
    msgs = kafka.value_messages(routed, clicks.click_line())
    assert msgs.count() == routed.count() and msgs.schema[0].dataType.simpleString() == "binary"
    ups = kafka.upsert_messages(spark.createDataFrame([("s1", 5)], "id string, svc long"), "id", ["id", "svc"])
    assert [(r.key, r.value) for r in ups.collect()] == [(b"s1", b"s1,5")]


def test_bucketed_text_round_trip(spark, scratch_dir):
    from eventide.sinks import files
    df = spark.createDataFrame([("2026-06-01 09-00", "a,/x,1"), ("2026-06-01 09-01", ",,2")],
                               "bucket string, line string")
    path = os.path.join(scratch_dir, "buckets")
    files.write_bucketed_text(df, path, max_records_per_file=1)
    back = files.read_bucketed_text(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_files_are_cut_by_size(spark, scratch_dir):
    from eventide.sinks import files
    rows = [(None if i % 7 == 0 else f"m{i % 3}", None if i % 50 == 0 else "é" * (i % 40)) for i in range(3000)]
    df = spark.createDataFrame(rows, "bucket string, line string").repartition(5)
    path = os.path.join(scratch_dir, "sized")
    for _ in range(2):  # the second write replaces the first
        files.write_sized_text(df, path, batch_id=4, max_bytes=2000, prefix="clicks")
    files.write_sized_text(df.limit(0), path, batch_id=5)
    back = files.read_bucketed_text(spark, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(((b, v or "") for b, v in rows), key=str)
    written = [os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".txt")]
    sizes = [os.path.getsize(f) for f in written]
    assert all(os.path.basename(f).startswith("clicks-") for f in written)
    assert max(sizes) <= 2000 and len(sizes) <= 1.1 * sum(sizes) / 1900 + 8


def test_blocks_split_equal_scores(spark):
    board = spark.range(4000).select(F.lit("b").alias("key"), F.col("id").cast("string").alias("member"), F.lit(1.0).alias("score"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        blocks = scan.with_range_blocks(board, ["key"], ["score", "member"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    sizes = [r["count"] for r in blocks.groupBy(scan.BLK).count().collect()]
    assert len(sizes) == 8 and max(sizes) < 1000
    ranked = scan.running(blocks, ["key"], ["score", "member"], F.col(scan.BLK), {"pos": ("count", F.lit(1))})
    assert [r.member for r in ranked.orderBy("pos").collect()] == sorted(map(str, range(4000)))


def test_running_distinct_with_ties_and_nulls(spark):
    rows = [("a", 1, None), ("a", 2, 7), ("a", 2, 7), ("a", 3, 3), ("a", 4, None), ("b", 1, 9)]
    df = spark.createDataFrame(rows, "k string, t long, v int")
    got = stateful.running_distinct(df, ["k"], ["t"], scan.int_block("t", 2), "v", out="seen")
    assert sorted((r.k, r.t, r.seen) for r in got.collect()) == [
        ("a", 1, []), ("a", 2, [7]), ("a", 2, [7]), ("a", 3, [3, 7]), ("a", 4, [3, 7]), ("b", 1, [9])]

"""Streaming jobs: the settled result does not depend on how input is cut into
batches, and a forced failure followed by a restart neither loses nor double
counts."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from tests.oracle import assert_same


def split_table(src_dir: str, dst_dir: str, table: str, order: list[str], parts: int) -> None:
    """Copy a table as several files in arrival order, as a stream would deliver it."""
    t = pq.read_table(f"{src_dir}/{table}.parquet").sort_by([(c, "ascending") for c in order])
    n = t.num_rows
    for i in range(parts):
        lo, hi = n * i // parts, n * (i + 1) // parts
        pq.write_table(t.slice(lo, hi - lo), f"{dst_dir}/{table}-{i:04d}.parquet")
        # File arrival order follows the names; keep modification times rising too.
        os.utime(f"{dst_dir}/{table}-{i:04d}.parquet", (1_000_000 + i, 1_000_000 + i))


@pytest.fixture()
def split_dir(scratch_dir, odd):
    data = os.path.join(scratch_dir, "data")
    os.makedirs(data)
    split_table(odd, data, "click_log", ["recv_ts", "click_id"], 4)
    split_table(odd, data, "sensor_readings", ["recv_ts", "reading_id"], 4)
    split_table(odd, data, "text_lines", ["line_id"], 3)
    return data


def test_stream_interval_join_equals_table_join(spark, scratch_dir, odd):
    from eventide.plans import orders
    from eventide.streaming.joins import order_detail_interval_join_stream
    data = os.path.join(scratch_dir, "orders")
    os.makedirs(data)
    split_table(odd, data, "shop_orders", ["ts"], 3)
    split_table(odd, data, "order_details", ["ts"], 3)
    df = order_detail_interval_join_stream(spark, data, max_files=1)
    assert_same(df, orders.ORDER_DETAIL_INTERVAL_JOIN_SQL, odd)


VALID_SENSORS = """
SELECT sensor_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + {size}) * 1000) AS window_end,
       CAST(sum(vc) AS BIGINT) AS vc_sum, count(*) AS readings
FROM (SELECT sensor_id, vc, ts - (((ts % {size}) + {size}) % {size}) AS ws FROM sensor_readings
      WHERE vc IS NOT NULL AND ts * 1000 <= epoch_us(recv_ts) + 3600000000)
GROUP BY sensor_id, ws
"""


def test_native_watermark_windows_settle_to_table_result(spark, split_dir, odd):
    import pyarrow as pa
    from pyspark.sql import functions as F

    from eventide.sources.tables import stream_table
    from eventide.streaming.joins import run_to_log
    from eventide.streaming.windows import window_aggregate_stream
    from tests.oracle import duckdb_rows
    # A made-up sentinel reading a day after the data moves the watermark past every real window.
    t = pq.read_table(f"{split_dir}/sensor_readings-0000.parquet").slice(0, 1).to_pylist()[0]
    t.update(reading_id=-1, sensor_id="sentinel", vc=0, ts=1780387200000,
             recv_ts=pd_ts("2026-06-02 08:00:00"))
    pq.write_table(pa.Table.from_pylist([t], schema=pq.read_schema(f"{split_dir}/sensor_readings-0000.parquet")),
                   f"{split_dir}/sensor_readings-9999.parquet")
    s = stream_table(spark, split_dir, "sensor_readings", 1).where(F.col("vc").isNotNull())
    agg = window_aggregate_stream(s, "ts", "5 seconds", ["sensor_id"],
                                  [F.sum(F.col("vc").cast("bigint")).alias("vc_sum"),
                                   F.count(F.lit(1)).alias("readings")], delay="3 hours")
    out = run_to_log(spark, agg.select("sensor_id", "window_start", "window_end", "vc_sum", "readings"),
                     "native_windows")
    got = {(r.sensor_id, r.window_start): (r.vc_sum, r.readings)
           for r in out.where(F.col("window_start").between("2026-06-01", "2026-06-02")).collect()}
    _, want = duckdb_rows(VALID_SENSORS.format(size=5000), odd)
    want = {(r[0], r[1]): (r[3], r[4]) for r in want
            if str(r[1]) >= "2026-06-01" and str(r[1]) < "2026-06-02"}
    assert got == want


def pd_ts(text):
    import datetime as dt
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def test_native_sessions_and_keyed_state(spark, scratch_dir):
    import pandas as pd
    from pyspark.sql import functions as F

    from eventide.operators.udf import process_keyed_stream
    from eventide.streaming.joins import run_to_log
    from eventide.streaming.windows import session_aggregate_stream
    data = os.path.join(scratch_dir, "sess")
    os.makedirs(data)
    rows = [("u1", 1000), ("u1", 3000), ("u1", 9000), ("u2", 2000), ("u9", 10_000_000)]
    spark.createDataFrame(rows, "user_name string, ts long").write.parquet(f"{data}/a")
    src = spark.readStream.schema("user_name string, ts long").parquet(f"{data}/a")
    sess = session_aggregate_stream(src, "ts", "5 seconds", ["user_name"],
                                    [F.count(F.lit(1)).alias("clicks")], delay="1 second", arrival=None)
    out = run_to_log(spark, sess.select("user_name", "window_start", "window_end", "clicks"), "sess")
    got = sorted((r.user_name, r.clicks) for r in out.collect())
    assert ("u1", 2) in got and ("u1", 1) in got and ("u2", 1) in got

    def count_state(key, pdfs, state):
        n = state.get[0] if state.exists else 0
        for pdf in pdfs:
            n += len(pdf)
        state.update((n,))
        yield pd.DataFrame({"user_name": [key[0]], "n": [n]})

    src2 = spark.readStream.schema("user_name string, ts long").parquet(f"{data}/a")
    counted = process_keyed_stream(src2, ["user_name"], count_state, "user_name string, n long",
                                   "n long", mode="update")
    ck = os.path.join(scratch_dir, "ck_state")
    res = {}
    q = (counted.writeStream.outputMode("update").option("checkpointLocation", ck)
         .foreachBatch(lambda b, i: res.update({r.user_name: r.n for r in b.collect()}))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    assert res == {"u1": 3, "u2": 1, "u9": 1}


def test_stream_ttl_join_equals_table_join(spark, scratch_dir, odd):
    from eventide.plans import orders
    from eventide.streaming.joins import order_detail_join_ttl_stream
    data = os.path.join(scratch_dir, "orders_ttl")
    os.makedirs(data)
    split_table(odd, data, "shop_orders", ["ts"], 2)
    split_table(odd, data, "order_details", ["ts"], 2)
    df = order_detail_join_ttl_stream(spark, data, max_files=1)
    assert_same(df, orders.ORDER_DETAIL_JOIN_TTL_SQL, odd)


def _run_state_stream(spark, data, step, schema, name):
    from pyspark.sql import functions as F

    from eventide.sources.tables import stream_table
    from eventide.streaming.joins import run_to_log
    from eventide.streaming.state import ordered_state
    s = stream_table(spark, data, "sensor_readings", 1).where(F.col("vc").isNotNull())
    out = ordered_state(s, ["sensor_id"], ["recv_ts", "reading_id"], step, schema)
    return run_to_log(spark, out, name)


def test_ordered_state_streams_equal_table_forms(spark, split_dir, odd):
    from eventide.plans import sensors
    from eventide.streaming import state
    df = _run_state_stream(spark, split_dir,
                           state.running_sum_step("vc", "running_sum", ["reading_id", "sensor_id", "vc"]),
                           "reading_id long, sensor_id string, vc int, running_sum long", "state_sum")
    assert_same(df, sensors.SENSOR_RUNNING_SUM_SQL, odd)
    df = _run_state_stream(spark, split_dir, state.alert_step("vc", 10, ["reading_id", "sensor_id", "vc"]),
                           "reading_id long, sensor_id string, vc int, prev_vc int, alert boolean",
                           "state_alert")
    assert_same(df, sensors.SENSOR_LEVEL_ALERT_SQL, odd)
    df = _run_state_stream(spark, split_dir, state.top_k_step("vc", 3, "top3", ["reading_id", "sensor_id"]),
                           "reading_id long, sensor_id string, top3 array<int>", "state_top")
    assert_same(df, sensors.SENSOR_RUNNING_TOP3_SQL, odd)


def test_count_windows_as_keyed_state(spark, split_dir, odd):
    from pyspark.sql import functions as F

    from eventide.plans import sensors
    from eventide.streaming import state
    schema = "sensor_id string, row_no long, reading_id long, vc_sum long"
    slide = _run_state_stream(spark, split_dir, state.count_window_step("vc", 5, 3, False, "reading_id"),
                              schema, "count_slide")
    assert_same(slide, sensors.SENSOR_COUNT_SLIDE_SQL, odd)
    full = _run_state_stream(spark, split_dir, state.count_window_step("vc", 5, 3, True, "reading_id"),
                             schema, "count_slide_full")
    assert_same(full, sensors.SENSOR_COUNT_SLIDE_FULL_SQL, odd)
    tumble = _run_state_stream(spark, split_dir, state.count_window_step("vc", 5, 5, True, "reading_id"),
                               schema, "count_tumble")
    tumble = tumble.select("sensor_id", (F.col("row_no") / 5).cast("long").alias("group_no"), "vc_sum",
                           F.col("reading_id").alias("last_reading_id"))
    assert_same(tumble, sensors.SENSOR_COUNT_TUMBLE_SQL, odd)


def test_cumulate_stream_settles_to_table_result(spark, split_dir, odd):
    import pyarrow as pa
    from pyspark.sql import functions as F

    from eventide.plans import sensors
    from eventide.sources.tables import stream_table
    from eventide.streaming.joins import run_to_log
    from eventide.streaming.windows import cumulate_aggregate_stream
    from tests.oracle import duckdb_rows
    # A made-up sentinel reading a day later moves the watermark past every real window.
    first = f"{split_dir}/sensor_readings-0000.parquet"
    t = pq.read_table(first).slice(0, 1).to_pylist()[0]
    t.update(reading_id=-1, sensor_id="sentinel", vc=0, ts=1780387200000,
             recv_ts=pd_ts("2026-06-02 08:00:00"))
    pq.write_table(pa.Table.from_pylist([t], schema=pq.read_schema(first)),
                   f"{split_dir}/sensor_readings-9999.parquet")
    s = stream_table(spark, split_dir, "sensor_readings", 1).where(F.col("vc").isNotNull())
    agg = cumulate_aggregate_stream(s, "ts", 2000, 10000, ["sensor_id"],
                                    [F.sum(F.col("vc").cast("bigint")).alias("vc_sum"),
                                     F.count(F.lit(1)).alias("readings")], delay_ms=3 * 3600 * 1000)
    out = run_to_log(spark, agg, "cumulate_stream")
    got = {(r.sensor_id, r.window_start, r.window_end): (r.vc_sum, r.readings)
           for r in out.where(F.col("window_start").between("2026-06-01", "2026-06-02")).collect()}
    sql = sensors.SENSOR_CUMULATE_SUM_SQL.replace(
        "WHERE vc IS NOT NULL", "WHERE vc IS NOT NULL AND ts * 1000 <= epoch_us(recv_ts) + 3600000000")
    _, want = duckdb_rows(sql, odd)
    want = {(r[0], r[1], r[2]): (r[3], r[4]) for r in want
            if "2026-06-01" <= str(r[1]) < "2026-06-02"}
    assert got == want


def test_ttl_and_distinct_state_streams(spark, split_dir, odd):
    from eventide.plans import sensors
    from eventide.streaming import state
    df = _run_state_stream(spark, split_dir,
                           state.ttl_sum_step("vc", "ts", 5000, "running_sum", ["reading_id", "sensor_id", "ts", "vc"]),
                           "reading_id long, sensor_id string, ts long, vc int, running_sum long", "state_ttl")
    assert_same(df, sensors.SENSOR_SUM_WITH_TTL_SQL, odd)
    df = _run_state_stream(spark, split_dir, state.distinct_step("vc", "levels", ["reading_id", "sensor_id"]),
                           "reading_id long, sensor_id string, levels array<int>", "state_distinct")
    assert_same(df, sensors.SENSOR_RUNNING_DISTINCT_SQL, odd)

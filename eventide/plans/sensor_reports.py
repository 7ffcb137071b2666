"""Reports on water levels: per site, per incident, and weighted by time."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import ranking, scan, udf
from eventide.plans.clicks import bad_time, with_status
from eventide.plans.sensor_feeds import SENSOR_LINE_PARSE_CTE, parse_sensor_lines
from eventide.plans.sensors import ARRIVAL, KEY, arrival_block, levels, readings
from eventide.session import cut_lineage, job_folder
from eventide.sinks.outputs import delivered
from eventide.sinks.tables import insert_select
from eventide.sources.tables import read_table


def site_level_report(spark: SparkSession, data_dir: str, table: str | None = None, size_ms: int = 5000) -> DataFrame:
    """Water levels per site and window, from typed readings and raw lines together.

    Rejected lines and invalid readings go to quarantine outputs with their
    reason. The report is inserted into `table` by column position; without a
    name it gets a new table in the shared folder.
    """
    lines = parse_sensor_lines(read_table(spark, data_dir, "sensor_lines"))
    lines = delivered(lines.select("line_id", "line", "recv_ts", "sensor_id", "ts", "vc", "reason", "status"), "status", "parsed_lines")
    fields = ["sensor_id", "ts", "vc", "recv_ts"]
    feed = readings(spark, data_dir).select(*fields).unionByName(lines.where("status = 'accepted'").select(*fields))
    checked = with_status(feed.join(read_table(spark, data_dir, "sensor_registry").select("sensor_id", "site", "max_level"), "sensor_id", "left"), [
        (F.col("vc").isNull(), "no_level"), (F.col("vc") < 0, "bad_level"),
        (bad_time("ts", "recv_ts"), "bad_time"), (F.col("site").isNull(), "unknown_sensor")])
    valid = delivered(checked, "status", "checked_readings").where("status = 'accepted'")
    valid = valid.select("site", "sensor_id", "max_level", "ts", "vc").distinct()
    start = F.col("ts") - F.pmod("ts", F.lit(size_ms))
    per_sensor = valid.groupBy("site", start.alias("_start"), "sensor_id").agg(
        F.count("*").alias("n"), F.sum("vc").alias("total"), F.max("vc").alias("top"), F.count_if(F.col("vc") > F.col("max_level")).alias("over"))
    report = per_sensor.groupBy("site", "_start").agg(
        F.sum("n").alias("readings"), F.count("*").alias("sensors"), (F.sum("total") / F.sum("n")).alias("mean_level"),
        F.max("top").alias("top_level"), F.sum("over").alias("over_limit")).select(
        "site", F.timestamp_millis("_start").alias("window_start"), F.timestamp_millis(F.col("_start") + size_ms).alias("window_end"),
        "readings", "sensors", "mean_level", "top_level", "over_limit")
    if table is None:
        table = f"site_levels_{uuid.uuid4().hex[:12]}"
        spark.catalog.createTable(table, path=job_folder(spark, table), source="parquet", schema=report.schema)
    insert_select(report, table)
    return spark.table(table)


SITE_LEVEL_REPORT_SQL = SENSOR_LINE_PARSE_CTE + """,
feed AS (SELECT sensor_id, ts, vc, recv_ts FROM sensor_readings UNION ALL
         SELECT p.sensor_id, p.ts, p.vc, l.recv_ts FROM parsed p JOIN sensor_lines l USING (line_id) WHERE p.status = 'accepted'),
valid AS (SELECT DISTINCT site, max_level, f.sensor_id, f.ts, f.vc, f.ts - (((f.ts % 5000) + 5000) % 5000) AS ws
          FROM feed f JOIN sensor_registry g ON f.sensor_id = g.sensor_id
          WHERE vc >= 0 AND ts BETWEEN (epoch_us(recv_ts) - 86400000000) / 1000 AND (epoch_us(recv_ts) + 3600000000) / 1000)
SELECT site, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end, count(*) AS readings,
       count(DISTINCT sensor_id) AS sensors, avg(vc) AS mean_level, max(vc) AS top_level, count(*) FILTER (vc > max_level) AS over_limit
FROM valid GROUP BY site, ws
"""


def high_runs(levels_: DataFrame, threshold: int) -> DataFrame:
    """Runs of two or more successive readings of a sensor above the threshold."""
    low = F.when(F.col("vc") <= threshold, 1)
    rows = cut_lineage(levels_)
    # Readings of one run have the same number of low readings before them.
    marked = scan.running(rows, KEY, ARRIVAL, arrival_block(), {"_lows": ("count", low)})
    at = F.struct("recv_ts", "reading_id")
    runs = marked.where(F.col("vc") > threshold).groupBy("sensor_id", "_lows").agg(
        F.min(at).alias("a"), F.max(at).alias("b"), F.count("*").alias("readings"), F.max("vc").alias("peak")).where("readings > 1")
    ends = rows.groupBy("sensor_id").agg(F.count(low).alias("_all"))
    return runs.join(ends, "sensor_id").select(
        "sensor_id", F.col("a.reading_id").alias("first_reading_id"), F.col("b.reading_id").alias("last_reading_id"),
        F.col("a.recv_ts").alias("started_at"), F.col("b.recv_ts").alias("ended_at"), "readings", "peak", (F.col("_lows") == F.col("_all")).alias("ongoing"))


def sensor_flood_incidents(spark: SparkSession, data_dir: str, threshold: int = 10, rule: Callable | None = None,
                           schema: str | None = None, sink: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Incidents of high water, each with its start, end and peak.

    A caller's `rule` replaces the default one: step(state, row) -> (state,
    incidents), called per sensor in arrival order, its incidents having the
    columns of `schema`. `sink` is given the incidents, written once.
    """
    once = ranking.keep_extreme(levels(spark, data_dir), ["sensor_id", "ts", "vc"], ARRIVAL, ["sensor_id", "ts", "vc", *ARRIVAL])
    found = udf.process_keyed(once, KEY, ARRIVAL, rule, schema) if rule else high_runs(once, threshold)
    if sink:
        found = cut_lineage(found)
        sink(found)
    return found


SENSOR_FLOOD_INCIDENTS_SQL = """
WITH d AS (SELECT * FROM sensor_readings WHERE vc IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY sensor_id, ts, vc ORDER BY recv_ts, reading_id) = 1),
r AS (SELECT *, count(*) FILTER (vc <= 10) OVER (PARTITION BY sensor_id ORDER BY recv_ts, reading_id) AS lows,
             row_number() OVER (PARTITION BY sensor_id ORDER BY recv_ts DESC, reading_id DESC) AS back FROM d)
SELECT sensor_id, first(reading_id ORDER BY back DESC) AS first_reading_id, first(reading_id ORDER BY back) AS last_reading_id,
       min(recv_ts) AS started_at, max(recv_ts) AS ended_at, count(*) AS readings, max(vc) AS peak, min(back) = 1 AS ongoing
FROM r WHERE vc > 10 GROUP BY sensor_id, lows HAVING count(*) > 1
"""


def sensor_time_weighted_level(spark: SparkSession, data_dir: str, size_ms: int = 5000, fn: Callable | None = None, schema: str | None = None) -> DataFrame:
    """Mean level per sensor and window, each level weighted by how long it held.

    A level holds until the next reading, also into later windows. A caller's
    `fn` replaces the mean: it gets the readings of a window with its bounds as
    a pandas frame and returns rows of `schema`.
    """
    rows = levels(spark, data_dir).select("sensor_id", "ts", "vc", *ARRIVAL)
    if fn:
        return udf.process_window(rows, "ts", f"{size_ms} milliseconds", KEY, fn, schema)
    order = ["ts", *ARRIVAL]
    rows = scan.lag_in_order(rows, KEY, order, scan.HotKeyBlocks("ts", 10, timestamp=False), 1, {"vc": "held"})
    start = F.col("ts") - F.pmod("ts", F.lit(size_ms))
    # Each reading changes the level for the rest of its window.
    change = (F.col("vc") - F.coalesce("held", F.lit(0))).cast("long") * (start + size_ms - F.col("ts"))
    per_window = rows.groupBy("sensor_id", start.alias("_start")).agg(
        F.count("*").alias("readings"), F.sum(change).alias("changes"), F.min_by(F.struct("held", "ts"), F.struct(*order)).alias("first"))
    held = F.col("first.held")
    time = F.when(held.isNull(), F.col("_start") + size_ms - F.col("first.ts")).otherwise(size_ms)
    return per_window.select(
        "sensor_id", F.timestamp_millis("_start").alias("window_start"), F.timestamp_millis(F.col("_start") + size_ms).alias("window_end"),
        "readings", ((F.coalesce(held, F.lit(0)).cast("long") * size_ms + F.col("changes")) / time).alias("mean_level"))


SENSOR_TIME_WEIGHTED_LEVEL_SQL = """
WITH r AS (SELECT sensor_id, ts, vc, ts - (((ts % 5000) + 5000) % 5000) AS ws,
                  coalesce(lead(ts) OVER (PARTITION BY sensor_id ORDER BY ts, recv_ts, reading_id), 9000000000000000) AS until
           FROM sensor_readings WHERE vc IS NOT NULL),
w AS (SELECT sensor_id, ws, count(*) AS readings FROM r GROUP BY sensor_id, ws),
s AS (SELECT w.*, r.vc, least(r.until, w.ws + 5000) - greatest(r.ts, w.ws) AS held
      FROM w JOIN r ON r.sensor_id = w.sensor_id AND r.ts < w.ws + 5000 AND r.until > w.ws)
SELECT sensor_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       any_value(readings) AS readings, sum(vc * held) / sum(held) AS mean_level
FROM s GROUP BY sensor_id, ws
"""

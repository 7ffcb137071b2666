"""Water-level sensor jobs over `sensor_readings`.

Event time is `ts` (epoch ms); arrival order is (`recv_ts`, `reading_id`).
Levels (`vc`) that are null are left out of every aggregate; -1 and spikes
are ordinary values. Per-sensor ordered jobs use the block scans of
operators.scan, so the busiest sensor is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import ranking, scan, stateful, windows
from eventide.sinks.outputs import delivered
from eventide.sources.tables import read_table

ARRIVAL = ["recv_ts", "reading_id"]
KEY = ["sensor_id"]
BLOCK_MS = 10


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


def levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with a level."""
    return readings(spark, data_dir).where(F.col("vc").isNotNull())


def arrival_block():
    """Busy sensors are cut into 10 ms blocks of arrival time; others are one block."""
    return scan.HotKeyBlocks("recv_ts", BLOCK_MS * 1000)


def sum_count() -> dict:
    """Level sum (bigint) and reading count."""
    return {"vc_sum": ("sum", F.col("vc").cast("bigint")), "readings": ("count", F.lit(1))}


OUT = ["sensor_id", "window_start", "window_end", "vc_sum", "readings"]


# --- time windows ----------------------------------------------------------------

def sensor_tumble_sum(spark: SparkSession, data_dir: str, size="5 seconds") -> DataFrame:
    """Level sum and reading count per sensor in 5 s tumbling event-time windows."""
    return windows.tumble(levels(spark, data_dir), "ts", size, KEY, sum_count()).select(*OUT)


def _win_sql(size_ms: int, t: str = "ts", unit_us: int = 1000) -> str:
    s = size_ms * 1000 // unit_us
    return f"{t} - ((({t} % {s}) + {s}) % {s})"


SENSOR_TUMBLE_SUM_SQL = f"""
SELECT sensor_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 5000) * 1000) AS window_end,
       CAST(sum(vc) AS BIGINT) AS vc_sum, count(*) AS readings
FROM (SELECT sensor_id, vc, {_win_sql(5000)} AS ws FROM sensor_readings WHERE vc IS NOT NULL)
GROUP BY sensor_id, ws
"""


def sensor_hop_sum(spark: SparkSession, data_dir: str, size="10 seconds",
                   slide="5 seconds") -> DataFrame:
    """Level sum per sensor in 10 s event-time windows starting every 5 s."""
    return windows.hop(levels(spark, data_dir), "ts", size, slide, KEY, sum_count()).select(*OUT)


SENSOR_HOP_SUM_SQL = f"""
SELECT sensor_id, make_timestamp(s * 1000) AS window_start, make_timestamp((s + 10000) * 1000) AS window_end,
       CAST(sum(vc) AS BIGINT) AS vc_sum, count(*) AS readings
FROM (SELECT sensor_id, vc, {_win_sql(5000)} AS s FROM sensor_readings WHERE vc IS NOT NULL
      UNION ALL
      SELECT sensor_id, vc, {_win_sql(5000)} - 5000 AS s FROM sensor_readings WHERE vc IS NOT NULL)
GROUP BY sensor_id, s
"""


def sensor_session_sum(spark: SparkSession, data_dir: str, gap="5 seconds") -> DataFrame:
    """Level sum per sensor session; an event-time gap over 5 s starts a new session."""
    return windows.session(levels(spark, data_dir), "ts", gap, KEY, sum_count()).select(*OUT)


_SESSION_SQL = """
WITH s AS (
  SELECT sensor_id, vc, {t} AS t,
         CASE WHEN {t} - lag({t}) OVER (PARTITION BY sensor_id ORDER BY {t}) <= {gap} THEN 0 ELSE 1 END AS st
  FROM sensor_readings WHERE vc IS NOT NULL),
g AS (
  SELECT *, sum(st) OVER (PARTITION BY sensor_id ORDER BY t, st DESC ROWS UNBOUNDED PRECEDING) AS sid FROM s)
SELECT sensor_id, make_timestamp(min(t) * {mul}) AS window_start,
       make_timestamp((max(t) + {gap}) * {mul}) AS window_end,
       CAST(sum(vc) AS BIGINT) AS vc_sum, count(*) AS readings
FROM g GROUP BY sensor_id, sid
"""

SENSOR_SESSION_SUM_SQL = _SESSION_SQL.format(t="ts", gap=5000, mul=1000)


def sensor_cumulate_sum(spark: SparkSession, data_dir: str, step="2 seconds",
                        size="10 seconds") -> DataFrame:
    """Level sums per sensor in windows that share a 10 s period start and grow by 2 s."""
    return windows.cumulate(levels(spark, data_dir), "ts", step, size, KEY, sum_count()).select(*OUT)


_CUMULATE_SQL = """
SELECT sensor_id, make_timestamp(p * {mul}) AS window_start, make_timestamp(e * {mul}) AS window_end,
       CAST(sum(vc) AS BIGINT) AS vc_sum, count(*) AS readings
FROM (SELECT sensor_id, vc, p, unnest(generate_series(s + {step}, p + {size}, {step})) AS e
      FROM (SELECT sensor_id, vc, {s_expr} AS s, {p_expr} AS p
            FROM (SELECT sensor_id, vc, {t} AS t FROM sensor_readings WHERE vc IS NOT NULL)))
GROUP BY sensor_id, p, e
"""

SENSOR_CUMULATE_SUM_SQL = _CUMULATE_SQL.format(
    mul=1000, step=2000, size=10000, t="ts",
    s_expr="t - (((t % 2000) + 2000) % 2000)", p_expr="t - (((t % 10000) + 10000) % 10000)")


# --- arrival (processing) time windows ---------------------------------------------

def sensor_arrival_tumble(spark: SparkSession, data_dir: str, size="5 seconds") -> DataFrame:
    """Level sum per sensor in 5 s tumbling windows of arrival time."""
    return windows.tumble(levels(spark, data_dir), "recv_ts", size, KEY, sum_count(),
                          kind="timestamp").select(*OUT)


_US = "epoch_us(recv_ts)"

SENSOR_ARRIVAL_TUMBLE_SQL = f"""
SELECT sensor_id, make_timestamp(ws) AS window_start, make_timestamp(ws + 5000000) AS window_end,
       CAST(sum(vc) AS BIGINT) AS vc_sum, count(*) AS readings
FROM (SELECT sensor_id, vc, {_US} - ((({_US} % 5000000) + 5000000) % 5000000) AS ws
      FROM sensor_readings WHERE vc IS NOT NULL)
GROUP BY sensor_id, ws
"""


def sensor_arrival_hop(spark: SparkSession, data_dir: str, size="10 seconds",
                       slide="5 seconds") -> DataFrame:
    """Level sum per sensor in 10 s arrival-time windows starting every 5 s."""
    return windows.hop(levels(spark, data_dir), "recv_ts", size, slide, KEY, sum_count(),
                       kind="timestamp").select(*OUT)


SENSOR_ARRIVAL_HOP_SQL = f"""
SELECT sensor_id, make_timestamp(s) AS window_start, make_timestamp(s + 10000000) AS window_end,
       CAST(sum(vc) AS BIGINT) AS vc_sum, count(*) AS readings
FROM (SELECT sensor_id, vc, {_US} - ((({_US} % 5000000) + 5000000) % 5000000) AS s
      FROM sensor_readings WHERE vc IS NOT NULL
      UNION ALL
      SELECT sensor_id, vc, {_US} - ((({_US} % 5000000) + 5000000) % 5000000) - 5000000 AS s
      FROM sensor_readings WHERE vc IS NOT NULL)
GROUP BY sensor_id, s
"""


def sensor_arrival_session(spark: SparkSession, data_dir: str, gap="5 seconds") -> DataFrame:
    """Level sum per sensor session of arrival time (gaps over 5 s split sessions)."""
    return windows.session(levels(spark, data_dir), "recv_ts", gap, KEY, sum_count(),
                           kind="timestamp").select(*OUT)


SENSOR_ARRIVAL_SESSION_SQL = _SESSION_SQL.format(t=_US, gap=5000000, mul=1)


def sensor_arrival_cumulate(spark: SparkSession, data_dir: str, step="2 seconds",
                            size="10 seconds") -> DataFrame:
    """Cumulative level sums per sensor over arrival time, growing by 2 s up to 10 s."""
    return windows.cumulate(levels(spark, data_dir), "recv_ts", step, size, KEY, sum_count(),
                            kind="timestamp").select(*OUT)


SENSOR_ARRIVAL_CUMULATE_SQL = _CUMULATE_SQL.format(
    mul=1, step=2000000, size=10000000, t=_US,
    s_expr="t - (((t % 2000000) + 2000000) % 2000000)",
    p_expr="t - (((t % 10000000) + 10000000) % 10000000)")


# --- count windows ------------------------------------------------------------------

def _lagged_sum(spark, data_dir, k: int, extra: dict[str, str] | None = None):
    """Readings with position rn, running level sum _s, and _s (plus `extra`) k rows back."""
    d = levels(spark, data_dir).withColumn("vc_l", F.col("vc").cast("bigint"))
    return scan.lag_in_order(d, KEY, ARRIVAL, arrival_block(), k, {"_s": "_s_prev", **(extra or {})},
                             aggs={"_s": ("sum", F.col("vc_l"))})


def sensor_count_tumble(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Sum of each full group of n consecutive readings per sensor."""
    d = scan.row_numbers(levels(spark, data_dir), KEY, ARRIVAL, arrival_block())
    g = (d.groupBy("sensor_id", F.floor((F.col("rn") - 1) / n).alias("_g"))
         .agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col("vc").cast("bigint")).alias("vc_sum"),
              F.max_by("reading_id", "rn").alias("last_reading_id")))
    return g.where(F.col("_n") == n).select(
        "sensor_id", (F.col("_g") + 1).cast("bigint").alias("group_no"), "vc_sum", "last_reading_id")


_RN_CTE = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY recv_ts, reading_id) AS rn
  FROM sensor_readings WHERE vc IS NOT NULL)
"""

SENSOR_COUNT_TUMBLE_SQL = _RN_CTE + """
SELECT sensor_id, CAST((rn - 1) // 5 + 1 AS BIGINT) AS group_no, CAST(sum(vc) AS BIGINT) AS vc_sum,
       arg_max(reading_id, rn) AS last_reading_id
FROM r GROUP BY sensor_id, (rn - 1) // 5 HAVING count(*) = 5
"""


def _count_slide(spark, data_dir, n, fires) -> DataFrame:
    d = _lagged_sum(spark, data_dir, n).where(fires(F.col("rn")))
    return d.select("sensor_id", F.col("rn").alias("row_no"), "reading_id",
                    (F.col("_s") - F.coalesce(F.col("_s_prev"), F.lit(0))).alias("vc_sum"))


def sensor_count_slide(spark: SparkSession, data_dir: str, n: int = 5, slide: int = 3) -> DataFrame:
    """Every `slide`-th reading, the sum of up to the last n readings."""
    return _count_slide(spark, data_dir, n, lambda rn: F.pmod(rn, F.lit(slide)) == 0)


SENSOR_COUNT_SLIDE_SQL = _RN_CTE + """
SELECT sensor_id, row_no, reading_id, vc_sum FROM (
  SELECT sensor_id, rn AS row_no, reading_id,
         CAST(sum(vc) OVER (PARTITION BY sensor_id ORDER BY rn ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS BIGINT) AS vc_sum
  FROM r) WHERE row_no % 3 = 0
"""


def sensor_count_slide_full(spark: SparkSession, data_dir: str, n: int = 5,
                            slide: int = 3) -> DataFrame:
    """Full windows of n readings only, firing at rows n, n + slide, ..."""
    return _count_slide(spark, data_dir, n,
                        lambda rn: (rn >= n) & (F.pmod(rn - F.lit(n), F.lit(slide)) == 0))


SENSOR_COUNT_SLIDE_FULL_SQL = _RN_CTE + """
SELECT sensor_id, row_no, reading_id, vc_sum FROM (
  SELECT sensor_id, rn AS row_no, reading_id,
         CAST(sum(vc) OVER (PARTITION BY sensor_id ORDER BY rn ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS BIGINT) AS vc_sum
  FROM r) WHERE row_no >= 5 AND (row_no - 5) % 3 = 0
"""


# --- running aggregates (OVER frames) -------------------------------------------------

def sensor_running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running level sum per sensor in arrival order."""
    d = scan.running(levels(spark, data_dir), KEY, ARRIVAL, arrival_block(),
                     {"running_sum": ("sum", F.col("vc").cast("bigint"))})
    return d.select("reading_id", "sensor_id", "vc", "running_sum")


SENSOR_RUNNING_SUM_SQL = """
SELECT reading_id, sensor_id, vc,
       CAST(sum(vc) OVER (PARTITION BY sensor_id ORDER BY recv_ts, reading_id ROWS UNBOUNDED PRECEDING) AS BIGINT)
         AS running_sum
FROM sensor_readings WHERE vc IS NOT NULL
"""


def sensor_rows_bounded_sum(spark: SparkSession, data_dir: str, preceding: int = 2) -> DataFrame:
    """Sum of each reading and up to `preceding` readings before it, in arrival order."""
    d = _lagged_sum(spark, data_dir, preceding + 1)
    return d.select("reading_id", "sensor_id", "vc",
                    (F.col("_s") - F.coalesce(F.col("_s_prev"), F.lit(0))).alias("window_sum"))


SENSOR_ROWS_BOUNDED_SUM_SQL = """
SELECT reading_id, sensor_id, vc,
       CAST(sum(vc) OVER (PARTITION BY sensor_id ORDER BY recv_ts, reading_id
                          ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS BIGINT) AS window_sum
FROM sensor_readings WHERE vc IS NOT NULL
"""


def sensor_range_running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running sum by event time; equal timestamps share a value."""
    d = scan.running(levels(spark, data_dir), KEY, ["ts"], scan.HotKeyBlocks("ts", BLOCK_MS, timestamp=False),
                     {"running_sum": ("sum", F.col("vc").cast("bigint"))}, peers=True)
    return d.select("reading_id", "sensor_id", "ts", "vc", "running_sum")


SENSOR_RANGE_RUNNING_SUM_SQL = """
SELECT reading_id, sensor_id, ts, vc,
       CAST(sum(vc) OVER (PARTITION BY sensor_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS BIGINT) AS running_sum
FROM sensor_readings WHERE vc IS NOT NULL
"""


def sensor_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of the sensor with event time up to this one's."""
    d = scan.running(levels(spark, data_dir), KEY, ["ts"], scan.HotKeyBlocks("ts", BLOCK_MS, timestamp=False),
                     {"running_count": ("count", F.lit(1))}, peers=True)
    return d.select("reading_id", "sensor_id", "ts", "running_count")


SENSOR_RUNNING_COUNT_SQL = """
SELECT reading_id, sensor_id, ts,
       count(*) OVER (PARTITION BY sensor_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS running_count
FROM sensor_readings WHERE vc IS NOT NULL
"""


def sensor_range_bounded_sum(spark: SparkSession, data_dir: str, width_ms: int = 2000) -> DataFrame:
    """Sum over the sensor's readings within `width_ms` of event time up to each reading."""
    d = scan.trailing_range_sums(levels(spark, data_dir), KEY, "ts", width_ms,
                                 {"range_sum": ("sum", F.col("vc"))})
    return d.select("reading_id", "sensor_id", "ts", "vc", "range_sum")


SENSOR_RANGE_BOUNDED_SUM_SQL = """
SELECT reading_id, sensor_id, ts, vc,
       CAST(sum(vc) OVER (PARTITION BY sensor_id ORDER BY ts RANGE BETWEEN 2000 PRECEDING AND CURRENT ROW) AS BIGINT)
         AS range_sum
FROM sensor_readings WHERE vc IS NOT NULL
"""


def sensor_frame_stats(spark: SparkSession, data_dir: str, width_ms: int = 2000) -> DataFrame:
    """Sum, max and min over one shared trailing event-time frame per reading."""
    d = scan.trailing_range_sums(levels(spark, data_dir), KEY, "ts", width_ms,
                                 {"sum_vc": ("sum", F.col("vc"))})
    d = scan.trailing_range_extrema(d, KEY, "ts", width_ms, "vc", "reading_id",
                                    max_name="max_vc", min_name="min_vc")
    return d.select("reading_id", "sensor_id", "ts", "vc", "sum_vc", "max_vc", "min_vc")


SENSOR_FRAME_STATS_SQL = """
SELECT reading_id, sensor_id, ts, vc, CAST(sum(vc) OVER w AS BIGINT) AS sum_vc,
       max(vc) OVER w AS max_vc, min(vc) OVER w AS min_vc
FROM sensor_readings WHERE vc IS NOT NULL
WINDOW w AS (PARTITION BY sensor_id ORDER BY ts RANGE BETWEEN 2000 PRECEDING AND CURRENT ROW)
"""


def sensor_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest reading per sensor by event time, then by later arrival."""
    return ranking.keep_extreme(levels(spark, data_dir), KEY, ["ts", "recv_ts", "reading_id"],
                                ["sensor_id", "reading_id", "vc", "ts", "recv_ts"], which="last")


SENSOR_LATEST_READING_SQL = """
SELECT sensor_id, reading_id, vc, ts, recv_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY ts DESC, recv_ts DESC, reading_id DESC) AS rn
  FROM sensor_readings WHERE vc IS NOT NULL) WHERE rn = 1
"""


# --- keyed state ----------------------------------------------------------------------

def sensor_level_alert(spark: SparkSession, data_dir: str, threshold: int = 10) -> DataFrame:
    """Alert when this and the previous level of the sensor both exceed the threshold; alerts are an output of their own."""
    d = stateful.consecutive_alert(levels(spark, data_dir), KEY, ARRIVAL, arrival_block(),
                                   "vc", threshold, prev="prev_vc")
    return delivered(d.select("reading_id", "sensor_id", "vc", "prev_vc", "alert"), "alert", "sensor_level_alert")


SENSOR_LEVEL_ALERT_SQL = """
SELECT reading_id, sensor_id, vc, prev_vc, coalesce(vc > 10 AND prev_vc > 10, false) AS alert FROM (
  SELECT *, lag(vc) OVER (PARTITION BY sensor_id ORDER BY recv_ts, reading_id) AS prev_vc
  FROM sensor_readings WHERE vc IS NOT NULL)
"""


def sensor_running_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each reading, the ascending distinct levels its sensor has reported so far."""
    d = stateful.running_distinct(levels(spark, data_dir), KEY, ARRIVAL, arrival_block(), "vc")
    return d.select("reading_id", "sensor_id", "levels")


SENSOR_RUNNING_DISTINCT_SQL = """
SELECT reading_id, sensor_id,
       list_sort(list_distinct(list(vc) OVER (PARTITION BY sensor_id ORDER BY recv_ts, reading_id
                                              ROWS UNBOUNDED PRECEDING))) AS levels
FROM sensor_readings WHERE vc IS NOT NULL
"""


def sensor_running_top3(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """After each reading, its sensor's three highest levels so far, duplicates kept."""
    d = stateful.running_top_k(levels(spark, data_dir), KEY, ARRIVAL, arrival_block(), "vc",
                               k=k, out="top3")
    return d.select("reading_id", "sensor_id", "top3")


SENSOR_RUNNING_TOP3_SQL = """
SELECT reading_id, sensor_id,
       list_slice(list_reverse_sort(list(vc) OVER (PARTITION BY sensor_id ORDER BY recv_ts, reading_id
                                                    ROWS UNBOUNDED PRECEDING)), 1, 3) AS top3
FROM sensor_readings WHERE vc IS NOT NULL
"""


def sensor_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every level of each sensor in arrival order, as left in state at the end."""
    return stateful.history(levels(spark, data_dir), KEY, ARRIVAL, "vc",
                            out="history", size="readings")


SENSOR_LEVEL_HISTORY_SQL = """
SELECT sensor_id, list(vc ORDER BY recv_ts, reading_id) AS history, count(*) AS readings
FROM sensor_readings WHERE vc IS NOT NULL GROUP BY sensor_id
"""


def sensor_sum_with_ttl(spark: SparkSession, data_dir: str, ttl_ms: int = 5000) -> DataFrame:
    """Running sum per sensor that restarts after `ttl_ms` of event time without readings."""
    d = _lagged_sum(spark, data_dir, 1, {"ts": "_prev_ts"})
    new = F.col("_prev_ts").isNull() | (F.col("ts") >= F.col("_prev_ts") + F.lit(ttl_ms))
    # The latest segment start so far carries the running sum just before it.
    d = d.withColumn("_start", F.when(new, F.struct(F.col("rn"), (F.col("_s") - F.col("vc_l")).alias("b"))))
    d = scan.running(d, KEY, ARRIVAL, arrival_block(), {"_base": ("max", F.col("_start"))})
    return d.select("reading_id", "sensor_id", "ts", "vc",
                    (F.col("_s") - F.col("_base.b")).alias("running_sum"))


SENSOR_SUM_WITH_TTL_SQL = """
WITH r AS (
  SELECT *, lag(ts) OVER (PARTITION BY sensor_id ORDER BY recv_ts, reading_id) AS prev_ts,
         row_number() OVER (PARTITION BY sensor_id ORDER BY recv_ts, reading_id) AS rn
  FROM sensor_readings WHERE vc IS NOT NULL),
s AS (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR ts >= prev_ts + 5000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY sensor_id ORDER BY rn) AS seg FROM r)
SELECT reading_id, sensor_id, ts, vc,
       CAST(sum(vc) OVER (PARTITION BY sensor_id, seg ORDER BY rn) AS BIGINT) AS running_sum
FROM s
"""


def sensor_dedup_redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct (sensor_id, ts, vc): its first arrival."""
    d = readings(spark, data_dir)
    return ranking.keep_extreme(d, ["sensor_id", "ts", "vc"], ARRIVAL,
                                ["reading_id", "sensor_id", "vc", "ts", "recv_ts"], which="first") \
        .select("reading_id", "sensor_id", "vc", "ts", "recv_ts")


SENSOR_DEDUP_REDELIVERED_SQL = """
SELECT reading_id, sensor_id, vc, ts, recv_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor_id, ts, vc ORDER BY recv_ts, reading_id) AS rn
  FROM sensor_readings) WHERE rn = 1
"""


def sensor_time_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time from ts (epoch ms) and the processing time of the batch."""
    return readings(spark, data_dir).select(
        "reading_id", "sensor_id", "vc", F.timestamp_millis("ts").alias("et"),
        F.current_timestamp().alias("pt"))


def sensor_row_codec(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV and JSON text payloads of each reading."""
    d = readings(spark, data_dir)
    csv = F.concat_ws(",", F.col("sensor_id"), F.coalesce(F.col("vc").cast("string"), F.lit("")),
                      F.col("ts").cast("string"))
    return d.select("reading_id", csv.alias("csv"),
                    F.to_json(F.struct("sensor_id", "vc", "ts")).alias("json"))

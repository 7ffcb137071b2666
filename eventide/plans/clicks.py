"""Clickstream jobs over `click_log`.

Event time is `ts` (epoch ms); arrival order is (`recv_ts`, `click_id`).
user_name and url are compared exactly: case, spaces and trailing slashes
matter. Each job is a function (spark, data_dir) -> DataFrame; the SQL
constants beside them state the same results in plain SQL over the tables and
are used by the tests as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import lateness, ranking, routing, windows
from eventide.sinks.outputs import delivered
from eventide.sources.tables import read_table

CLICK_COLUMNS = ["click_id", "user_name", "url", "ts", "recv_ts"]


def clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "click_log")


# --- filters and routing -------------------------------------------------------

def click_user_filter(spark: SparkSession, data_dir: str, user: str = "guest") -> DataFrame:
    """Clicks of one user, exact comparison."""
    return clicks(spark, data_dir).where(F.col("user_name") == F.lit(user))


CLICK_USER_FILTER_SQL = "SELECT * FROM click_log WHERE user_name = 'guest'"


def click_other_users(spark: SparkSession, data_dir: str, user: str = "guest") -> DataFrame:
    """Clicks of everyone but one user; null users drop out of the comparison."""
    return clicks(spark, data_dir).where(F.col("user_name") != F.lit(user))


CLICK_OTHER_USERS_SQL = "SELECT * FROM click_log WHERE user_name <> 'guest'"

ROUTES = (("crawler_7", "crawler"), ("qa_bot", "qa"), ("ops_monitor", "ops"))


def click_user_routing(spark: SparkSession, data_dir: str, routes=ROUTES) -> DataFrame:
    """Deliver clicks of named users to side outputs, all others to 'main'; returns them with their route."""
    rules = [(F.col("user_name") == F.lit(u), r) for u, r in routes]
    return delivered(routing.route(clicks(spark, data_dir), rules, default="main"), "route", "click_user_routing")


CLICK_USER_ROUTING_SQL = """
SELECT *, CASE user_name WHEN 'crawler_7' THEN 'crawler' WHEN 'qa_bot' THEN 'qa'
  WHEN 'ops_monitor' THEN 'ops' ELSE 'main' END AS route
FROM click_log
"""


# --- cleaning ------------------------------------------------------------------

def click_dedup_redelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per click_id: its first delivery (smallest recv_ts)."""
    return ranking.keep_extreme(clicks(spark, data_dir), ["click_id"], ["recv_ts"],
                                CLICK_COLUMNS, which="first")


CLICK_DEDUP_REDELIVERED_SQL = """
SELECT click_id, user_name, url, ts, recv_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY click_id ORDER BY recv_ts) AS rn FROM click_log)
WHERE rn = 1
"""

DAY_US = 86_400_000_000
HOUR_US = 3_600_000_000


def bad_time(ts_ms, recv_ts) -> F.Column:
    """Event time more than a day before or an hour after arrival."""
    r = F.unix_micros(F.col(recv_ts))
    return (F.col(ts_ms) < (r - F.lit(DAY_US)) / 1000) | (F.col(ts_ms) > (r + F.lit(HOUR_US)) / 1000)


def with_status(df: DataFrame, checks: list[tuple[F.Column, str]]) -> DataFrame:
    """Add status/reason from ordered checks; the first true check rejects the row."""
    reason = F.lit(None).cast("string")
    for pred, why in reversed(checks):
        reason = F.when(F.coalesce(pred, F.lit(False)), F.lit(why)).otherwise(reason)
    return (df.withColumn("reason", reason)
            .withColumn("status", F.when(F.col("reason").isNull(), F.lit("accepted"))
                        .otherwise(F.lit("rejected"))))


def validate_clicks(df: DataFrame) -> DataFrame:
    return with_status(df, [
        (F.col("user_name").isNull(), "no_user"),
        (F.col("url").isNull(), "no_url"),
        (bad_time("ts", "recv_ts"), "bad_time"),
    ])


def click_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted or rejected with a reason, one row per click; whole clicks go to a clean and a quarantine output."""
    checked = delivered(validate_clicks(clicks(spark, data_dir)), "status", "click_validation")
    return checked.select("click_id", "recv_ts", "status", "reason")


CLICK_VALIDATION_SQL = """
SELECT click_id, recv_ts, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason
FROM (SELECT click_id, recv_ts,
  CASE WHEN user_name IS NULL THEN 'no_user' WHEN url IS NULL THEN 'no_url'
       WHEN ts * 1000 < epoch_us(recv_ts) - 86400000000 OR ts * 1000 > epoch_us(recv_ts) + 3600000000
       THEN 'bad_time' END AS reason
  FROM click_log)
"""


# --- windowed counts ---------------------------------------------------------------

def _named_users(spark, data_dir):
    return clicks(spark, data_dir).where(F.col("user_name").isNotNull())


def user_click_tumble(spark: SparkSession, data_dir: str, size="10 seconds") -> DataFrame:
    """Clicks per user per tumbling event-time window."""
    out = windows.tumble(_named_users(spark, data_dir), "ts", size, ["user_name"],
                         {"clicks": ("count", F.lit(1))})
    return out.select("window_start", "window_end", "user_name", "clicks")


_WS10 = "ts - (((ts % 10000) + 10000) % 10000)"
_WS5 = "ts - (((ts % 5000) + 5000) % 5000)"

USER_CLICK_TUMBLE_SQL = f"""
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       user_name, count(*) AS clicks
FROM (SELECT user_name, {_WS10} AS ws FROM click_log WHERE user_name IS NOT NULL)
GROUP BY ws, user_name
"""


def user_click_sliding(spark: SparkSession, data_dir: str, size="10 seconds",
                       slide="5 seconds") -> DataFrame:
    """Clicks per user per hopping event-time window."""
    out = windows.hop(_named_users(spark, data_dir), "ts", size, slide, ["user_name"],
                      {"clicks": ("count", F.lit(1))})
    return out.select("window_start", "window_end", "user_name", "clicks")


USER_CLICK_SLIDING_SQL = f"""
SELECT make_timestamp(s * 1000) AS window_start, make_timestamp((s + 10000) * 1000) AS window_end,
       user_name, count(*) AS clicks
FROM (SELECT user_name, {_WS5} AS s FROM click_log WHERE user_name IS NOT NULL
      UNION ALL
      SELECT user_name, {_WS5} - 5000 AS s FROM click_log WHERE user_name IS NOT NULL)
GROUP BY s, user_name
"""


def user_click_sessions(spark: SparkSession, data_dir: str, gap="5 seconds") -> DataFrame:
    """Per-user sessions of event time; a gap over `gap` starts a new session."""
    out = windows.session(_named_users(spark, data_dir), "ts", gap, ["user_name"],
                          {"clicks": ("count", F.lit(1))},
                          start_name="session_start", end_name="session_end")
    return out.select("user_name", "session_start", "session_end", "clicks")


USER_CLICK_SESSIONS_SQL = """
WITH s AS (
  SELECT user_name, ts,
         CASE WHEN ts - lag(ts) OVER (PARTITION BY user_name ORDER BY ts) <= 5000 THEN 0 ELSE 1 END AS st
  FROM click_log WHERE user_name IS NOT NULL),
g AS (
  SELECT user_name, ts, sum(st) OVER (PARTITION BY user_name ORDER BY ts, st DESC
                                      ROWS UNBOUNDED PRECEDING) AS sid FROM s)
SELECT user_name, make_timestamp(min(ts) * 1000) AS session_start,
       make_timestamp((max(ts) + 5000) * 1000) AS session_end, count(*) AS clicks
FROM g GROUP BY user_name, sid
"""


def window_unique_visitors(spark: SparkSession, data_dir: str, size="10 seconds") -> DataFrame:
    """Exact distinct users per tumbling window.

    Two aggregation levels, (window, user) then window, so a window's users
    are counted in parallel instead of being collected into one set.
    """
    per_user = windows.tumble(_named_users(spark, data_dir), "ts", size, ["user_name"],
                              {"n": ("count", F.lit(1))})
    return (per_user.groupBy("window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("visitors")))


WINDOW_UNIQUE_VISITORS_SQL = f"""
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       count(DISTINCT user_name) AS visitors
FROM (SELECT user_name, {_WS10} AS ws FROM click_log WHERE user_name IS NOT NULL)
GROUP BY ws
"""


def window_views_per_visitor(spark: SparkSession, data_dir: str, size="10 seconds") -> DataFrame:
    """Views, distinct visitors and their ratio per tumbling window."""
    per_user = windows.tumble(_named_users(spark, data_dir), "ts", size, ["user_name"],
                              {"n": ("count", F.lit(1))})
    g = per_user.groupBy("window_start", "window_end").agg(
        F.sum("n").alias("views"), F.count(F.lit(1)).alias("visitors"))
    return g.withColumn("views_per_visitor", F.col("views") / F.col("visitors"))


WINDOW_VIEWS_PER_VISITOR_SQL = f"""
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       count(*) AS views, count(DISTINCT user_name) AS visitors,
       count(*) / count(DISTINCT user_name) AS views_per_visitor
FROM (SELECT user_name, {_WS10} AS ws FROM click_log WHERE user_name IS NOT NULL)
GROUP BY ws
"""


def window_unique_visitors_approx(spark: SparkSession, data_dir: str, size="10 seconds",
                                  rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per window (one sketch per window)."""
    out = windows.tumble_exprs(_named_users(spark, data_dir), "ts", size, [],
                               [F.approx_count_distinct("user_name", rsd).alias("visitors_approx")])
    return out.select("window_start", "window_end",
                      F.col("visitors_approx").cast("bigint").alias("visitors_approx"))


def url_view_count(spark: SparkSession, data_dir: str, size="10 seconds") -> DataFrame:
    """Views per URL per tumbling window, with bounds."""
    d = clicks(spark, data_dir).where(F.col("url").isNotNull())
    out = windows.tumble(d, "ts", size, ["url"], {"views": ("count", F.lit(1))})
    return out.select("window_start", "window_end", "url", "views")


URL_VIEW_COUNT_SQL = f"""
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       url, count(*) AS views
FROM (SELECT url, {_WS10} AS ws FROM click_log WHERE url IS NOT NULL)
GROUP BY ws, url
"""


def window_top_urls(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The n most viewed URLs per window; ties by url ascending."""
    counts = url_view_count(spark, data_dir)
    top = ranking.top_n(counts, ["window_start"], [F.col("views").desc(), F.col("url").asc()], n)
    return top.select("window_start", "window_end", "rank", "url", "views")


WINDOW_TOP_URLS_SQL = f"""
SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, url, views FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY views DESC, url) AS rank
  FROM ({URL_VIEW_COUNT_SQL}))
WHERE rank <= 2
"""


def window_last_click_per_url(spark: SparkSession, data_dir: str, size="10 seconds") -> DataFrame:
    """Per window and URL, the click with the latest event time (then latest arrival)."""
    d = clicks(spark, data_dir).where(F.col("url").isNotNull())
    d = windows.time_micros(d, "ts")
    size_us = windows._us(size)
    d = d.withColumn("_ws", F.col("_t") - F.pmod(F.col("_t"), F.lit(size_us)))
    last = ranking.keep_extreme(d, ["_ws", "url"], ["ts", "recv_ts", "click_id"],
                                ["click_id", "user_name", "ts", "recv_ts"], which="last")
    return last.select(
        F.timestamp_micros(F.col("_ws")).alias("window_start"),
        F.timestamp_micros(F.col("_ws") + F.lit(size_us)).alias("window_end"),
        "url", "click_id", "user_name", "ts", "recv_ts")


WINDOW_LAST_CLICK_PER_URL_SQL = f"""
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       url, click_id, user_name, ts, recv_ts FROM (
  SELECT *, {_WS10} AS ws,
         row_number() OVER (PARTITION BY {_WS10}, url ORDER BY ts DESC, recv_ts DESC, click_id DESC) AS rn
  FROM click_log WHERE url IS NOT NULL)
WHERE rn = 1
"""


def url_path_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct URL split on '/', empty segments kept."""
    urls = clicks(spark, data_dir).where(F.col("url").isNotNull()).select("url").distinct()
    return urls.select("url", F.split(F.col("url"), "/", -1).alias("segments"))


URL_PATH_SEGMENTS_SQL = """
SELECT DISTINCT url, string_split(url, '/') AS segments FROM click_log WHERE url IS NOT NULL
"""


# --- late data -----------------------------------------------------------------

ARRIVAL = ["recv_ts", "click_id"]


def late_click_labels(spark: SparkSession, data_dir: str, size_ms: int = 10_000,
                      delay_ms: int = 2_000, lateness_ms: int = 60_000) -> DataFrame:
    """on_time / late / too_late / invalid per click against the arrival-order watermark, each delivered apart."""
    d = clicks(spark, data_dir).select("click_id", "recv_ts", "ts")
    out = lateness.label_lateness(d, ARRIVAL, size_ms=size_ms, delay_ms=delay_ms,
                                  lateness_ms=lateness_ms)
    return delivered(out.select("click_id", "recv_ts", "ts", "window_end", "label"), "label", "late_click_labels")


_LABELS_CTE = """
WITH v AS (
  SELECT *, ts * 1000 <= epoch_us(recv_ts) + 3600000000 AS valid,
         ts - (((ts % {size}) + {size}) % {size}) + {size} AS wend FROM click_log),
m AS (
  SELECT *, max(CASE WHEN valid THEN ts END) OVER (
           ORDER BY recv_ts, click_id RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
           EXCLUDE GROUP) AS mx FROM v),
l AS (
  SELECT *, CASE WHEN NOT valid THEN 'invalid'
                 WHEN mx IS NULL OR mx - {delay} < wend THEN 'on_time'
                 WHEN mx - {delay} >= wend + {lateness} THEN 'too_late'
                 ELSE 'late' END AS label FROM m)
"""

LATE_CLICK_LABELS_SQL = _LABELS_CTE.format(size=10000, delay=2000, lateness=60000) + """
SELECT click_id, recv_ts, ts, make_timestamp(wend * 1000) AS window_end, label FROM l
"""


def late_click_counts(spark: SparkSession, data_dir: str, size_ms: int = 10_000,
                      delay_ms: int = 2_000, lateness_ms: int = 60_000) -> DataFrame:
    """Settled clicks per user and window, counting on-time and late rows only."""
    d = clicks(spark, data_dir).select("click_id", "recv_ts", "ts", "user_name")
    lab = lateness.label_lateness(d, ARRIVAL, size_ms=size_ms, delay_ms=delay_ms,
                                  lateness_ms=lateness_ms)
    kept = lab.where(F.col("label").isin(lateness.ON_TIME, lateness.LATE)
                     & F.col("user_name").isNotNull())
    out = windows.tumble(kept, "ts", size_ms, ["user_name"], {"clicks": ("count", F.lit(1))})
    return out.select("window_start", "window_end", "user_name", "clicks")


LATE_CLICK_COUNTS_SQL = _LABELS_CTE.format(size=10000, delay=2000, lateness=60000) + """
SELECT make_timestamp((wend - 10000) * 1000) AS window_start, make_timestamp(wend * 1000) AS window_end,
       user_name, count(*) AS clicks
FROM l WHERE label IN ('on_time', 'late') AND user_name IS NOT NULL
GROUP BY wend, user_name
"""


def url_view_count_stream(spark: SparkSession, data_dir: str, size_ms: int = 10_000,
                          delay_ms: int = 2_000) -> DataFrame:
    """Settled result of the streaming URL count: rows arriving after their window closed are dropped.

    The row-exact table form of the streaming job eventide.streaming.jobs.run_url_view_count.
    """
    d = clicks(spark, data_dir).select("click_id", "recv_ts", "ts", "url")
    lab = lateness.label_lateness(d, ARRIVAL, size_ms=size_ms, delay_ms=delay_ms, lateness_ms=0)
    kept = lab.where((F.col("label") == lateness.ON_TIME) & F.col("url").isNotNull())
    out = windows.tumble(kept, "ts", size_ms, ["url"], {"views": ("count", F.lit(1))})
    return out.select("window_start", "window_end", "url", "views")


LABELS_2S_CTE = _LABELS_CTE.format(size=10000, delay=2000, lateness=0)
URL_VIEW_COUNT_STREAM_SQL = LABELS_2S_CTE + """
SELECT make_timestamp((wend - 10000) * 1000) AS window_start, make_timestamp(wend * 1000) AS window_end,
       url, count(*) AS views
FROM l WHERE label = 'on_time' AND url IS NOT NULL
GROUP BY wend, url
"""


# --- payloads for files and topics ---------------------------------------------------

def click_line(sep: str = ",") -> F.Column:
    """user_name, url and ts joined by `sep`, nulls as empty strings."""
    return F.concat_ws(sep, F.coalesce(F.col("user_name"), F.lit("")),
                       F.coalesce(F.col("url"), F.lit("")),
                       F.coalesce(F.col("ts").cast("string"), F.lit("")))


def minute_lines(df: DataFrame) -> DataFrame:
    """(bucket, line): the arrival-minute folder name and the text line of each click."""
    return df.select(F.date_format("recv_ts", "yyyy-MM-dd HH-mm").alias("bucket"),
                     click_line().alias("line"))


MINUTE_LINES_SQL = """
SELECT strftime(recv_ts AT TIME ZONE 'UTC', '%Y-%m-%d %H-%M') AS bucket,
       concat_ws(',', coalesce(user_name, ''), coalesce(url, ''), coalesce(CAST(ts AS VARCHAR), '')) AS line
FROM click_log
"""


def click_topic_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value-only messages: the click as a comma-separated text line."""
    return clicks(spark, data_dir).select(click_line().alias("value"))


CLICK_TOPIC_VALUES_SQL = """
SELECT concat_ws(',', coalesce(user_name, ''), coalesce(url, ''), coalesce(CAST(ts AS VARCHAR), '')) AS value
FROM click_log
"""


def click_topic_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed messages: user as key bytes, URL as value bytes, in arrival order per key.

    A key's messages share a partition, as in a keyed topic; those without a key are spread.
    """
    return (clicks(spark, data_dir)
            .repartition(F.coalesce("user_name", F.concat(F.lit("\0"), F.col("click_id").cast("string"))))
            .select(F.encode("user_name", "UTF-8").alias("key"),
                    F.encode("url", "UTF-8").alias("value"),
                    "recv_ts", "click_id")
            .sortWithinPartitions("recv_ts", "click_id")
            .select("key", "value"))


CLICK_TOPIC_KEYED_SQL = """
SELECT encode(user_name) AS key, encode(url) AS value FROM click_log
"""

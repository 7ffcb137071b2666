"""Shopper behaviour jobs over `behavior_log` (event time in epoch seconds)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import ranking, windows
from eventide.sources.tables import read_table


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose behaviour is exactly 'pv' (variants such as 'PV' or ' pv' are not views)."""
    return read_table(spark, data_dir, "behavior_log").where(F.col("behavior") == "pv")


def item_view_count(spark: SparkSession, data_dir: str, size="1 hour",
                    slide="5 minutes") -> DataFrame:
    """Views per item per sliding window; counted per 5-minute pane before windows are formed."""
    out = windows.hop(page_views(spark, data_dir), "ts", size, slide, ["item_id"],
                      {"views": ("count", F.lit(1))}, kind="epoch_s")
    return out.select("window_start", "window_end", "item_id", "views")


ITEM_VIEW_COUNT_SQL = """
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 3600) * 1000000) AS window_end,
       item_id, count(*) AS views
FROM (SELECT item_id, ts - (((ts % 300) + 300) % 300) - 300 * unnest(generate_series(0, 11)) AS ws
      FROM behavior_log WHERE behavior = 'pv')
GROUP BY ws, item_id
"""


def hot_items(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The n most viewed items per sliding window; ties by item_id ascending."""
    counts = item_view_count(spark, data_dir)
    top = ranking.top_n(counts, ["window_start"], [F.col("views").desc(), F.col("item_id").asc()], n)
    return top.select("window_start", "window_end", "rank", "item_id", "views")


HOT_ITEMS_SQL = f"""
SELECT window_start, window_end, CAST(rank AS INTEGER) AS rank, item_id, views FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY views DESC, item_id) AS rank
  FROM ({ITEM_VIEW_COUNT_SQL}))
WHERE rank <= 3
"""


def behavior_hourly_pv_uv(spark: SparkSession, data_dir: str, size="1 hour") -> DataFrame:
    """Page views and distinct viewing users per hour of event time.

    Users are counted in two aggregation levels, (hour, user) then hour, so a
    busy hour is counted in parallel.
    """
    per_user = windows.tumble(page_views(spark, data_dir), "ts", size, ["user_id"],
                              {"n": ("count", F.lit(1))}, kind="epoch_s")
    return (per_user.groupBy("window_start", "window_end")
            .agg(F.sum("n").alias("pv"), F.count(F.lit(1)).alias("uv")))


BEHAVIOR_HOURLY_PV_UV_SQL = """
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 3600) * 1000000) AS window_end,
       count(*) AS pv, count(DISTINCT user_id) AS uv
FROM (SELECT user_id, ts - (((ts % 3600) + 3600) % 3600) AS ws FROM behavior_log WHERE behavior = 'pv')
GROUP BY ws
"""

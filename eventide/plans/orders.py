"""Order and order-detail joins over `shop_orders` and `order_details`.

Keys are compared exactly and repeated rows on either side multiply the
pairs. Time-bounded joins are band joins on (order_id, time bucket).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators import joins, windows
from eventide.sources.tables import read_table

PAIR_COLUMNS = ["order_id", "user_name", "order_ts", "detail_id", "sku_name", "qty", "detail_ts"]


def orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_orders").select(
        "order_id", "user_name", F.col("ts").alias("order_ts"))


def details(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_details").select(
        "order_id", "detail_id", "sku_name", "qty", F.col("ts").alias("detail_ts"))


def order_detail_inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (order, detail) pair with equal order_id, whatever their times."""
    return orders(spark, data_dir).join(details(spark, data_dir), "order_id").select(*PAIR_COLUMNS)


_PAIRS_SQL = """
SELECT o.order_id, o.user_name, o.ts AS order_ts, d.detail_id, d.sku_name, d.qty, d.ts AS detail_ts
FROM shop_orders o {how} JOIN order_details d ON o.order_id = d.order_id {cond}
"""

ORDER_DETAIL_INNER_JOIN_SQL = _PAIRS_SQL.format(how="", cond="")


def order_detail_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order row, with its details or nulls."""
    return orders(spark, data_dir).join(details(spark, data_dir), "order_id", "left").select(*PAIR_COLUMNS)


ORDER_DETAIL_LEFT_JOIN_SQL = _PAIRS_SQL.format(how="LEFT", cond="")


def order_detail_full_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join keeping both sides' order ids."""
    d = details(spark, data_dir).withColumnRenamed("order_id", "detail_order_id")
    j = joins.full_outer_join(orders(spark, data_dir), d, "order_id", "detail_order_id")
    return j.select("order_id", "detail_order_id", "user_name", "order_ts", "detail_id",
                    "sku_name", "qty", "detail_ts")


ORDER_DETAIL_FULL_JOIN_SQL = """
SELECT o.order_id, d.order_id AS detail_order_id, o.user_name, o.ts AS order_ts, d.detail_id, d.sku_name,
       d.qty, d.ts AS detail_ts
FROM shop_orders o FULL OUTER JOIN order_details d ON o.order_id = d.order_id
"""


def _band(spark, data_dir, bound_ms):
    j = joins.band_join(orders(spark, data_dir), details(spark, data_dir), ["order_id"],
                        "order_ts", "detail_ts", -bound_ms, bound_ms)
    return j.select(*PAIR_COLUMNS)


def order_detail_interval_join(spark: SparkSession, data_dir: str, bound_ms: int = 2000) -> DataFrame:
    """Pairs whose detail time is within bound_ms before or after the order time."""
    return _band(spark, data_dir, bound_ms)


ORDER_DETAIL_INTERVAL_JOIN_SQL = _PAIRS_SQL.format(
    how="", cond="AND d.ts - o.ts BETWEEN -2000 AND 2000")


def order_detail_join_ttl(spark: SparkSession, data_dir: str, ttl_ms: int = 10_000) -> DataFrame:
    """Regular join whose rows are forgotten after ttl_ms of event time: pairs at most ttl apart."""
    return _band(spark, data_dir, ttl_ms)


ORDER_DETAIL_JOIN_TTL_SQL = _PAIRS_SQL.format(
    how="", cond="AND d.ts - o.ts BETWEEN -10000 AND 10000")


def order_detail_window_join(spark: SparkSession, data_dir: str, size_ms: int = 10_000) -> DataFrame:
    """Pairs with equal order_id in the same tumbling window."""
    j = joins.window_join(orders(spark, data_dir), details(spark, data_dir), ["order_id"],
                          "order_ts", "detail_ts", size_ms)
    return j.select("window_start", "window_end", "order_id", "order_ts", "detail_id",
                    "sku_name", "detail_ts")


ORDER_DETAIL_WINDOW_JOIN_SQL = """
SELECT make_timestamp((o.ts - (((o.ts % 10000) + 10000) % 10000)) * 1000) AS window_start,
       make_timestamp((o.ts - (((o.ts % 10000) + 10000) % 10000) + 10000) * 1000) AS window_end,
       o.order_id, o.ts AS order_ts, d.detail_id, d.sku_name, d.ts AS detail_ts
FROM shop_orders o JOIN order_details d ON o.order_id = d.order_id
 AND o.ts - (((o.ts % 10000) + 10000) % 10000) = d.ts - (((d.ts % 10000) + 10000) % 10000)
"""


def order_revenue_per_minute(spark: SparkSession, data_dir: str, size_ms: int = 60_000) -> DataFrame:
    """Orders and revenue per minute of order time, each order counted once.

    Exact repeats of an order row are collapsed first (an order id names one
    order); orders with a null time or amount are left out of the windows
    and of the sum respectively.
    """
    o = (read_table(spark, data_dir, "shop_orders").where(F.col("ts").isNotNull())
         .dropDuplicates(["order_id"]))
    out = windows.tumble(o, "ts", size_ms, [], {"orders": ("count", F.lit(1)),
                                                 "revenue": ("sum", F.col("amount"))})
    return out.select("window_start", "window_end", "orders", "revenue")


ORDER_REVENUE_PER_MINUTE_SQL = """
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 60000) * 1000) AS window_end,
       count(*) AS orders, sum(amount) AS revenue
FROM (SELECT DISTINCT order_id, amount, ts - (((ts % 60000) + 60000) % 60000) AS ws
      FROM shop_orders WHERE ts IS NOT NULL)
GROUP BY ws
"""

"""Reports on shoppers, from the pages they see to the orders they place.

Clicks count once, as first received. Names, URLs and ids are compared exactly
unless a report says otherwise. Busy users are split by the block scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.operators.scan import HotKeyBlocks, running
from eventide.plans import clicks
from eventide.session import cut_lineage
from eventide.sinks.outputs import delivered
from eventide.sources.tables import read_table


def order_click_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order with the last page its user clicked before it, and how many clicks led to it."""
    orders = read_table(spark, data_dir, "shop_orders").dropDuplicates(["order_id"]).select("order_id", "user_name", "amount", "ts")
    valid = clicks.validate_clicks(clicks.click_dedup_redelivered(spark, data_dir)).where("status = 'accepted'")
    seen = valid.select("user_name", "ts", F.lit(0).alias("_kind"), F.struct("ts", "click_id", "url").alias("_click"))
    both = orders.withColumn("_kind", F.lit(1)).unionByName(seen, allowMissingColumns=True)
    sizes = clicks.clicks(spark, data_dir).select("user_name", "ts").unionByName(read_table(spark, data_dir, "shop_orders").select("user_name", "ts"))
    # At equal times clicks come first, so they count for the order.
    out = running(both, ["user_name"], ["ts", "_kind"], HotKeyBlocks("ts", 10, timestamp=False, sizes=sizes),
                  {"clicks_before": ("count", F.col("_click")), "_last": ("max", F.col("_click"))}, peers=True)
    return out.where("_kind = 1").select("order_id", "user_name", "amount", F.col("ts").alias("order_ts"), "clicks_before",
                                         F.col("_last.url").alias("last_url"), F.col("_last.ts").alias("last_click_ts"))


_FIRST_CLICKS = f"c AS ({clicks.CLICK_DEDUP_REDELIVERED_SQL})"

ORDER_CLICK_ATTRIBUTION_SQL = f"""
WITH {_FIRST_CLICKS},
v AS (SELECT * FROM c WHERE url IS NOT NULL
      AND ts * 1000 BETWEEN epoch_us(recv_ts) - 86400000000 AND epoch_us(recv_ts) + 3600000000),
m AS (SELECT o.order_id, o.user_name, o.amount, o.ts AS order_ts, v.click_id, v.url, v.ts,
             row_number() OVER (PARTITION BY o.order_id ORDER BY v.ts DESC NULLS LAST, v.click_id DESC) AS k,
             count(v.click_id) OVER (PARTITION BY o.order_id) AS clicks_before
      FROM (SELECT DISTINCT * FROM shop_orders) o LEFT JOIN v ON v.user_name = o.user_name AND v.ts <= o.ts)
SELECT order_id, user_name, amount, order_ts, clicks_before, url AS last_url, ts AS last_click_ts FROM m WHERE k = 1
"""


def order_reconciliation(spark: SparkSession, data_dir: str, bound_ms: int = 2000) -> DataFrame:
    """Every order id with the state of its details: matched, mistimed, missing_details or missing_order.

    Each state is delivered as an output of its own.
    """
    orders = read_table(spark, data_dir, "shop_orders").dropDuplicates(["order_id"]).select("order_id", F.col("ts").alias("_ordered"), F.lit(True).alias("_known"))
    details = read_table(spark, data_dir, "order_details").dropDuplicates(["detail_id"]).select("order_id", "detail_id", "ts")
    near = (F.col("ts") - F.col("_ordered")).between(-bound_ms, bound_ms)
    counts = details.join(orders, "order_id", "full").groupBy("order_id").agg(
        F.count("detail_id").alias("details"), F.count_if(near).alias("in_time"), F.max("_known").alias("_known"))
    status = (F.when(F.col("_known").isNull(), "missing_order").when(F.col("details") == 0, "missing_details")
              .when(F.col("in_time") == F.col("details"), "matched").otherwise("mistimed"))
    return delivered(counts.select("order_id", status.alias("status"), "details", "in_time"), "status", "order_reconciliation")


ORDER_RECONCILIATION_SQL = """
WITH o AS (SELECT DISTINCT order_id, ts FROM shop_orders),
d AS (SELECT DISTINCT order_id, detail_id, ts FROM order_details),
n AS (SELECT order_id, (SELECT count(*) FROM d WHERE d.order_id = i.order_id) AS details,
             (SELECT count(*) FROM d JOIN o USING (order_id) WHERE order_id = i.order_id AND abs(d.ts - o.ts) <= 2000) AS in_time
      FROM (SELECT order_id FROM o UNION SELECT order_id FROM d) i)
SELECT order_id, CASE WHEN order_id NOT IN (SELECT order_id FROM o) THEN 'missing_order' WHEN details = 0 THEN 'missing_details'
                      WHEN details = in_time THEN 'matched' ELSE 'mistimed' END AS status, details, in_time
FROM n
"""


def page_transitions(spark: SparkSession, data_dir: str, gap_ms: int = 5000) -> DataFrame:
    """How often one page follows another within a user's session, by how many users, and its share.

    A page is a URL without its query. A gap of more than `gap_ms` ends a session.
    """
    seen = clicks.click_dedup_redelivered(spark, data_dir).where("user_name is not null and url is not null")
    seen = seen.select("user_name", F.struct("ts", "click_id", F.substring_index("url", "?", 1).alias("page")).alias("click"))
    sizes = clicks.clicks(spark, data_dir).where("user_name is not null").select("user_name", F.struct("ts").alias("click"))
    steps = running(seen, ["user_name"], ["click"], HotKeyBlocks("click.ts", 10, timestamp=False, sizes=sizes),
                    {"before": ("max", F.col("click"))}, earlier=True)
    steps = steps.where(F.col("click.ts") - F.col("before.ts") <= gap_ms).select(
        "user_name", F.col("before.page").alias("from_page"), F.col("click.page").alias("to_page"))
    per_user = steps.groupBy("from_page", "to_page", "user_name").agg(F.count("*").alias("n"))
    pairs = cut_lineage(per_user.groupBy("from_page", "to_page").agg(F.sum("n").alias("transitions"), F.count("*").alias("users")))
    totals = pairs.groupBy("from_page").agg(F.sum("transitions").alias("_all"))
    return pairs.join(totals, "from_page").select("from_page", "to_page", "transitions", "users", (F.col("transitions") / F.col("_all")).alias("share"))


PAGE_TRANSITIONS_SQL = f"""
WITH {_FIRST_CLICKS},
s AS (SELECT user_name, ts, string_split(url, '?')[1] AS to_page, lag(string_split(url, '?')[1]) OVER w AS from_page, lag(ts) OVER w AS before
      FROM c WHERE user_name IS NOT NULL AND url IS NOT NULL WINDOW w AS (PARTITION BY user_name ORDER BY ts, click_id))
SELECT from_page, to_page, count(*) AS transitions, count(DISTINCT user_name) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM s WHERE ts - before <= 5000 GROUP BY from_page, to_page
"""


def item_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item, how many of its viewers favoured, carted or bought it once they had seen it."""
    at = lambda kind: F.when(F.col("behavior") == kind, F.col("ts"))
    users = read_table(spark, data_dir, "behavior_log").groupBy("item_id", "user_id").agg(
        F.min(at("pv")).alias("seen"), *[F.max(at(k)).alias(k) for k in ("fav", "cart", "buy")]).where("seen is not null")
    after = lambda kind: F.count_if(F.col(kind) >= F.col("seen"))
    counts = users.groupBy("item_id").agg(F.count("*").alias("viewers"), after("fav").alias("favoured"), after("cart").alias("carted"), after("buy").alias("bought"))
    return counts.withColumn("conversion", F.col("bought") / F.col("viewers"))


ITEM_CONVERSION_SQL = """
WITH v AS (SELECT item_id, user_id, min(ts) AS seen FROM behavior_log WHERE behavior = 'pv' GROUP BY item_id, user_id)
SELECT item_id, count(DISTINCT user_id) AS viewers, count(DISTINCT user_id) FILTER (behavior = 'fav') AS favoured,
       count(DISTINCT user_id) FILTER (behavior = 'cart') AS carted, count(DISTINCT user_id) FILTER (behavior = 'buy') AS bought,
       count(DISTINCT user_id) FILTER (behavior = 'buy') / count(DISTINCT user_id) AS conversion
FROM v JOIN behavior_log b USING (item_id, user_id) WHERE b.ts >= v.seen GROUP BY item_id
"""

#: Named SQL functions. form_text decodes + and %XX; text that isn't valid UTF-8 behind them stays as written.
SEARCH_TERM_FUNCTIONS = (
    """CREATE OR REPLACE TEMPORARY FUNCTION form_text(raw STRING) RETURNS STRING RETURN
       CASE WHEN raw RLIKE r'%(?![0-9A-Fa-f]{2})' THEN raw
            WHEN regexp_count(try_url_decode(raw), '�') > regexp_count(raw, '(?i)%EF%BF%BD|�') THEN raw
            ELSE try_url_decode(raw) END""",
    r"""CREATE OR REPLACE TEMPORARY FUNCTION search_term(url STRING) RETURNS STRING RETURN
        nullif(trim(lower(form_text(regexp_extract(url, r'^/search\?(?:[^&]*&)*?q=([^&]*)', 1)))), '')""",
)


def search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches and visitors per search term, whatever the term's case and encoding.

    Defines the SQL function search_term(url) in the session and uses it over a view of the clicks.
    """
    for statement in SEARCH_TERM_FUNCTIONS:
        spark.sql(statement)
    clicks.click_dedup_redelivered(spark, data_dir).createOrReplaceTempView("first_clicks")
    per_user = spark.sql("""SELECT term, user_name, count(*) AS n FROM (SELECT search_term(url) AS term, user_name FROM first_clicks)
                            WHERE term IS NOT NULL GROUP BY term, user_name""")
    return per_user.groupBy("term").agg(F.sum("n").alias("searches"), F.count("user_name").alias("visitors"))


def sku_basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products that share an order: how many orders, and the share among each one's orders."""
    named = read_table(spark, data_dir, "order_details").where("sku_name is not null")
    baskets = cut_lineage(named.select("order_id", F.lower(F.trim("sku_name")).alias("sku")).distinct())
    a, b = (baskets.withColumnRenamed("sku", f"sku_{x}") for x in "ab")
    out = a.join(b, "order_id").where("sku_a < sku_b").groupBy("sku_a", "sku_b").agg(F.count("*").alias("orders"))
    sizes = baskets.groupBy("sku").agg(F.count("*").alias("n"))
    for x in "ab":
        out = out.join(sizes.select(F.col("sku").alias(f"sku_{x}"), F.col("n").alias(f"n_{x}")), f"sku_{x}")
    return out.select("sku_a", "sku_b", "orders", (F.col("orders") / F.col("n_a")).alias("confidence_ab"), (F.col("orders") / F.col("n_b")).alias("confidence_ba"))


SKU_BASKET_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT order_id, lower(trim(sku_name)) AS sku FROM order_details WHERE sku_name IS NOT NULL),
n AS (SELECT sku, count(*) AS n FROM b GROUP BY sku)
SELECT x.sku AS sku_a, y.sku AS sku_b, count(*) AS orders, count(*) / any_value(p.n) AS confidence_ab, count(*) / any_value(q.n) AS confidence_ba
FROM b x JOIN b y ON x.order_id = y.order_id AND x.sku < y.sku JOIN n p ON p.sku = x.sku JOIN n q ON q.sku = y.sku
GROUP BY x.sku, y.sku
"""

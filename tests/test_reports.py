"""Report jobs: search terms against a direct reading of the URLs, callers' own rules, and separate outputs."""

from __future__ import annotations

import os
from collections import defaultdict
from urllib.parse import unquote_to_bytes

import pandas as pd
import pytest

from eventide.operators import scan
from eventide.plans import clicks, sensor_reports, shop_reports
from eventide.sinks.outputs import delivered


def term(url):
    """The search term of a URL, read step by step."""
    found = [p[2:] for p in (url or "").removeprefix("/search?").split("&") if p.startswith("q=")] if (url or "").startswith("/search?") else []
    if not found:
        return None
    text = found[0]
    hexed = all(len(x) > 1 and set(x[:2]) <= set("0123456789abcdefABCDEF") for x in text.split("%")[1:])
    try:
        text = unquote_to_bytes(text.replace("+", " ")).decode() if hexed else text
    except UnicodeDecodeError:
        pass
    return text.lower().strip(" ") or None


def test_search_term_function(spark):
    for statement in shop_reports.SEARCH_TERM_FUNCTIONS:
        spark.sql(statement)
    urls = ["/search?q=Caf%C3%A9+au", "/search?q=café%20AU", "/search?a=1&q=x&q=y", "/search?q=", "/search?q=+", "/search?xq=1", "/Search?q=a", None,
            "/search?q=50%", "/search?q=A+%zz", "/search?q=%C3+A", "/search?q=%EF%BF%BD", "/search?q=%2B1", "/search?q=%+1", "/search", "/search?&&q=Z"]
    rows = spark.createDataFrame([(u,) for u in urls], "url string").selectExpr("url", "search_term(url) AS term").collect()
    assert {r.url: r.term for r in rows} == {u: term(u) for u in urls}


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_search_terms(spark, request, where):
    data_dir = request.getfixturevalue(where)
    searches, visitors = defaultdict(int), defaultdict(set)
    for r in clicks.click_dedup_redelivered(spark, data_dir).collect():
        if t := term(r.url):
            searches[t] += 1
            visitors[t] |= {r.user_name} - {None}
    got = {r.term: (r.searches, r.visitors) for r in shop_reports.search_terms(spark, data_dir).collect()}
    assert got == {t: (n, len(visitors[t])) for t, n in searches.items()}


def test_callers_own_rules(spark, tiny):
    def spikes(state, row):
        return state, [{"sensor_id": row["sensor_id"], "peak": row["vc"]}] if row["vc"] > 100 else []

    sunk = []
    found = sensor_reports.sensor_flood_incidents(spark, tiny, rule=spikes, schema="sensor_id string, peak int", sink=sunk.append)
    assert found.count() == sunk[0].count() > 0 and found.where("peak <= 100").isEmpty()

    def top(rows):
        return pd.DataFrame({"sensor_id": rows["sensor_id"][:1], "window_start": rows["window_start"][:1], "top": [rows["vc"].max()]})

    tops = sensor_reports.sensor_time_weighted_level(spark, tiny, fn=top, schema="sensor_id string, window_start timestamp, top int")
    assert tops.count() == sensor_reports.sensor_time_weighted_level(spark, tiny).count()


def test_outputs_are_delivered_apart(spark):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "id int, label string")
    out = delivered(rows, "label", "apart")
    assert sorted(map(tuple, out.collect())) == [(1, "a"), (2, "b"), (3, None)]
    assert {os.path.basename(os.path.dirname(f)) for f in out.inputFiles()} == {"label=a", "label=b", "label=__HIVE_DEFAULT_PARTITION__"}
    assert delivered(rows.where("id > 9"), "label", "apart").count() == 0


@pytest.fixture()
def busy_user(spark, scratch_dir):
    """Made-up clicks of one busy user, a page every second, and three orders."""
    seen = spark.range(400).selectExpr("id AS click_id", "'ann' AS user_name", "concat('/p', id % 3, '?n=', id) AS url", "id * 1000 AS ts", "timestamp_millis(id * 1000) AS recv_ts")
    seen.write.parquet(f"{scratch_dir}/click_log.parquet")
    orders = spark.range(3).selectExpr("concat('o', id) AS order_id", "'ann' AS user_name", "1.0D AS amount", "id * 100000 AS ts")
    orders.write.parquet(f"{scratch_dir}/shop_orders.parquet")
    return scratch_dir


def test_transitions_set_no_clicks_aside(spark, busy_user, monkeypatch):
    """Finding each click's predecessor writes only where the busy user's blocks begin."""
    aside = []
    monkeypatch.setattr(scan, "cut_lineage", lambda df: aside.append(df.count()) or df)
    got = shop_reports.page_transitions(spark, busy_user).collect()
    assert {(r.from_page, r.to_page, r.transitions, r.users, r.share) for r in got} == {("/p0", "/p1", 133, 1, 1.0), ("/p1", "/p2", 133, 1, 1.0), ("/p2", "/p0", 133, 1, 1.0)}
    assert aside == [1]


def test_busy_buyers_are_found_in_the_raw_tables(spark, busy_user, monkeypatch):
    """Counting rows per user reads the tables as they are, without picking first deliveries again."""
    plans = []
    monkeypatch.setattr(scan, "cut_lineage", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or df)
    got = shop_reports.order_click_attribution(spark, busy_user).collect()
    assert {(r.order_id, r.clicks_before, r.last_url) for r in got} == {("o0", 1, "/p0?n=0"), ("o1", 101, "/p1?n=100"), ("o2", 201, "/p2?n=200")}
    assert len(plans) == 1 and "Aggregate [click_id" not in plans[0]

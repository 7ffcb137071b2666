"""Property checks with generated rows: tokenizing follows Java's split, routes partition the input."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventide.functions.text import split_tokens
from eventide.operators.routing import route


def java_split(line: str) -> list[str]:
    """String.split(" ") semantics: trailing empty tokens dropped; "" gives [""]."""
    if line == "":
        return [""]
    parts = line.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


lines = st.lists(st.text(alphabet=" ab\t,", max_size=8), min_size=1, max_size=20)


@settings(max_examples=20, deadline=None)
@given(lines)
def test_split_tokens_matches_java(spark, rows):
    df = spark.createDataFrame([(r,) for r in rows], "line string")
    got = [r.t for r in df.select(split_tokens(F.col("line")).alias("t")).collect()]
    assert got == [java_split(r) for r in rows]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.sampled_from(["qa_bot", "crawler_7", " qa_bot", None, "x"]), min_size=1, max_size=30))
def test_routes_partition_the_input(spark, users):
    df = spark.createDataFrame([(u,) for u in users], "user_name string")
    out = route(df, [(F.col("user_name") == "crawler_7", "crawler"), (F.col("user_name") == "qa_bot", "qa")])
    counts = {r.route: r["count"] for r in out.groupBy("route").count().collect()}
    assert sum(counts.values()) == len(users)
    assert counts.get("qa", 0) == users.count("qa_bot")
    assert counts.get("crawler", 0) == users.count("crawler_7")


rows_strategy = st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 50), st.integers(-5, 30)),
                         min_size=1, max_size=60)


@settings(max_examples=15, deadline=None)
@given(rows_strategy, st.integers(1, 6))
def test_block_scan_equals_sequential_fold(spark, rows, block_rows):
    """Running sum, max and lag from the block scan equal a plain sequential fold per key."""
    from eventide.operators.scan import HotKeyBlocks, lag_in_order, running
    data = [(i, k, t, v) for i, (k, t, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, k string, t long, v long")
    blocks = HotKeyBlocks("t", 1, hot_rows=2, timestamp=False, block_rows=block_rows)
    out = running(df, ["k"], ["t", "id"], blocks, {"s": ("sum", F.col("v")), "m": ("max", F.col("v"))})
    got = {r.id: (r.s, r.m) for r in out.collect()}
    lag = lag_in_order(df, ["k"], ["t", "id"], HotKeyBlocks("t", 1, hot_rows=2, timestamp=False,
                                                             block_rows=block_rows), 2, {"v": "p"})
    got_lag = {r.id: r.p for r in lag.collect()}
    want, want_lag = {}, {}
    for key in {k for _, k, _, _ in data}:
        seq = sorted([d for d in data if d[1] == key], key=lambda d: (d[2], d[0]))
        total, best = 0, None
        for j, (i, _k, _t, v) in enumerate(seq):
            total += v
            best = v if best is None else max(best, v)
            want[i] = (total, best)
            want_lag[i] = seq[j - 2][3] if j >= 2 else None
    assert got == want
    assert got_lag == want_lag


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["u", "v"]), st.integers(0, 60)), min_size=1, max_size=40),
       st.integers(0, 10))
def test_sessions_and_frame_extrema_equal_brute_force(spark, rows, gap):
    """Sessions (gap in ms) and trailing 5 ms frame max/min equal direct computations."""
    from eventide.operators.scan import trailing_range_extrema
    from eventide.operators.windows import session
    data = [(i, k, t, (t * 7) % 13) for i, (k, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, k string, t long, v long")
    old = (spark.conf.get("eventide.scan.hotRows"), spark.conf.get("eventide.scan.blockRows"))
    spark.conf.set("eventide.scan.hotRows", "3")
    spark.conf.set("eventide.scan.blockRows", "2")
    try:
        s = session(df, "t", gap, ["k"], {"n": ("count", F.lit(1))}, block_ms=1)
        got = sorted((r.k, int(r.window_start.timestamp() * 1000), int(r.window_end.timestamp() * 1000), r.n)
                     for r in s.collect())
        ext = {r.id: (r.max_value, r.min_value)
               for r in trailing_range_extrema(df, ["k"], "t", 5, "v", "id").collect()}
    finally:
        spark.conf.set("eventide.scan.hotRows", old[0])
        spark.conf.set("eventide.scan.blockRows", old[1])
    want = []
    for key in sorted({k for _, k, _, _ in data}):
        ts = sorted(t for _, k, t, _ in data if k == key)
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if t - last > gap:
                want.append((key, start, last + gap, n))
                start, n = t, 0
            last, n = t, n + 1
        want.append((key, start, last + gap, n))
    assert got == sorted(want)
    for i, k, t, _v in data:
        frame = [v for _, k2, t2, v in data if k2 == k and t - 5 <= t2 <= t]
        assert ext[i] == (max(frame), min(frame))


@settings(max_examples=12, deadline=None)
@given(st.lists(st.integers(0, 30_000), min_size=1, max_size=40))
def test_late_labels_equal_brute_force(spark, times):
    """Labels against the greatest earlier event time, rows arriving one per second."""
    import datetime as dt

    from eventide.operators.lateness import label_lateness
    base = dt.datetime(2026, 6, 1, 9, 0, tzinfo=dt.timezone.utc)
    data = [(i, t, base + dt.timedelta(seconds=i)) for i, t in enumerate(times)]
    df = spark.createDataFrame(data, "click_id long, ts long, recv_ts timestamp")
    old = (spark.conf.get("eventide.scan.hotRows"), spark.conf.get("eventide.scan.blockRows"))
    spark.conf.set("eventide.scan.hotRows", "3")
    spark.conf.set("eventide.scan.blockRows", "2")
    try:
        got = {r.click_id: r.label for r in label_lateness(
            df, ["recv_ts", "click_id"], size_ms=10_000, delay_ms=2_000, lateness_ms=5_000).collect()}
    finally:
        spark.conf.set("eventide.scan.hotRows", old[0])
        spark.conf.set("eventide.scan.blockRows", old[1])
    want, m = {}, None
    for i, t in enumerate(times):
        end = t - t % 10_000 + 10_000
        if m is None or m - 2_000 < end:
            want[i] = "on_time"
        elif m - 2_000 >= end + 5_000:
            want[i] = "too_late"
        else:
            want[i] = "late"
        m = t if m is None else max(m, t)
    assert got == want


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(-30_000, 30_000), st.integers(0, 9)),
                min_size=1, max_size=30))
def test_hop_and_cumulate_equal_brute_force(spark, rows):
    """Hopping (10 s every 4 s) and cumulative (2 s steps to 10 s) sums equal direct window checks."""
    from eventide.operators.windows import cumulate, hop
    df = spark.createDataFrame(rows, "k string, t long, v long")
    agg = {"s": ("sum", F.col("v"))}

    def ms(x):
        return int(x.timestamp() * 1000)

    got = {(r.k, ms(r.window_start)): r.s for r in hop(df, "t", 10_000, 4_000, ["k"], agg).collect()}
    want = {}
    for k, t, v in rows:
        for start in range(t - t % 4000 - 12_000, t + 1, 4000):
            if start <= t < start + 10_000:
                want[(k, start)] = want.get((k, start), 0) + v
    assert got == want
    got = {(r.k, ms(r.window_start), ms(r.window_end)): r.s
           for r in cumulate(df, "t", 2_000, 10_000, ["k"], agg).collect()}
    want = {}
    for k, t, v in rows:
        p = t - t % 10_000
        for end in range(p + 2_000, p + 10_001, 2_000):
            if t < end:
                want[(k, p, end)] = want.get((k, p, end), 0) + v
    assert got == want

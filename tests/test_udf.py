"""Caller-function entry points on small rows."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from eventide.operators import udf


def _clicks(spark):
    return spark.createDataFrame(
        [("u1", "/a", 1000), ("u2", "/a", 2000), ("u1", "/c", 3000), ("u1", "/b", 4000),
         ("u2", "/a", 9999), ("u3", "/c", 10000)], "user string, url string, ts long")


def test_scalar_and_flat_map(spark):
    upper = udf.udf_scalar(lambda s: s.str.upper(), "string")
    df = _clicks(spark)
    assert [r[0] for r in df.select(upper("url")).collect()][:2] == ["/A", "/A"]

    def split_path(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = [(u, p) for u, url in zip(pdf.user, pdf.url) for p in url.split("/") if p]
        return pd.DataFrame(rows, columns=["user", "part"])

    out = udf.udtf_flat_map(df, split_path, "user string, part string")
    assert out.count() == 6


def test_window_aggregate_and_process(spark):
    df = _clicks(spark)
    agg = udf.udaf_window(df, "ts", "10 seconds", [], "user", lambda s: s.nunique(), "long", out="uv")
    got = sorted((int(r.window_start.timestamp() * 1000), r.uv) for r in agg.collect())
    assert got == [(0, 2), (10000, 1)]

    def summary(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"window_start": [pdf.window_start.iloc[0]], "views": [len(pdf)],
                             "users": [pdf.user.nunique()]})

    pw = udf.process_window(df, "ts", "10 seconds", [], summary,
                            "window_start timestamp, views long, users long")
    assert sorted((r.views, r.users) for r in pw.collect()) == [(1, 1), (5, 2)]


def test_process_keyed_fold(spark):
    df = _clicks(spark)

    def step(state, row):
        n = (state or 0) + 1
        return n, [{"user": row["user"], "ts": row["ts"], "n": n}]

    out = udf.process_keyed(df, ["user"], ["ts"], step, "user string, ts long, n long")
    got = {(r.user, r.ts): r.n for r in out.collect()}
    assert got[("u1", 4000)] == 3 and got[("u2", 9999)] == 2 and got[("u3", 10000)] == 1


def test_sink_custom(spark, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    os.makedirs(src)
    _clicks(spark).write.parquet(f"{src}/clicks")
    stream = spark.readStream.schema("user string, url string, ts long").parquet(f"{src}/clicks")
    seen = []
    q = udf.sink_custom(stream, lambda b, i: seen.append(b.count()), f"{scratch_dir}/ck")
    q.awaitTermination()
    assert sum(seen) == 6

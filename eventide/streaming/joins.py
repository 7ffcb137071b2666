"""Stream-stream joins bounded by watermarks.

Spark keeps both inputs of a stream-stream join in the state store. A time
range in the join condition together with a watermark on each input lets it
drop rows that can no longer match, so state stays bounded. The joins add a
time bucket to the equi-join keys, as the table form does, so a hot key's
rows are only compared within nearby buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import job_folder
from eventide.sinks import upsert_log
from eventide.sources.tables import stream_table

PAIR_COLUMNS = ["order_id", "user_name", "order_ts", "detail_id", "sku_name", "qty", "detail_ts"]


def interval_join_stream(left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: str,
                         right_time: str, lower_ms: int, upper_ms: int,
                         left_delay: str = "10 minutes", right_delay: str = "10 minutes") -> DataFrame:
    """Pairs with equal keys and lower <= right_time - left_time <= upper (epoch ms columns).

    Rows arriving later than their side's watermark delay are dropped by
    Spark; the settled result equals the table form when delays cover the
    disorder of the inputs.
    """
    keys = list(keys)
    width = max(upper_ms - lower_ms, 1)
    lt = F.timestamp_millis(F.col(left_time))
    rt = F.timestamp_millis(F.col(right_time))
    lb = F.floor(F.col(left_time) / F.lit(width)).cast("bigint")
    lft = (left.withColumn("_lt", lt).withWatermark("_lt", left_delay)
           .withColumn("_bkt", F.explode(F.array(lb, lb + F.lit(1)))))
    rgt = (right.withColumn("_rt", rt).withWatermark("_rt", right_delay)
           .withColumn("_bkt", F.floor((F.col(right_time) - F.lit(lower_ms)) / F.lit(width)).cast("bigint")))
    rgt = rgt.select(*[F.col(c).alias(f"_r_{c}") if c in (*keys, "_bkt") else F.col(c) for c in rgt.columns])
    cond = [lft[k] == rgt[f"_r_{k}"] for k in keys] + [lft["_bkt"] == rgt["_r__bkt"]]
    cond.append(rgt["_rt"].between(lft["_lt"] + F.make_dt_interval(secs=F.lit(lower_ms / 1000)),
                                   lft["_lt"] + F.make_dt_interval(secs=F.lit(upper_ms / 1000))))
    j = lft.join(rgt, on=cond, how="inner")
    return j.drop("_lt", "_rt", "_bkt", "_r__bkt", *[f"_r_{k}" for k in keys])


def run_to_log(spark: SparkSession, stream: DataFrame, name: str,
               workdir: str | None = None, trigger: dict | None = None,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Run an append-mode stream into per-batch folders and return everything written."""
    workdir = workdir or job_folder(spark, name)
    out = f"{workdir}/out"
    q = (stream.writeStream.outputMode("append")
         .option("checkpointLocation", f"{workdir}/checkpoint")
         .foreachBatch(lambda b, i: upsert_log.write_batch(b, i, out))
         .trigger(**(trigger or {"availableNow": True})).start())
    q.awaitTermination()
    rows = upsert_log.read_all(spark, out).drop("batch_id")
    return rows.select(*columns) if columns else rows


def order_detail_interval_join_stream(spark: SparkSession, data_dir: str, bound_ms: int = 2000,
                                      max_files: int | None = None, workdir: str | None = None,
                                      order_delay: str = "2 hours", detail_delay: str = "2 hours") -> DataFrame:
    """Orders and details as two streams, joined within bound_ms of event time.

    Rows may come as late as their side's delay; older ones are forgotten. Pass
    the same `workdir` to go on after a restart.
    """
    orders = stream_table(spark, data_dir, "shop_orders", max_files).select(
        "order_id", "user_name", F.col("ts").alias("order_ts"))
    details = stream_table(spark, data_dir, "order_details", max_files).select(
        "order_id", "detail_id", "sku_name", "qty", F.col("ts").alias("detail_ts"))
    j = interval_join_stream(orders, details, ["order_id"], "order_ts", "detail_ts", -bound_ms, bound_ms, order_delay, detail_delay)
    return run_to_log(spark, j, "order_detail_interval_join_stream", workdir, columns=PAIR_COLUMNS)


def order_detail_join_ttl_stream(spark: SparkSession, data_dir: str, ttl_ms: int = 10_000,
                                 max_files: int | None = None) -> DataFrame:
    """The regular join whose state forgets rows after ttl_ms of event time, as a stream."""
    return order_detail_interval_join_stream(spark, data_dir, ttl_ms, max_files)

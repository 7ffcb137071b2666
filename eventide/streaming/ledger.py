"""Event-time windows on streams, exact whatever order the files come in.

A row is too late for its window if a row that arrived earlier has an event
time `delay_ms` or more past the window's end. Files needn't come in the order
of arrival, so a row read today may prove that rows read yesterday were too
late. The ledger therefore keeps two things, both written batch by batch:

- the rows, reduced to the columns that the result needs, by hour of event time;
- for each window end, the earliest arrival that closes windows up to it. This
  shows how the greatest event time rises over arrival time. It has a row per
  window, however many rows the stream has, and merges by taking minima.

After a batch, only windows that got rows, or that now close earlier, are
computed again, from their own hours. Jobs publish them either as revisions
(each batch replaces what it changed) or once, when they are final.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventide.session import job_folder
from eventide.sinks.versions import named_windows, read_newest, write_version
from eventide.sources.tables import SCHEMAS, stream_table
from eventide.streaming.windows import plausible

HOUR_MS = 3_600_000
MARKS = "window_end_ms bigint, has_rows boolean, closed_at struct<at:bigint,id:bigint>, batch_id bigint"
Summary = Callable[[DataFrame], DataFrame]


class WindowLedger:
    """Rows and closing arrivals of the tumbling windows of one stream, below `path`.

    Arrival order is `recv_ts`, then `row_id`; event time is `ts` in epoch ms.
    Rows with an event time over an hour after their arrival are left out.
    """

    def __init__(self, spark: SparkSession, path: str, table: str, row_id: str, carry: Sequence[str], size_ms: int, delay_ms: int):
        self.spark, self.path, self.row_id, self.carry, self.size, self.delay = spark, path, row_id, list(carry), size_ms, delay_ms
        self.schema = T.StructType([T.StructField("window_end_ms", T.LongType()), *T.StructType.fromDDL("arrival struct<at:bigint,id:bigint>").fields,
                                    *[SCHEMAS[table][c] for c in carry], *T.StructType.fromDDL("batch_id bigint, hour bigint").fields])

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Write a batch's rows and marks; a batch that is delivered again replaces itself."""
        end = lambda ms: ms - F.pmod(ms, F.lit(self.size))
        rows = batch.where(plausible()).select(
            (end(F.col("ts")) + self.size).alias("window_end_ms"), end(F.col("ts") - self.delay).alias("_closes"),
            F.struct(F.unix_micros("recv_ts").alias("at"), F.col(self.row_id).alias("id")).alias("arrival"), *self.carry).persist()
        try:
            (rows.drop("_closes").withColumn("hour", F.floor(F.col("window_end_ms") / HOUR_MS))
             .write.mode("overwrite").partitionBy("hour").parquet(f"{self.path}/rows/batch_id={batch_id}"))
            own = F.struct(F.col("window_end_ms"), F.lit(True).alias("has_rows"), F.lit(None).cast("struct<at:bigint,id:bigint>").alias("closed_at"))
            closes = F.struct(F.col("_closes").alias("window_end_ms"), F.lit(False).alias("has_rows"), F.col("arrival").alias("closed_at"))
            marks = rows.select(F.explode(F.array(own, closes)).alias("m")).select("m.*").groupBy("window_end_ms").agg(
                F.max("has_rows").alias("has_rows"), F.min("closed_at").alias("closed_at"))
            marks.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/marks/batch_id={batch_id}")
        finally:
            rows.unpersist()

    def windows(self, batch_id: int | None = None) -> DataFrame:
        """window_end_ms, closed_at (the arrival that closed it, if any) and changed, for every window with rows.

        changed: the window got rows, or closes earlier, by batch `batch_id`, the
        newest one looked at. All marks meet in one task: one row per window and batch.
        """
        marks = self.spark.read.schema(MARKS).parquet(f"{self.path}/marks")
        if batch_id is not None:
            marks = marks.where(F.col("batch_id") <= batch_id)
        new = F.col("batch_id") == F.lit(batch_id)
        marks = marks.groupBy("window_end_ms").agg(
            F.max("has_rows").alias("has_rows"), F.max(new & F.col("has_rows")).alias("got_rows"),
            F.min("closed_at").alias("closed_at"), F.min(F.when(~new, F.col("closed_at"))).alias("before"))
        later = Window.orderBy(F.desc("window_end_ms")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        marks = marks.withColumns({c: F.min(c).over(later) for c in ("closed_at", "before")})
        return marks.where("has_rows").select("window_end_ms", "closed_at", (F.col("got_rows") | ~F.col("closed_at").eqNullSafe(F.col("before"))).alias("changed"))

    def rows(self, windows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Rows of the given windows, read from their hours only, with `too_late`."""
        hours = [r[0] for r in windows.select(F.floor(F.col("window_end_ms") / HOUR_MS)).distinct().collect()]  # bounded by the stream's time span
        rows = self.spark.read.schema(self.schema).parquet(f"{self.path}/rows").where(F.col("hour").isin(hours))
        if batch_id is not None:
            rows = rows.where(F.col("batch_id") <= batch_id)
        late = F.coalesce(F.col("closed_at") < F.col("arrival"), F.lit(False))
        return rows.join(windows, "window_end_ms").select("window_end_ms", *self.carry, late.alias("too_late"))


def run_windows(spark: SparkSession, data_dir: str, table: str, row_id: str, carry: Sequence[str], size_ms: int, delay_ms: int,
                summary: Summary, once: bool = False, workdir: str | None = None, max_files: int | None = None,
                side_output: bool = False) -> DataFrame:
    """Run a windowed job over the files that are there and return its result.

    `summary` turns rows (window_end_ms and `carry`) into results that keep
    window_end_ms. By default each batch publishes the windows it changed. With
    `once`, a window is written a single time, when the run has read its input
    and the watermark has passed the window's end; windows that are still open
    are part of what is returned but aren't written. Rows that a later run
    brings for a written window no longer count. With `side_output`, rows that
    are too late go to the folder too_late. Pass `workdir` again to go on
    after a restart.
    """
    workdir = workdir or job_folder(spark, f"{table}_windows")
    ledger, out = WindowLedger(spark, f"{workdir}/ledger", table, row_id, carry, size_ms, delay_ms), f"{workdir}/out"

    def publish(windows: DataFrame, version: int, batch_id: int | None = None) -> None:
        windows = windows.select("window_end_ms", "closed_at").persist()
        rows = ledger.rows(windows, batch_id)
        write_version(summary(rows.where("not too_late").drop("too_late")), windows, version, out)
        if side_output:
            write_version(rows.where("too_late").drop("too_late"), windows, version, f"{workdir}/too_late")
        windows.unpersist()

    def sink(batch: DataFrame, batch_id: int) -> None:
        ledger.add(batch, batch_id)
        if not once:
            publish(ledger.windows(batch_id).where("changed"), batch_id, batch_id)

    query = (stream_table(spark, data_dir, table, max_files).writeStream.option("checkpointLocation", f"{workdir}/checkpoint")
             .foreachBatch(sink).trigger(availableNow=True).start())
    query.awaitTermination()
    if not once:
        return read_newest(spark, out)
    try:
        written = named_windows(spark, out)
        last = written.agg(F.max("version")).first()[0]
    except AnalysisException:  # nothing is written yet
        written, last = spark.createDataFrame([], "window_end_ms bigint"), None
    left = ledger.windows().join(written, "window_end_ms", "left_anti")
    publish(left.where("closed_at is not null"), (last or 0) + 1)
    still_open = ledger.rows(ledger.windows().where("closed_at is null"))
    return read_newest(spark, out).unionByName(summary(still_open.drop("too_late")))

"""Sensor jobs whose state Spark keeps per sensor: histories, expiring sums, live alerts under current names.

State lives in the state store and is checkpointed with the query's progress, so
a restart goes on where the last run stopped. List and map state is read and
written entry by entry: a batch touches only what it adds or changes. All new
readings of one sensor are handled by one task per batch.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from eventide.operators.joins import as_of_join
from eventide.session import job_folder
from eventide.sinks import upsert_log
from eventide.sources.tables import stream_table

STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Microseconds of arrival, and milliseconds of event time, whose readings are kept in one entry of map state.
ARRIVAL_SLOT, EVENT_SLOT = 600_000_000, 600_000


def _run(spark: SparkSession, stream: DataFrame, sink, checkpoint: str) -> None:
    """Run to the end of the input with the state store that list, map and timer state need."""
    before = spark.conf.get(STORE)
    spark.conf.set(STORE, ROCKSDB)
    try:
        (stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(sink).trigger(availableNow=True).start().awaitTermination())
    finally:
        spark.conf.set(STORE, before)


def _rows(parts: Iterator[pd.DataFrame], columns: list[str]) -> list[tuple]:
    """All rows as tuples of whole numbers."""
    return [tuple(map(int, row)) for part in parts for row in zip(*(part[c] for c in columns), strict=True)]


class LevelHistory(StatefulProcessor):
    """Appends each level to its sensor's list."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.levels = handle.getListState("levels", "at long, reading_id long, vc int")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        self.levels.appendList(_rows(rows, ["at", "reading_id", "vc"]))
        yield pd.DataFrame({"sensor_id": [key[0]]})

    def close(self) -> None:
        pass


def run_level_history(spark: SparkSession, data_dir: str, workdir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Every level of each sensor in order of arrival, read from the state that the stream has left."""
    workdir = workdir or job_folder(spark, "level_history")
    readings = stream_table(spark, data_dir, "sensor_readings", max_files).where("vc is not null").select(
        "sensor_id", F.unix_micros("recv_ts").alias("at"), "reading_id", "vc")
    _run(spark, readings.groupBy("sensor_id").transformWithStateInPandas(LevelHistory(), "sensor_id string", "update", "none"),
         lambda batch, _: batch.write.format("noop").mode("overwrite").save(), f"{workdir}/checkpoint")
    state = (spark.read.format("statestore").option("stateVarName", "levels").option("flattenCollectionTypes", "true")
             .load(f"{workdir}/checkpoint").select("key.sensor_id", "list_element"))
    levels = state.groupBy("sensor_id").agg(F.sort_array(F.collect_list("list_element")).alias("levels"))
    return levels.select("sensor_id", F.col("levels.vc").alias("history"), F.size("levels").cast("bigint").alias("readings"))


class ExpiringSum(StatefulProcessor):
    """Running sum that starts anew after `ttl_ms` without readings; a timer removes what an idle sensor leaves."""

    def __init__(self, ttl_ms: int):
        self.ttl_ms = ttl_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle, self.sum = handle, handle.getValueState("sum", "total long, last_ts long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        total, last = self.sum.get() if self.sum.exists() else (0, None)
        if last is not None:
            self.handle.deleteTimer(last + self.ttl_ms)
        out = []
        for _, reading, ts, vc in sorted(_rows(rows, ["at", "reading_id", "ts", "vc"])):
            total = vc if last is None or ts >= last + self.ttl_ms else total + vc
            last = ts
            out.append((reading, key[0], ts, vc, total))
        self.sum.update((total, last))
        self.handle.registerTimer(last + self.ttl_ms)
        yield pd.DataFrame(out, columns=["reading_id", "sensor_id", "ts", "vc", "running_sum"])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.sum.clear()
        yield pd.DataFrame()

    def close(self) -> None:
        pass


def run_expiring_sum(spark: SparkSession, data_dir: str, workdir: str | None = None, max_files: int | None = None,
                     ttl_ms: int = 5000, delay: str = "2 hours") -> DataFrame:
    """Level sum per sensor that expires after `ttl_ms` of event time without readings.

    Files must come in order of arrival. State is removed once event time is
    `delay` past its expiry, and readings older than that are dropped.
    """
    workdir = workdir or job_folder(spark, "expiring_sum")
    readings = (stream_table(spark, data_dir, "sensor_readings", max_files).where("vc is not null")
                # Spark takes a time of 0 for late even before there is a watermark.
                .withColumn("event_time", F.timestamp_millis(F.col("ts") + 1)).withWatermark("event_time", delay)
                .select("sensor_id", F.unix_micros("recv_ts").alias("at"), "reading_id", "ts", "vc", "event_time"))
    schema = "reading_id long, sensor_id string, ts long, vc int, running_sum long"
    sums = readings.groupBy("sensor_id").transformWithStateInPandas(ExpiringSum(ttl_ms), schema, "update", "eventtime")
    _run(spark, sums, lambda batch, i: upsert_log.write_batch(batch, i, f"{workdir}/sums"), f"{workdir}/checkpoint")
    return upsert_log.read_all(spark, f"{workdir}/sums").drop("batch_id")


#: What a batch does to a reading: the last of its columns at, id, ts, vc and mark.
KEPT, ADDED, MOVED = 0, 1, 2


def _by_slot(readings: np.ndarray, column: int, width: int) -> dict[int, np.ndarray]:
    """Readings by slot of one of their times."""
    readings = readings[np.argsort(readings[:, column], kind="stable")]
    slots = readings[:, column] // width
    starts = np.flatnonzero(np.append(True, slots[1:] != slots[:-1])) if len(slots) else slots
    return dict(zip(slots[starts].tolist(), np.split(readings, starts[1:]), strict=False))


class LevelAlerts(StatefulProcessor):
    """Alerts when a sensor's level and the one before it are both over a limit, whatever order readings come in.

    Readings equal in time and level count once, as first arrived. Two maps hold
    them, packed as whole numbers: by slot of event time, to find copies, and by
    slot of arrival, to find neighbours. A reading that comes late may change the
    alert after it, which is then issued again or withdrawn (`gone`). A batch
    sorts its readings together with those of their slots, so the work stays in
    proportion however many readings a slot has. Name changes pass through.
    """

    def __init__(self, limit: int):
        self.limit = limit

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.by_time = handle.getMapState("by_time", "slot long", "readings binary")
        self.by_arrival = handle.getMapState("by_arrival", "slot long", "readings binary")
        self.used = handle.getValueState("used", "slots array<bigint>")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        parts = list(rows)
        yield from (part[part["kind"] == "change"].assign(prev_vc=None, gone=False).drop(columns="at") for part in parts)
        readings = [part[part["kind"] == "reading"].assign(mark=ADDED) for part in parts]
        new = np.concatenate([np.column_stack([r[c].astype("int64") for c in ("at", "id", "ts", "vc", "mark")]) for r in readings])
        if not len(new):
            return
        slots = set(self.used.get()[0]) if self.used.exists() else set()

        def stored(state, slot: int) -> np.ndarray:
            found = state.getValue((slot,)) if slots else None
            held = np.frombuffer(found[0] if found else b"", np.int64).reshape(-1, 4)
            return np.column_stack([held, np.full(len(held), KEPT)])

        def store(state, slot: int, readings: np.ndarray) -> None:
            state.updateValue((slot,), (readings[:, :4].tobytes(),))

        # Equal readings come together, the first arrived in front.
        known = np.concatenate([new, *(stored(self.by_time, slot) for slot in _by_slot(new, 2, EVENT_SLOT))])
        at, row_id, ts, vc, mark = known.T
        known = known[np.lexsort((mark, row_id, at, vc, ts))]
        first = np.append(True, (known[1:, 2:4] != known[:-1, 2:4]).any(axis=1))
        for slot, readings in _by_slot(known[first], 2, EVENT_SLOT).items():
            if readings[:, 4].any():
                store(self.by_time, slot, readings)
        added, moved = known[first & (known[:, 4] == ADDED)], known[~first & (known[:, 4] == KEPT)]
        moved[:, 4] = MOVED

        # What the batch changes, in order of arrival, between the nearest other readings.
        arrivals, leaving = {}, {*map(tuple, moved[:, :4].tolist())}
        for slot, changes in _by_slot(np.concatenate([added, moved]), 0, ARRIVAL_SLOT).items():
            held = stored(self.by_arrival, slot)
            if leaving:
                held = held[np.array([tuple(r) not in leaving for r in held[:, :4].tolist()], bool)]
            arrivals[slot] = np.concatenate([held, changes[changes[:, 4] == ADDED]])
            store(self.by_arrival, slot, arrivals[slot])
        ordered = sorted(slots | arrivals.keys())
        if slots != set(ordered):
            self.used.update((ordered,))
        for slot in list(arrivals):
            for step in (-1, 1):
                i = bisect_left(ordered, slot) + step
                while 0 <= i < len(ordered):
                    if ordered[i] not in arrivals:
                        arrivals[ordered[i]] = stored(self.by_arrival, ordered[i])
                    if len(arrivals[ordered[i]]):
                        break
                    i += step
        near = np.concatenate([*arrivals.values(), moved])
        near = near[np.lexsort((near[:, 1], near[:, 0]))]
        follows = (near[:, 4] == KEPT) & np.append(False, near[:-1, 4] != KEPT)
        follows, near = follows[near[:, 4] != MOVED], near[near[:, 4] != MOVED]
        before = np.append(self.limit, near[:-1, 3])  # nothing comes before the first, so it is no alert
        high = np.minimum(before, near[:, 3]) > self.limit
        alert, withdrawn = high & (follows | (near[:, 4] == ADDED)), follows & ~high
        moved = moved[~np.isin(moved[:, 1], near[alert, 1])]  # the others are issued again

        def issue(readings: np.ndarray, before: np.ndarray | None, gone: bool) -> pd.DataFrame:
            return pd.DataFrame({"kind": "reading", "sensor_id": key[0], "id": readings[:, 1], "ts": readings[:, 2], "vc": readings[:, 3],
                                 "name": None, "prev_vc": before, "gone": gone})

        yield issue(near[alert], before[alert], False)
        if len(moved) or withdrawn.any():
            yield issue(np.concatenate([near[withdrawn], moved]), None, True)

    def close(self) -> None:
        pass


def _both(spark: SparkSession, data_dir: str, max_files: int | None) -> DataFrame:
    """Readings and name changes as one stream."""
    readings = stream_table(spark, data_dir, "sensor_readings", max_files).select(
        F.lit("reading").alias("kind"), "sensor_id", F.col("reading_id").alias("id"), F.unix_micros("recv_ts").alias("at"), "ts", "vc")
    changes = stream_table(spark, data_dir, "sensor_config", max_files).select(
        F.lit("change").alias("kind"), "sensor_id", F.col("update_id").alias("id"), "ts", "name")
    return readings.unionByName(changes, allowMissingColumns=True)


def publish_named(batch: DataFrame, batch_id: int, workdir: str) -> None:
    """Publish a batch's rows under the names in effect at their time, and correct earlier rows that its changes rename.

    `batch` has name changes and other rows, told apart by `kind`. Changes are
    kept in a table of their own, each batch under its number.
    """
    spark, batch = batch.sparkSession, batch.persist()
    names, out = f"{workdir}/names", f"{workdir}/out"
    changes = batch.where("kind = 'change' and name is not null").select("sensor_id", "ts", F.col("id").alias("update_id"), "name")
    upsert_log.write_batch(changes, batch_id, names)
    rows = batch.where("kind = 'reading'").drop("kind", "name", "at")
    if batch_id:
        since = changes.groupBy("sensor_id").agg(F.min("ts").alias("since"))
        log = upsert_log.read_all(spark, out).where(F.col("batch_id") < batch_id).join(since, "sensor_id").where("ts >= since").drop("since")
        renamed = upsert_log.latest_rows(log, ["id"]).drop("name")
        rows = rows.unionByName(renamed.join(rows.select("id"), "id", "left_anti"))
    known = upsert_log.read_all(spark, names).where(F.col("batch_id") <= batch_id).drop("batch_id")
    upsert_log.write_batch(as_of_join(rows, known, ["sensor_id"], "ts", ["update_id"], "name", "name"), batch_id, out)
    batch.unpersist()


def run_config_enrich(spark: SparkSession, data_dir: str, workdir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Readings with their sensor's name in effect at event time, while readings and changes both flow."""
    workdir = workdir or job_folder(spark, "sensor_config_enrich")
    _run(spark, _both(spark, data_dir, max_files), lambda b, i: publish_named(b, i, workdir), f"{workdir}/checkpoint")
    latest = upsert_log.latest_rows(upsert_log.read_all(spark, f"{workdir}/out"), ["id"])
    return latest.select(F.col("id").alias("reading_id"), "sensor_id", "ts", "vc", "name")


def run_level_alerts(spark: SparkSession, data_dir: str, workdir: str | None = None, max_files: int | None = None, limit: int = 10) -> DataFrame:
    """Alerts on two high levels in a row, under the name configured at that time, while readings and changes both flow."""
    workdir = workdir or job_folder(spark, "level_alerts")
    schema = "kind string, sensor_id string, id long, ts long, vc int, name string, prev_vc int, gone boolean"
    alerts = (_both(spark, data_dir, max_files).where("kind = 'change' or vc is not null").groupBy("sensor_id")
              .transformWithStateInPandas(LevelAlerts(limit), schema, "update", "none"))
    _run(spark, alerts, lambda b, i: publish_named(b, i, workdir), f"{workdir}/checkpoint")
    latest = upsert_log.latest_rows(upsert_log.read_all(spark, f"{workdir}/out"), ["id"]).where("not gone")
    return latest.select(F.col("id").alias("reading_id"), "sensor_id", "ts", "vc", "prev_vc", "name")

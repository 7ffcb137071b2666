"""Keyed sensor state: any order of files, restarts, and state that is removed."""

from __future__ import annotations

import os
import time

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from eventide.plans import sensors
from eventide.streaming import sensor_state
from tests.oracle import assert_same


def test_idle_sensors_leave_no_state(spark, scratch_dir, odd):
    """Sums equal the table form; a made-up reading days later lets the timers of all other sensors expire."""
    os.makedirs(f"{scratch_dir}/data")
    rows = pq.read_table(f"{odd}/sensor_readings.parquet").sort_by([("recv_ts", "ascending"), ("reading_id", "ascending")])
    half = rows.num_rows // 2
    for i, part in enumerate((rows.slice(0, half), rows.slice(half))):
        pq.write_table(part, f"{scratch_dir}/data/sensor_readings-{i}.parquet")
        os.utime(f"{scratch_dir}/data/sensor_readings-{i}.parquet", (1_000_000 + i, 1_000_000 + i))
    late = {"workdir": f"{scratch_dir}/job", "max_files": 1, "delay": "100000 days"}
    assert_same(sensor_state.run_expiring_sum(spark, f"{scratch_dir}/data", **late), sensors.SENSOR_SUM_WITH_TTL_SQL, odd)

    data, workdir = f"{scratch_dir}/idle", f"{scratch_dir}/idle_job"
    os.makedirs(data)
    for i, (sensor, ts) in enumerate([("idle", 1_000), ("busy", 900_000_000)]):
        one = rows.slice(0, 1).to_pylist()[0] | {"reading_id": i, "sensor_id": sensor, "vc": 5, "ts": ts}
        pq.write_table(pa.Table.from_pylist([one], schema=rows.schema), f"{data}/sensor_readings-{i}.parquet")
        os.utime(f"{data}/sensor_readings-{i}.parquet", (1_000_000 + i, 1_000_000 + i))
    sensor_state.run_expiring_sum(spark, data, workdir=workdir, max_files=1)
    state = spark.read.format("statestore").option("stateVarName", "sum").load(f"{workdir}/checkpoint")
    assert [r.sensor_id for r in state.select("key.sensor_id").collect()] == ["busy"]


class Memory:
    """State of one sensor kept in a dict."""

    def __init__(self):
        self.values = {}

    def getMapState(self, name, *schemas):
        return self

    getValueState = getMapState

    def exists(self):
        return None in self.values

    def get(self):
        return self.values[None]

    def update(self, value):
        self.values[None] = value

    def getValue(self, slot):
        return self.values.get(slot)

    def updateValue(self, slot, value):
        self.values[slot] = value


def test_busy_sensor_takes_linear_time():
    """150,000 made-up levels of one sensor within ten minutes; comparing each with all others would take minutes."""
    n = 150_000
    alerts = sensor_state.LevelAlerts(10)
    alerts.init(Memory())
    rows = pd.DataFrame({"kind": "reading", "sensor_id": "busy", "id": range(n), "at": range(0, 4_000 * n, 4_000), "ts": [i * 4 for i in range(n)],
                         "vc": [12 if i % 3 else 5 for i in range(n)], "name": None})
    start = time.process_time()
    out = pd.concat([part for part in alerts.handleInputRows(("busy",), iter([rows]), None) if len(part)])
    assert time.process_time() - start < 20
    assert sorted(out["id"]) == list(range(2, n, 3)) and not out["gone"].any()

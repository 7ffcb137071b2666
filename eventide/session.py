"""Spark session settings used by the jobs.

The settings matter for correctness as well as speed: all event-time math is
in UTC, and adaptive execution is on so that joins and aggregates re-plan from
runtime sizes (coalesced partitions, skew-join splits, broadcast of sides that
turn out small).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def sizing_conf(input_bytes: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Scan split and shuffle partition counts for a given input volume.

    Scans read `partition_bytes` per task; shuffles start with as many
    partitions as the input has scan splits (at least 200) and adaptive
    execution coalesces small ones, so each reduce task holds a bounded
    share and spills instead of failing when a stage is larger than memory.
    """
    parts = max(200, input_bytes // partition_bytes)
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(parts),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes // 2),
    }


def build_session(master: str | None = None, app: str = "eventide",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None,
                  input_bytes: int | None = None) -> SparkSession:
    """Get or create a session with the settings the operators rely on.

    `input_bytes`, the expected volume of the largest input, sizes scan
    splits and shuffle partitions (see sizing_conf).
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(BASE_CONF)
    if input_bytes:
        conf.update(sizing_conf(input_bytes))
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Apply the runtime (non-static) settings to an existing session."""
    for k, v in BASE_CONF.items():
        if k == "spark.ui.enabled":
            continue
        spark.conf.set(k, v)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir.

    Streaming checkpoints, job outputs and lineage cuts go below it. On a
    cluster the setting is required. Only a local-mode session without the
    setting (a developer's machine) gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        root = tempfile.mkdtemp(prefix="eventide-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def job_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of a named job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Register spark.checkpoint.dir with the SparkContext for DataFrame.checkpoint()."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))


def cut_lineage(df):
    """Materialize a DataFrame that several branches of a plan read.

    Written once to the shared checkpoint folder, it is read by every branch
    instead of being recomputed (scan and shuffle) per branch, and a lost
    executor does not force recomputation from the sources.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)

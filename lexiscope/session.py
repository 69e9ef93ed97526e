"""Session helpers: building a session, the shared checkpoint folder and the output root."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps and runtime re-planning of shuffles and skewed joins.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

OUTPUT_CONF = "spark.lexiscope.output.dir"


def build_session(master: str = "local[*]", app_name: str = "lexiscope", **conf: str) -> SparkSession:
    """A session with the settings above; keyword arguments override them (dots as underscores)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    for key, value in conf.items():
        builder = builder.config(key.replace("_", "."), value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in spark.checkpoint.dir.

    A local session without one gets a fresh folder of its own; on a cluster the setting is required,
    because a folder on one machine would not survive the loss of that machine.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running lexiscope jobs")
        configured = tempfile.mkdtemp(prefix="lexiscope-ckpt-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Root folder for tables, exports and streaming progress.

    spark.lexiscope.output.dir if set, else the session's warehouse folder, which on a cluster is
    shared storage.
    """
    root = spark.conf.get(OUTPUT_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    if root.startswith("file:"):
        root = root[len("file:"):]
        while root.startswith("//"):
            root = root[1:]
    return root.rstrip("/")


def dataset_name(data_dir: str) -> str:
    """A folder-safe name for an input folder: its last part and a digest of the whole path, so outputs
    of different inputs do not mix."""
    whole = os.path.normpath(data_dir)
    base = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in os.path.basename(whole) or "data")
    return f"{base}-{hashlib.sha256(whole.encode()).hexdigest()[:12]}"


def job_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """Stable output folder of one job over one input folder."""
    return f"{output_root(spark)}/lexiscope/{dataset_name(data_dir)}/{job}"


def run_id() -> str:
    """A unique id for staging folders of one run."""
    return uuid.uuid4().hex[:12]

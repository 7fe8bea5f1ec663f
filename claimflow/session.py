"""Session set-up, table loading and shared scratch folders."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Settings a claims workload wants on any cluster: adaptive execution re-plans
# joins (broadcast when a side turns out small) and splits skewed partitions,
# which matters because single providers, drugs and diagnosis codes carry a
# large share of all lines.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "claimflow",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def read_parquet_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one named Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(base_dir, name))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the session's ``spark.checkpoint.dir`` (or the one already set on the
    context). Only a local-mode session with neither gets a fresh temporary
    folder; a cluster session without the setting is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="claimflow-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's outputs, under ``claimflow.work.dir``.

    Without that setting the folder is made under the checkpoint folder, so it
    lives on the same shared storage.
    """
    base = spark.conf.get("claimflow.work.dir", None)
    if not base:
        base = checkpoint_dir(spark).rstrip("/") + "/claimflow-work"
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def state_dir(spark: SparkSession, name: str, source: str) -> str:
    """The folder that keeps a job's state from one run to the next.

    It is the same for every run of ``name`` over the tables in ``source``, under
    ``claimflow.work.dir`` or the configured ``spark.checkpoint.dir``. Without
    either setting the state lasts as long as the session.
    """
    base = (spark.conf.get("claimflow.work.dir", None)
            or spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark))
    key = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:12]
    return f"{base.rstrip('/')}/claimflow-state/{name}-{key}"

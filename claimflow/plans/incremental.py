"""Incremental loading of delivered feed files, each exactly once.

All pending files are loaded in one pass over the records. Their typed records
and rejects are written into per-feed tables partitioned by file name with
dynamic partition overwrite, and only then are the files appended to the load
log. A run that stops between the two steps reloads those files on restart and
replaces their partitions, so nothing is lost or duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.plans.feeds import load_feeds
from claimflow.session import read_parquet_if_present, work_dir
from claimflow.sources.layout import Layout

LOG = "_load_log"


def _log_path(state_dir: str) -> str:
    return f"{state_dir.rstrip('/')}/{LOG}"


def loaded_files(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The load log, or None before the first batch."""
    return read_parquet_if_present(spark, _log_path(state_dir))


def pending_files(files: DataFrame, done: DataFrame | None, max_files: int | None) -> DataFrame:
    """Files not yet loaded, only the oldest ``max_files`` if given."""
    pending = files if done is None else files.join(done.select("file_name"), "file_name", "left_anti")
    if max_files is not None:
        pending = pending.orderBy("received_at", "file_name").limit(max_files)
    return pending.select("file_name", "feed")


def incremental_feed_load(files: DataFrame, records: DataFrame, layouts: dict[str, Layout],
                          state_dir: str, max_files: int | None = None) -> DataFrame:
    """Load every pending file; returns the load log.

    ``max_files`` loads only so many, the oldest first; a later call goes on
    from there.
    """
    spark = records.sparkSession
    # Written out, so that appending to the log cannot change what is pending.
    names = work_dir(spark, "pending_files")
    pending = pending_files(files, loaded_files(spark, state_dir), max_files)
    pending.write.parquet(names)
    pending = spark.read.schema(pending.schema).parquet(names)
    if not pending.isEmpty():
        batch = records.join(pending.select("file_name"), "file_name", "left_semi")
        result = load_feeds(batch, layouts, state_dir, keep=["record_id", "file_name"],
                            partition_by=["file_name"], mode="overwrite", counts_by=["file_name"])
        entry = pending.join(result.counts, "file_name", "left").select(
            "file_name", "feed", *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c)
                                   for c in ("records", "accepted", "rejected", "skipped")])
        entry.write.mode("append").parquet(_log_path(state_dir))
    log = loaded_files(spark, state_dir)
    # A file named twice in the manifest is logged twice with the same counts.
    return log.dropDuplicates(["file_name"]) if log is not None else log

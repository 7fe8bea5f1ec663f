"""Continuous ingestion of raw feed records with Structured Streaming.

Each micro-batch is checked once against every feed's layout; accepted
records are appended, typed, to one table per feed, rejected fields to a trap
table, and every record's outcome to a status table. All writes of a batch
go to that batch's partition with dynamic overwrite, so a batch replayed
after a restart replaces its own output: the checkpoint plus idempotent
writes give exactly-once results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimflow.sources.layout import (
    STATUS, Layout, accepted_records, check_mixed_records, rejected_fields)

BATCH_COL = "batch_id"


def file_stream(spark: SparkSession, folder: str, schema, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows into its own partition, replacing it."""
    (df.withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
       .write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(BATCH_COL)
       .parquet(path))


class FeedIngest:
    """foreachBatch handler typing and trapping each micro-batch."""

    def __init__(self, layouts: dict[str, Layout], out_dir: str):
        self.layouts = layouts
        self.out_dir = out_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        checked = check_mixed_records(batch, self.layouts).persist()
        try:
            for feed, layout in self.layouts.items():
                typed = accepted_records(checked.where(F.col("feed") == F.lit(feed)), layout,
                                         ["record_id", "file_name"])
                write_batch(typed, self.path(feed), batch_id)
            write_batch(rejected_fields(checked, ["record_id", "feed", "file_name"]),
                        self.path("trap"), batch_id)
            status = (checked.where(F.col(STATUS) != F.lit("skipped"))
                             .select("record_id", "feed", "file_name",
                                     (F.col(STATUS) == F.lit("accepted")).alias("accepted")))
            write_batch(status, self.path("status"), batch_id)
        finally:
            checked.unpersist()


def start_feed_ingest(records: DataFrame, layouts: dict[str, Layout], out_dir: str,
                      checkpoint: str, available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Start ingesting a stream of feed records into per-feed tables."""
    writer = (records.writeStream.foreachBatch(FeedIngest(layouts, out_dir))
                     .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_ingested(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir.rstrip('/')}/{name}").drop(BATCH_COL)

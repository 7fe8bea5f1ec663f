"""Named streaming queries over a folder of claims tables.

Each reads one table of the folder as a file stream, runs to the end of the
available input (``availableNow``), and returns the sink read back. Checkpoint and
sink stay in a fixed folder, so a later run reads new files only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimflow.operators.enrich import diagnosis_lookup
from claimflow.operators.identity import dense_ids
from claimflow.plans.feeds import layouts_from_tables
from claimflow.session import read_table, state_dir, table_path
from claimflow.streaming.claims import (
    current_monthly_paid, enrich_medical_stream, start_append, start_monthly_paid)
from claimflow.streaming.ingest import file_stream, read_ingested, start_feed_ingest


def table_stream(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """A table as a stream of its files: a folder of parts, or a single file
    picked out of the folder of tables."""
    table = read_table(spark, sf_dir, name)
    path = table_path(sf_dir, name)
    if any(f.endswith(f"/{name}.parquet") for f in table.inputFiles()[:1]):
        return file_stream(spark, sf_dir, table.schema, file_glob=f"{name}.parquet")
    return file_stream(spark, path, table.schema)


def ingest_feed_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream feed records into per-feed tables; returns each record's outcome."""
    root = state_dir(spark, "feed_stream", sf_dir)
    q = start_feed_ingest(table_stream(spark, sf_dir, "feed_records"),
                          layouts_from_tables(spark, sf_dir), f"{root}/out", f"{root}/ckpt")
    q.awaitTermination()
    return read_ingested(spark, f"{root}/out", "status")


def enrich_medical_from_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    root = state_dir(spark, "medical_stream", sf_dir)
    # Materialised so the stream joins a plain static table.
    ids = dense_ids(read_table(spark, sf_dir, "member_spans")).checkpoint(eager=True)
    lookup = diagnosis_lookup(read_table(spark, sf_dir, "diag_master"))
    stream = enrich_medical_stream(table_stream(spark, sf_dir, "medical_lines"), ids, lookup)
    start_append(stream, f"{root}/out", f"{root}/ckpt").awaitTermination()
    return spark.read.parquet(f"{root}/out")


def monthly_paid_from_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    root = state_dir(spark, "monthly_paid", sf_dir)
    start_monthly_paid(table_stream(spark, sf_dir, "medical_lines"), f"{root}/out",
                       f"{root}/ckpt").awaitTermination()
    return current_monthly_paid(spark, f"{root}/out")

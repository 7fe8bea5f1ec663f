"""Streaming claim enrichment and running paid totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimflow.functions.dates import month_start
from claimflow.operators.enrich import enrich_diagnoses
from claimflow.operators.aggregates import paid_total
from claimflow.streaming.ingest import BATCH_COL, write_batch

ENRICHED_COLUMNS = ["dw_record_id", "int_member_id", "svc_diag_1_code", "diag1_grouper_id",
                    "diag1_grouper_desc", "diag1_supergrouper_id", "diag1_supergrouper_desc",
                    "rev_paid_amt"]


def enrich_medical_stream(lines: DataFrame, member_ids: DataFrame,
                          diag_lookup: DataFrame) -> DataFrame:
    """Streamed lines of known members with member id and primary grouping.

    ``member_ids`` and ``diag_lookup`` are static tables; the member join is a
    stream-static inner join and the lookup a broadcast left join, so the
    query keeps no state.
    """
    known = lines.select("dw_record_id", "dw_member_id", "svc_diag_1_code",
                         "rev_paid_amt").join(member_ids, "dw_member_id", "inner")
    grouped = enrich_diagnoses(known, None, slots=1, lookup=diag_lookup)
    return grouped.select(*ENRICHED_COLUMNS)


def start_append(df: DataFrame, path: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Append a stream to a Parquet table; the file sink's log makes it exactly once."""
    writer = (df.writeStream.format("parquet").option("checkpointLocation", checkpoint)
                .outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(path)


def monthly_paid(lines: DataFrame) -> DataFrame:
    """Running lines and paid per paid month and employer group.

    No watermark: a line paid years late still updates its month. State holds
    one row per (month, group), which grows with the calendar, not the data.
    """
    return (lines.where(F.col("rev_paid_date").isNotNull())
                 .groupBy(month_start(F.col("rev_paid_date")).alias("paid_month"),
                          "ins_emp_group_id")
                 .agg(F.count(F.lit(1)).alias("lines"), paid_total().alias("paid")))


def start_monthly_paid(lines: DataFrame, out_dir: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Maintain monthly paid totals; each batch's updated rows land in its own
    partition of ``out_dir``."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, out_dir, batch_id)

    writer = (monthly_paid(lines).writeStream.outputMode("update")
              .foreachBatch(upsert).option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_monthly_paid(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each (month, group)'s latest running total across written batches."""
    updates = spark.read.parquet(out_dir)
    latest = F.max_by(F.struct("lines", "paid"), F.col(BATCH_COL))
    return (updates.groupBy("paid_month", "ins_emp_group_id").agg(latest.alias("_r"))
                   .select("paid_month", "ins_emp_group_id", "_r.lines", "_r.paid"))

"""Feed layouts and the typing of raw feed records into per-feed tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimflow.session import read_table, work_dir
from claimflow.sources.layout import (
    ERRORS, FIELDS, STATUS, Layout, accepted_records, check_mixed_records, check_records,
    rejected_fields, typed_columns)

# Typed table whose columns and types form each feed's layout.
FEED_TABLES = {"eligibility": "member_spans", "medical": "medical_lines", "pharmacy": "rx_fills"}

# Record columns carried next to typed fields and into the trap.
RECORD_KEYS = ["record_id", "feed", "file_name"]


def layouts_from_tables(spark: SparkSession, tables_dir: str,
                        feed_tables: dict[str, str] = FEED_TABLES) -> dict[str, Layout]:
    """Each feed's layout read from its typed table's schema (no data read)."""
    return {feed: Layout.from_schema(read_table(spark, tables_dir, table).schema)
            for feed, table in feed_tables.items()}


def feed_records(records: DataFrame, feed: str) -> DataFrame:
    return records.where(F.col("feed") == F.lit(feed))


def accepted_feed(records: DataFrame, feed: str, layout: Layout,
                  keep: list[str] | None = None) -> DataFrame:
    """A feed's accepted records, typed by its layout, after ``keep`` columns."""
    keep = keep or ["record_id"]
    return accepted_records(check_records(feed_records(records, feed), layout), layout, keep)


def trap_feed(records: DataFrame, feed: str, layout: Layout,
              keep: list[str] | None = None) -> DataFrame:
    """A feed's rejected fields and short records (see ``rejected_fields``)."""
    keep = keep or RECORD_KEYS
    return rejected_fields(check_records(feed_records(records, feed), layout), keep)


def trap_all(records: DataFrame, layouts: dict[str, Layout],
             keep: list[str] | None = None) -> DataFrame:
    """Rejected fields of every feed, checked in one pass over the records."""
    keep = keep or RECORD_KEYS
    return rejected_fields(check_mixed_records(records, layouts), keep)


def status_counts(records: DataFrame, layouts: dict[str, Layout],
                  by: list[str]) -> DataFrame:
    """Records, accepted, rejected and skipped per ``by`` group, in one pass."""
    return _outcome_counts(check_mixed_records(records, layouts), by)


def _outcome_counts(checked: DataFrame, by: list[str]) -> DataFrame:
    st = F.col(STATUS)
    return checked.groupBy(*by).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(st == F.lit("accepted")).alias("accepted"),
        F.count_if(st.isin("invalid", "short")).alias("rejected"),
        F.count_if(st == F.lit("skipped")).alias("skipped"))


@dataclass
class LoadResult:
    """Where a feed load wrote its tables."""

    tables: dict[str, str]
    trap: str
    counts: DataFrame | None = None


def load_feeds(records: DataFrame, layouts: dict[str, Layout], out_dir: str,
               keep: list[str] | None = None, partition_by: list[str] | None = None,
               mode: str = "overwrite", counts_by: list[str] | None = None) -> LoadResult:
    """Type every feed's records into its own Parquet table and trap rejects.

    Records are split and checked once and staged by feed and outcome; each
    output reads only its own part of the staging table.
    With ``partition_by`` the writes overwrite only the partitions they
    produce (dynamic partition overwrite), so a re-run of the same files
    replaces, never duplicates, their rows. ``counts_by`` also returns the
    outcome counts per group (records, accepted, rejected, skipped).
    """
    keep = keep or ["record_id", "file_name"]
    staged = check_mixed_records(records, layouts).withColumn("_feed", F.col("feed")).withColumn(
        "_outcome", F.col(STATUS))
    staging = work_dir(records.sparkSession, "checked_records")
    staged.write.partitionBy("_feed", "_outcome").parquet(staging)
    checked = records.sparkSession.read.schema(staged.schema).parquet(staging)
    counts = None
    tables = {}
    for feed, layout in layouts.items():
        path = f"{out_dir.rstrip('/')}/{feed}"
        typed = accepted_records(checked.where(
            (F.col("_feed") == feed) & (F.col("_outcome") == "accepted")), layout, keep)
        writer = typed.write.mode(mode)
        if partition_by:
            writer = writer.option("partitionOverwriteMode", "dynamic") \
                           .partitionBy(*partition_by)
        writer.parquet(path)
        tables[feed] = path
    trap_path = f"{out_dir.rstrip('/')}/trap"
    trap = rejected_fields(checked.where(F.col("_outcome").isin("invalid", "short")), sorted(set(RECORD_KEYS) | set(keep),
                                           key=lambda c: (RECORD_KEYS + keep).index(c)))
    writer = trap.write.mode(mode)
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic") \
                       .partitionBy(*partition_by)
    writer.parquet(trap_path)
    if counts_by:
        counts = _outcome_counts(checked, counts_by)
    return LoadResult(tables, trap_path, counts)


@dataclass
class StagedFeed:
    """A feed's records checked and typed once, stored by outcome.

    The staging table holds the ``keep`` columns, the typed layout columns
    (NULL where a field is invalid or missing), the field errors, the field
    count and the outcome, partitioned by outcome. Accepted rows and the trap
    are both read from it, so the raw records are split and checked once and
    each reader prunes to its partition.
    """

    path: str
    keep: list[str]
    layout: Layout
    schema: StructType

    def _read(self, spark: SparkSession, statuses: list[str]) -> DataFrame:
        # A delivery without records leaves no file to take a schema from.
        return (spark.read.schema(self.schema).parquet(self.path)
                     .where(F.col("_status").isin(*statuses)))

    def accepted(self, spark: SparkSession, keep: list[str] | None = None) -> DataFrame:
        keep = self.keep if keep is None else keep
        return self._read(spark, ["accepted"]).select(*keep, *self.layout.names)

    def trap(self, spark: SparkSession, keep: list[str] | None = None) -> DataFrame:
        keep = keep or self.keep
        bad = self._read(spark, ["invalid", "short"])
        invalid = (bad.where(F.col("_status") == F.lit("invalid"))
                      .select(*keep, F.explode("_errors").alias("e"))
                      .select(*keep, F.col("e.field").alias("field"),
                              F.col("e.type").alias("type"), F.col("e.value").alias("value")))
        short = (bad.where(F.col("_status") == F.lit("short"))
                    .select(*keep, F.lit(None).cast("string").alias("field"),
                            F.lit("record").alias("type"),
                            F.col("_field_count").cast("string").alias("value")))
        return invalid.unionByName(short)


def stage_feed(records: DataFrame, feed: str, layout: Layout, path: str,
               keep: list[str] | None = None) -> StagedFeed:
    """Check and type one feed's records in a single pass into ``path``."""
    keep = keep or ["record_id", "feed", "file_name"]
    checked = check_records(feed_records(records, feed), layout)
    staged = checked.select(*keep, *typed_columns(layout),
                            F.col(ERRORS).alias("_errors"),
                            F.size(F.col(FIELDS)).alias("_field_count"),
                            F.col(STATUS).alias("_status"))
    staged.write.mode("overwrite").partitionBy("_status").parquet(path)
    return StagedFeed(path, keep, layout, staged.schema)

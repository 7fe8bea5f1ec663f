"""Claims ledger posted from the raw feeds, exact to the cent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.dates import month_start
from claimflow.functions.formats import typed_field
from claimflow.plans.feeds import RECORD_KEYS
from claimflow.plans.jobs import JobOutput
from claimflow.session import work_dir
from claimflow.sources.layout import (
    ERRORS, FIELDS, STATUS, Layout, check_mixed_records, rejected_fields)

MONEY = "decimal(18,2)"
CLAIM_FEEDS = ("medical", "pharmacy")
AMOUNTS = {"billed": "rev_billed_amt", "allowed": "rev_allowed_amt", "paid": "rev_paid_amt"}


def money_layout(layout: Layout) -> Layout:
    """The layout with every amount typed as exact money instead of a binary float."""
    return layout.with_types({n: MONEY for n in layout.names if n.endswith("_amt")})


def _by_feed(layouts: dict[str, Layout], column: str) -> Column:
    """The typed value of a column whose position depends on the record's feed."""
    value = F.lit(None)
    for feed, layout in layouts.items():
        at = layout.names.index(column)
        value = F.when(F.col("feed") == feed,
                       typed_field(F.get(FIELDS, at), layout.types[at])).otherwise(value)
    return value


def post_claims_ledger(records: DataFrame, layouts: dict[str, Layout], out_dir: str) -> JobOutput:
    """Records and exact amounts per feed, employer group and paid month.

    Writes ``ledger`` and ``trap`` under ``out_dir``, replacing an earlier run's.
    Raw records are checked once; what is kept of an accepted one is a digest of
    its text and the posted values. A record delivered again, in whatever file,
    has the same digest and is posted once, without moving its text.
    """
    spark = records.sparkSession
    money = {feed: money_layout(layouts[feed]) for feed in CLAIM_FEEDS}
    checked = check_mixed_records(records.where(F.col("feed").isin(*CLAIM_FEEDS)), money)
    accepted = F.col(STATUS) == "accepted"
    posted = {"content": F.unhex(F.sha2(F.col("value"), 256)),
              "ins_emp_group_id": _by_feed(money, "ins_emp_group_id"),
              "paid_month": month_start(_by_feed(money, "rev_paid_date")),
              **{name: F.coalesce(_by_feed(money, c), F.lit(0).cast(MONEY))
                 for name, c in AMOUNTS.items()}}
    staged = checked.where(F.col(STATUS) != "skipped").select(
        *RECORD_KEYS, STATUS, ERRORS, F.when(~accepted, F.col(FIELDS)).alias(FIELDS),
        *[F.when(accepted, c).alias(n) for n, c in posted.items()])
    staging = work_dir(spark, "ledger_records")
    staged.write.partitionBy(STATUS).parquet(staging)
    stored = spark.read.schema(staged.schema).parquet(staging)

    trap, ledger = (f"{out_dir.rstrip('/')}/{name}" for name in ("trap", "ledger"))
    rejected_fields(stored, RECORD_KEYS).write.mode("overwrite").parquet(trap)
    single = stored.where(accepted).select("feed", *posted).distinct()
    totals = single.groupBy("feed", "ins_emp_group_id", "paid_month").agg(
        F.count(F.lit(1)).alias("records"), *[F.sum(n).alias(n) for n in AMOUNTS])
    totals.write.mode("overwrite").parquet(ledger)
    return JobOutput(spark.read.schema(totals.schema).parquet(ledger),
                     {"ledger": ledger, "trap": trap})

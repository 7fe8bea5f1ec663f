"""Episodes of care: hospital stays and medication supply over time.

Claim rows are first added up per member and day. What has to be read in date
order afterwards is at most one row per member and day, so a member with very
many claims is no larger a task than any other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.operators.aggregates import paid_total
from claimflow.operators.reshape import non_empty
from claimflow.operators.settlement import once_per_record
from claimflow.params import DEFAULT_PARAMS, RunParams

INPATIENT_PLACE = "21"
READMISSION_DAYS = 30
ADHERENT_SHARE = 0.8


def inpatient_lines(lines: DataFrame) -> DataFrame:
    """Institutional claim lines of inpatient hospital care with a service date."""
    return lines.where((F.col("svc_pos_code") == INPATIENT_PLACE)
                       & F.col("svc_service_frm_date").isNotNull()
                       & (F.upper("rev_claim_type") == "UB04"))


def merged_periods(days: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """``days`` with ``period_start``, the first day of the row's merged period.

    Rows of a key belong to one period when they overlap, touch or follow on the
    next day, directly or through others. ``days`` has at most one row per key
    and start.
    """
    by_start = Window.partitionBy(key).orderBy(start)
    covered_to = F.max(end).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    opens = covered_to.isNull() | (F.col(start) > F.date_add(covered_to, 1))
    marked = days.withColumn("_opens", F.when(opens, F.col(start)))
    return marked.withColumn("period_start", F.max("_opens").over(by_start)).drop("_opens")


def inpatient_stays(lines: DataFrame, within_days: int = READMISSION_DAYS) -> DataFrame:
    """Hospital stays with their claims and paid amount, and whether the member
    was admitted again within ``within_days`` of discharge.

    A line lasts from its first service day to its last, or one day when the
    last is unknown or earlier.
    """
    care = inpatient_lines(lines).withColumn("day", F.col("svc_service_frm_date"))
    days = care.groupBy("dw_member_id", "day").agg(
        F.max(F.greatest("day", "svc_service_to_date")).alias("until"))
    claims = once_per_record(care, "dw_member_id", "day", "rev_claim_id", "rev_paid_amt")
    stays = (claims.join(merged_periods(days, "dw_member_id", "day", "until"),
                         ["dw_member_id", "day"])
                   .groupBy("dw_member_id", F.col("period_start").alias("admit_date"))
                   .agg(F.max("until").alias("discharge_date"),
                        F.count_distinct("rev_claim_id").alias("claims"),
                        paid_total().alias("paid")))
    next_admit = F.lead("admit_date").over(
        Window.partitionBy("dw_member_id").orderBy("admit_date"))
    to_next = F.col("days_to_next")
    return stays.withColumn("days_to_next", F.datediff(next_admit, "discharge_date")).select(
        "*", F.coalesce(to_next <= within_days, F.lit(False)).alias("readmitted"))


def medication_adherence(fills: DataFrame, from_day: dt.date | None = None,
                         to_day: dt.date | None = None,
                         params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Share of days covered by medication per member and drug class, over the
    last cycle year or the days given.

    An early refill is used after the supply before it, so each fill's end is
    the later of its own date and the end before it, plus its days of supply.
    Written out, the last end is the total supply plus the largest difference
    between a fill's date and the supply filled before it. Supply reaching past
    ``to_day`` is one unbroken stretch, because no fill is later than that day.
    """
    last = to_day or params.eoc
    first = from_day or dt.date(last.year - 1, last.month, last.day) + dt.timedelta(days=1)
    keys = ["dw_member_id", "svc_rx_class_code"]
    filled = fills.where(F.col("svc_service_frm_date").between(F.lit(first), F.lit(last))
                         & (F.col("svc_days_of_supply") > 0) & non_empty(F.col(keys[1])))
    days = (once_per_record(filled, *keys, "svc_service_frm_date", "svc_days_of_supply")
            .groupBy(*keys, F.col("svc_service_frm_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("fills"),
                 F.sum("svc_days_of_supply").alias("supply")))
    before = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    idle_start = F.unix_date("day") - F.coalesce(F.sum("supply").over(before), F.lit(0))
    total = days.withColumn("idle_start", idle_start).groupBy(*keys).agg(
        F.sum("fills").alias("fills"), F.min("day").alias("first_fill"),
        F.sum("supply").alias("supply"), F.max("idle_start").alias("idle_start"))
    beyond = F.greatest(F.col("idle_start") + F.col("supply") - F.unix_date(F.lit(last)) - 1,
                        F.lit(0))
    measured = total.select(
        *keys, "fills", "first_fill",
        (F.datediff(F.lit(last), "first_fill") + 1).alias("treatment_days"),
        (F.col("supply") - beyond).cast("int").alias("covered_days"))
    pdc = F.col("covered_days") / F.col("treatment_days")
    return measured.withColumn("pdc", pdc).withColumn("adherent", F.col("pdc") >= ADHERENT_SHARE)

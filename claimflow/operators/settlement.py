"""Re-sent and reversed claim lines.

A delivery may repeat a line as it is, and a payment may be taken back by a
line with the negated amount. Reports that add up services or payments need
each of them once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RECORD = "dw_record_id"
# Lines that can cancel each other out agree in these and in the size of the payment.
SERVICE_KEY = ("dw_member_id", "rev_claim_id", "rev_claim_line_id")


def once_per_record(claims: DataFrame, *columns: str) -> DataFrame:
    """The ``columns`` of each record id once, however often it was delivered.

    Copies agree in every column, so grouping on all of them keeps one row per
    id and combines copies before the shuffle.
    """
    return claims.select(RECORD, *[c for c in columns if c != RECORD]).distinct()


def settle_claim_lines(lines: DataFrame) -> DataFrame:
    """Copies and settlement status of every claim line.

    Payments and reversals of the same service and amount are matched one to
    one, earliest paid first (unknown dates last, ties by record id):

    * ``reversed``      - a payment that a reversal takes back;
    * ``reversal``      - the reversal that does so;
    * ``open_reversal`` - a negative line without a payment to take back;
    * ``final``         - every other line, unpaid ones included.

    Only lines with an amount take part in matching; the rest skips the window.
    """
    paid = F.col("rev_paid_amt")
    single = lines.groupBy(RECORD, *SERVICE_KEY, "rev_paid_amt", "rev_paid_date").agg(
        F.count(F.lit(1)).alias("copies"))
    moves_money = F.coalesce(paid != 0, F.lit(False))

    service = [*SERVICE_KEY, F.abs(paid)]
    sign = F.signum(paid)
    same_service = Window.partitionBy(*service)
    in_order = Window.partitionBy(*service, sign).orderBy(
        F.col("rev_paid_date").asc_nulls_last(), F.col(RECORD))
    pairs = F.least(F.count_if(paid > 0).over(same_service),
                    F.count_if(paid < 0).over(same_service))
    matched = F.row_number().over(in_order) <= pairs
    status = (F.when(matched & (paid > 0), "reversed").when(matched, "reversal")
               .when(paid < 0, "open_reversal").otherwise("final"))
    settled = single.where(moves_money).select(RECORD, "copies", "rev_paid_amt",
                                               status.alias("status"))
    unpaid = single.where(~moves_money).select(RECORD, "copies", "rev_paid_amt",
                                               F.lit("final").alias("status"))
    return settled.unionByName(unpaid)

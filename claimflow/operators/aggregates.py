"""Grouped aggregates over claim and member tables.

All of them are built-in aggregates, so Spark combines partial results on the
map side before shuffling: a hot group (a large employer, a common drug)
costs one partial row per task, not one row per line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def paid_sum(c: str = "rev_paid_amt") -> Column:
    """Sum of non-NULL amounts as double; NULL when all are NULL."""
    return F.sum(F.col(c).cast("double"))


def paid_total(c: str = "rev_paid_amt") -> Column:
    """Sum of non-NULL amounts as double; 0 when none."""
    return F.coalesce(paid_sum(c), F.lit(0.0))


def group_aggregate(lines: DataFrame, key: str = "ins_emp_group_id") -> DataFrame:
    """Lines, summed and largest paid amount, and largest quantity per group."""
    return lines.groupBy(key).agg(
        F.count(F.lit(1)).alias("lines"),
        paid_sum().alias("paid"),
        F.max("rev_paid_amt").alias("max_paid"),
        F.max("svc_service_qty").alias("max_qty"))


def sum_above(c: Column, threshold: float) -> Column:
    """Sum as double of values strictly above ``threshold``; 0.0 when none."""
    v = c.cast("double")
    return F.coalesce(F.sum(F.when(v > F.lit(threshold), v)), F.lit(0.0))


def sum_above_threshold(df: DataFrame, key: str, value: str = "rev_paid_amt",
                        threshold: float = 500.0, out: str = "paid_above_500") -> DataFrame:
    return df.groupBy(key).agg(sum_above(F.col(value), threshold).alias(out))


def total_and_dominant(spans: DataFrame, key: str = "ins_emp_group_id") -> DataFrame:
    """Distinct female and male members per group, their total and the larger.

    Gender must be exactly 'F' or 'M'; a tie is reported as 'Male'.
    """
    g = F.col("mbr_gender")
    counted = spans.groupBy(key).agg(
        F.count_distinct(F.when(g == F.lit("F"), F.col("dw_member_id"))).alias("female"),
        F.count_distinct(F.when(g == F.lit("M"), F.col("dw_member_id"))).alias("male"))
    return counted.select(
        key, "female", "male", (F.col("female") + F.col("male")).alias("total"),
        F.when(F.col("female") > F.col("male"), F.lit("Female")).otherwise(F.lit("Male"))
         .alias("dominant"))


def total_and_dominant_map(female: Column, male: Column) -> Column:
    """A string map with ``Total`` (the sum) and ``dominant`` (the larger sex)."""
    return F.create_map(
        F.lit("Total"), (female + male).cast("string"),
        F.lit("dominant"), F.when(female > male, F.lit("Female")).otherwise(F.lit("Male")))


def word_count(df: DataFrame, column: str = "prv_first_name") -> DataFrame:
    """Occurrences of each word, split at single spaces, case-sensitively.

    Empty pieces from leading, trailing or doubled spaces are dropped; tabs and
    line breaks belong to words.
    """
    words = df.select(F.explode(F.split(F.col(column), " ", -1)).alias("word"))
    return (words.where(F.col("word") != F.lit(""))
                 .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def approx_distinct_members(lines: DataFrame, key: str = "ins_emp_group_id",
                            rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct members per group.

    ``rsd`` is the sketch's relative standard deviation; 0.01 keeps nearly
    every estimate within 5% at a few kilobytes of state per group.
    """
    return lines.groupBy(key).agg(
        F.approx_count_distinct("dw_member_id", rsd).cast("double").alias("members_approx"))


def approx_paid_quantiles(lines: DataFrame, key: str = "ins_plan_type_code",
                          value: str = "rev_paid_amt", accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate 50th, 90th and 99th percentiles per group.

    ``percentile_approx`` keeps a bounded sketch per group; ``accuracy``
    10,000 bounds the rank error by 1/10,000 of the group size, and every
    returned value occurs in the group.
    """
    v = F.col(value).cast("double")
    q = F.percentile_approx(v, [0.5, 0.9, 0.99], accuracy)
    agg = lines.groupBy(key).agg(F.count(v).alias("n"), q.alias("_q"))
    return agg.select(key, "n", F.get("_q", 0).alias("p50"), F.get("_q", 1).alias("p90"),
                      F.get("_q", 2).alias("p99"))

"""Claims experience for pricing and reserving.

Every delivered record counts once. Claims are combined to the grain of a report
before they are joined or added up further, so a busy provider, group or month
sends one row per task to each shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions.dates import month_index, month_start
from claimflow.operators.aggregates import paid_total
from claimflow.operators.reports import covered_member_months, cycle_months
from claimflow.operators.reshape import LATEST_SPAN_ORDER, non_empty
from claimflow.operators.settlement import RECORD, once_per_record
from claimflow.params import DEFAULT_PARAMS, RunParams

# The client's reporting hierarchy, from the widest level to the narrowest.
REPORTING_LEVELS = ("ins_plan_type_code", "ins_carrier_id", "ins_emp_group_id", "ins_division_id")


def assign_claims_to_coverage(lines: DataFrame, spans: DataFrame) -> DataFrame:
    """The span that covered each line's member on the service date.

    Of several covering spans the latest counts. A line without one keeps its row
    with NULL in every other column. ``reassigned`` tells whether the span's group or
    plan differs from what the line says, NULL being equal to NULL only.
    """
    single = once_per_record(lines, "dw_member_id", "svc_service_frm_date",
                             "ins_emp_group_id", "ins_plan_id")
    cover = spans.select(
        F.col("dw_member_id").alias("member"), F.col("ins_med_eff_date").alias("starts"),
        F.col("ins_med_term_date").alias("ends"),
        F.struct(*LATEST_SPAN_ORDER, "ins_plan_id").alias("span"))
    served = F.col("svc_service_frm_date")
    own = ("ins_emp_group_id", "ins_plan_id")
    latest = (single.join(cover, (F.col("dw_member_id") == F.col("member"))
                          & served.between(F.col("starts"), F.col("ends")), "left")
                    .groupBy(RECORD, *own).agg(F.max("span").alias("span")))
    differs = ~(F.col("span.ins_emp_group_id").eqNullSafe(F.col(own[0]))
                & F.col("span.ins_plan_id").eqNullSafe(F.col(own[1])))
    return latest.select(
        RECORD, F.col(f"span.{RECORD}").alias("span_record_id"), "span.ins_emp_group_id",
        "span.ins_plan_id", F.when(F.col("span").isNotNull(), differs).alias("reassigned"))


def outstanding_claims_reserve(lines: DataFrame, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """What services of each cycle month will still cost after the cycle end.

    Payments of a month grow with the months since the service. The growth from one
    month of age to the next is taken from all service months old enough to show it
    (chain ladder), and carries each month on to the age of the oldest. Payments dated
    before the service count as paid in its month; later ones than the cycle end do not
    count at all.
    """
    served, paid_on = F.col("svc_service_frm_date"), F.col("rev_paid_date")
    known = lines.where(served.between(F.lit(params.cycle_start), F.lit(params.eoc))
                        & (paid_on <= F.lit(params.eoc)) & F.col("rev_paid_amt").isNotNull())
    lag = F.greatest(month_index(paid_on) - month_index(served), F.lit(0)).cast("int")
    cells = once_per_record(known, "svc_service_frm_date", "rev_paid_date", "rev_paid_amt").groupBy(
        month_start(served).alias("month"), lag.alias("lag")).agg(paid_total().alias("paid"))

    # From here on there is at most one row per month and age of the cycle.
    age = (month_index(F.lit(params.eoc)) - month_index(F.col("month"))).cast("int")
    to_date = Window.partitionBy("month").orderBy("lag").rowsBetween(Window.unboundedPreceding, 0)
    grid = (cycle_months(lines.sparkSession, params).withColumn("age", age)
            .withColumn("lag", F.explode(F.sequence(F.lit(0), F.col("age"))))
            .join(cells, ["month", "lag"], "left")
            .withColumn("paid", F.sum(F.coalesce("paid", F.lit(0.0))).over(to_date))
            .withColumn("next", F.lead("paid").over(Window.partitionBy("month").orderBy("lag"))))
    before, after = F.sum("paid"), F.sum("next")
    growth = (grid.where(F.col("lag") < F.col("age")).groupBy("lag")
                  .agg(F.when((before > 0) & (after > 0), after / before).otherwise(1.0).alias("factor")))
    onward = growth.select(F.col("lag").alias("age"), F.product("factor").over(
        Window.orderBy(F.desc("lag")).rowsBetween(Window.unboundedPreceding, 0)).alias("growth"))
    completion = 1 / F.coalesce("growth", F.lit(1.0))
    return (grid.where(F.col("lag") == F.col("age")).join(onward, "age", "left")
            .select(F.col("month").alias("service_month"), "age", "paid", completion.alias("completion"))
            .withColumn("ultimate", F.col("paid") / F.col("completion"))
            .withColumn("outstanding", F.round(F.col("ultimate") - F.col("paid"), 2)))


def provider_cost_index(lines: DataFrame) -> DataFrame:
    """Providers' paid amounts against the usual price of what they did.

    The usual price of a procedure is the mean over all its lines. An index above 1
    marks a provider paid more than others for the same mix of procedures; it is NULL
    where the expected amount is zero or less. Lines without a provider or an amount do
    not count.
    """
    provider, procedure = "prv_service_provider_id", ("svc_procedure_type", "svc_procedure_code")
    billed = once_per_record(lines.where(non_empty(F.col(provider)) & F.col("rev_paid_amt").isNotNull()),
                             provider, *procedure, "rev_paid_amt")
    done = billed.groupBy(provider, *procedure).agg(
        F.count(F.lit(1)).alias("lines"), paid_total().alias("paid"))
    prices = done.groupBy(*[F.col(c).alias(f"priced_{c}") for c in procedure]).agg(
        (F.sum("paid") / F.sum("lines")).alias("price"))
    same = [F.col(c).eqNullSafe(F.col(f"priced_{c}")) for c in procedure]
    expected = F.sum(F.col("lines") * F.col("price"))
    return done.join(prices, same[0] & same[1]).groupBy(provider).agg(
        F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("procedures"),
        F.sum("paid").alias("paid"), expected.alias("expected_paid"),
        F.when(expected > 0, F.sum("paid") / expected).alias("cost_index"))


def member_months_by_plan(spans: DataFrame, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Enrolled member-months per plan and cycle year, named by the year it ends in.

    A month with any covered day counts once per member and plan.
    """
    months_after = 12 - params.eoc.month
    year = F.year(F.add_months("month", months_after))
    return covered_member_months(spans, params, "ins_plan_id").groupBy(
        "ins_plan_id", year.alias("cycle_year")).agg(F.count(F.lit(1)).alias("member_months"))


def cost_by_reporting_level(lines: DataFrame, fills: DataFrame) -> DataFrame:
    """Members, claims and paid amounts at every level of the reporting hierarchy.

    Level 0 is the total. Ids below a row's level are NULL; an id that is NULL itself
    is told from them by ``level``.
    """
    def claims(df: DataFrame, kind: str) -> DataFrame:
        return once_per_record(df, "dw_member_id", *REPORTING_LEVELS, "rev_paid_amt").select(
            "dw_member_id", *REPORTING_LEVELS, F.lit(kind).alias("kind"), "rev_paid_amt")

    def of(kind: str, value: Column) -> Column:
        return F.when(F.col("kind") == kind, value)

    paid = F.col("rev_paid_amt").cast("double")
    measures = {f"{kind}_{name}": total for kind in ("med", "rx") for name, total in (
        ("lines", F.count(of(kind, F.lit(1)))), ("paid", F.coalesce(F.sum(of(kind, paid)), F.lit(0.0))))}
    by_member = claims(lines, "med").unionByName(claims(fills, "rx")).groupBy(
        "dw_member_id", *REPORTING_LEVELS).agg(*[total.alias(name) for name, total in measures.items()])
    level = F.lit(len(REPORTING_LEVELS)) - F.bit_count(F.grouping_id())
    return by_member.rollup(*REPORTING_LEVELS).agg(
        level.cast("int").alias("level"), F.count_distinct("dw_member_id").alias("members"),
        *[F.sum(name).alias(name) for name in measures]).select(
        "level", *REPORTING_LEVELS, "members", *measures)

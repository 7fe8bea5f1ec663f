"""Claims analytics reports.

Each report is an aggregate with map-side combining, plus at most one join
whose small side is broadcast after a size check or left to adaptive
execution. Top-k reports rank an already aggregated table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions.dates import month_index, month_start
from claimflow.functions.rules import default_number, default_string
from claimflow.functions.control import control_columns
from claimflow.operators.aggregates import paid_total
from claimflow.operators.classify import classify_procedure
from claimflow.operators.enrich import enrich_diagnoses, keep_known_members
from claimflow.operators.reshape import non_empty
from claimflow.params import DEFAULT_PARAMS, RunParams


def supergroup_paid_report(lines: DataFrame, spans: DataFrame, diag_master: DataFrame
                           ) -> DataFrame:
    """Lines, members and paid per primary-diagnosis super-group, for claims of
    enrolled members.

    Unknown members are dropped with a semi join (several spans of a member do
    not multiply lines); an empty code becomes 'BK' and a NULL amount 0 before
    the lookup, which gives 'Ungroupable' on a miss.
    """
    known = keep_known_members(
        lines.select("dw_member_id", "svc_diag_1_code", "rev_paid_amt"), spans)
    cleansed = known.withColumns({
        "svc_diag_1_code": default_string("svc_diag_1_code", "BK"),
        "rev_paid_amt": default_number("rev_paid_amt", "float")})
    grouped = enrich_diagnoses(cleansed, diag_master, slots=1)
    return grouped.groupBy("diag1_supergrouper_desc").agg(
        F.count(F.lit(1)).alias("claim_lines"),
        F.count_distinct("dw_member_id").alias("members"),
        F.sum(F.col("rev_paid_amt").cast("double")).alias("paid"))


def cycle_months(spark, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """One row per calendar month of the reporting cycle (first days)."""
    return spark.range(1).select(F.explode(F.sequence(
        F.lit(params.cycle_start.replace(day=1)), F.lit(params.eoc.replace(day=1)),
        F.expr("INTERVAL 1 MONTH"))).alias("month"))


def paid_per_member_month(spans: DataFrame, lines: DataFrame,
                          params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Enrolled members, medical paid and paid per member per month.

    Members are counted once in every cycle month that a span of theirs
    overlaps; paid is aggregated per service month.
    """
    spark = spans.sparkSession
    first = F.lit(params.cycle_start.replace(day=1))
    last = F.lit(params.eoc.replace(day=1))
    enrolled = covered_member_months(spans, params).groupBy("month").agg(
        F.count("dw_member_id").alias("members"))
    # Cycle months only: at most 60 rows are broadcast.
    paid = (lines.where(month_start(F.col("svc_service_frm_date")).between(first, last))
                 .groupBy(month_start(F.col("svc_service_frm_date")).alias("month"))
                 .agg(paid_total().alias("paid")))
    months = cycle_months(spark, params)
    out = (months.join(F.broadcast(enrolled), "month", "left")
                 .join(F.broadcast(paid), "month", "left"))
    members = F.coalesce(F.col("members"), F.lit(0)).cast("long")
    total = F.coalesce(F.col("paid"), F.lit(0.0))
    return out.select("month", members.alias("members"), total.alias("paid"),
                      F.when(members > 0, total / members).alias("pmpm"))


def paid_per_member_month_by_group(spans: DataFrame, lines: DataFrame,
                                   params: RunParams = DEFAULT_PARAMS,
                                   group: str = "ins_emp_group_id") -> DataFrame:
    """Enrolled members, paid and paid per member per month for each employer
    group and cycle month.

    A member counts in a group's month when a span of that group covers the
    month; paid is the group's medical lines serviced in the month. One row per
    (group, month) with members or paid; NULL groups are their own group.
    """
    first = F.lit(params.cycle_start.replace(day=1))
    last = F.lit(params.eoc.replace(day=1))
    enrolled = covered_member_months(spans, params, group).groupBy(
        F.col(group).alias("_g"), F.col("month").alias("_m")).agg(F.count("dw_member_id").alias("members"))
    svc = month_start(F.col("svc_service_frm_date"))
    paid = (lines.where(F.col("svc_service_frm_date").isNotNull() & (svc >= first) & (svc <= last))
                 .groupBy(F.col(group).alias("_g2"), svc.alias("_m2"))
                 .agg(paid_total().alias("paid")))
    joined = enrolled.join(paid, enrolled["_g"].eqNullSafe(paid["_g2"])
                           & (enrolled["_m"] == paid["_m2"]), "full")
    members = F.coalesce(F.col("members"), F.lit(0)).cast("long")
    total = F.coalesce(F.col("paid"), F.lit(0.0))
    return joined.select(F.coalesce("_g", "_g2").alias(group),
                         F.coalesce("_m", "_m2").alias("month"),
                         members.alias("members"), total.alias("paid"),
                         F.when(members > 0, total / members).alias("pmpm"))


MONTH_BITS = 62  # months that one long marks


def covered_months(spans: DataFrame, params: RunParams = DEFAULT_PARAMS, *by: str) -> DataFrame:
    """The cycle months covered by some span, ascending, as one array ``months`` per
    member and value of the columns ``by``.

    Spans mark their months as bits, which are merged per member, so no row is
    made for each month and a task holds a few numbers per member.
    """
    first = params.cycle_start.replace(day=1)
    start = first.year * 12 + first.month
    count = params.eoc.year * 12 + params.eoc.month - start + 1
    eff, term = F.col("ins_med_eff_date"), F.col("ins_med_term_date")
    lo = F.greatest(month_index(eff) - start, F.lit(0))
    hi = F.least(month_index(term) - start, F.lit(count - 1))

    def marked(at: int) -> Column:
        below = [F.call_function("shiftleft", F.lit(1).cast("long"), F.least(F.greatest(
            month - at, F.lit(0)), F.lit(MONTH_BITS))) for month in (F.col("_lo"), F.col("_hi") + 1)]
        return F.bit_or(below[1] - below[0])

    marks = [marked(at).alias(f"_marks{at}") for at in range(0, count, MONTH_BITS)]
    merged = (spans.where(eff.isNotNull() & term.isNotNull() & (lo <= hi))
                   .select("dw_member_id", *by, lo.alias("_lo"), hi.alias("_hi"))
                   .groupBy("dw_member_id", *by).agg(*marks))

    def read(at: int) -> Column:
        places = F.filter(F.sequence(F.lit(0), F.lit(min(MONTH_BITS, count - at) - 1)),
                          lambda i: F.getbit(F.col(f"_marks{at}"), i) == 1)
        return F.transform(places, lambda i: F.add_months(F.lit(first), i + at))

    months = [read(at) for at in range(0, count, MONTH_BITS)]
    return merged.select("dw_member_id", *by, F.concat(*months).alias("months"))


def covered_member_months(spans: DataFrame, params: RunParams = DEFAULT_PARAMS, *by: str) -> DataFrame:
    """Distinct (member, month) pairs of the cycle covered by some span, for each
    value of the columns ``by``.

    A member has at most one row per cycle month and value, so no member, however
    many spans it has, grows beyond 60 rows for each here.
    """
    return covered_months(spans, params, *by).select("dw_member_id", *by, F.explode("months").alias("month"))


def eligibility_gaps(spans: DataFrame, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Continuity of enrollment per member over the cycle.

    Per member with coverage in the cycle: first and last covered month,
    covered months, uncovered months between them, and the number of gaps
    (covered spells minus one). A gap ends at a covered month whose previous
    month is not covered.
    """
    months = F.col("months")
    after_gap = F.filter(months, lambda month, i: (i > 0) & (F.add_months(month, -1) != F.get(months, i - 1)))
    found = covered_months(spans, params).where(F.col("dw_member_id").isNotNull()).select(
        "dw_member_id", F.get(months, F.lit(0)).alias("first_month"),
        F.element_at(months, -1).alias("last_month"), F.size(months).cast("long").alias("covered_months"),
        F.size(after_gap).cast("long").alias("gaps"))
    span = month_index(F.col("last_month")) - month_index(F.col("first_month")) + 1
    return found.select("dw_member_id", "first_month", "last_month", "covered_months",
                        (span - F.col("covered_months")).alias("gap_months"), "gaps")


def unknown_member_claims(lines: DataFrame, fills: DataFrame, spans: DataFrame,
                          group: str = "ins_emp_group_id") -> DataFrame:
    """Claims of members absent from eligibility, per source and employer group:
    lines, distinct members and paid. Found with anti joins on the member key."""
    def per(df: DataFrame, source: str) -> DataFrame:
        unknown = df.select(group, "dw_member_id", "rev_paid_amt").join(
            spans.select("dw_member_id"), "dw_member_id", "left_anti")
        return (unknown.groupBy(group)
                       .agg(F.count(F.lit(1)).alias("lines"),
                            F.count_distinct("dw_member_id").alias("members"),
                            paid_total().alias("paid"))
                       .select(F.lit(source).alias("source"), group, "lines", "members", "paid"))
    return per(lines, "medical").unionByName(per(fills, "pharmacy"))


def claim_lag_triangle(lines: DataFrame) -> DataFrame:
    """Paid by service month and months of payment lag, with cumulative paid."""
    svc, paid_on = F.col("svc_service_frm_date"), F.col("rev_paid_date")
    cells = (lines.where(svc.isNotNull() & paid_on.isNotNull())
                  .groupBy(month_start(svc).alias("service_month"),
                           (month_index(paid_on) - month_index(svc)).cast("int").alias("lag_months"))
                  .agg(F.count(F.lit(1)).alias("lines"), paid_total().alias("paid")))
    w = (Window.partitionBy("service_month").orderBy("lag_months")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return cells.withColumn("cumulative_paid", F.sum("paid").over(w))


def claims_outside_coverage(lines: DataFrame, spans: DataFrame) -> DataFrame:
    """Medical lines no eligibility span of their member covers on the service date.

    Reasons: 'no_service_date', 'unknown_member', 'not_covered'. Uncovered
    lines are an anti join on the member with the date range as a further
    condition, so repeated lines stay repeated and nothing multiplies.
    """
    svc = F.col("svc_service_frm_date")
    base = lines.select("dw_record_id", "dw_member_id", "svc_service_frm_date")
    undated = base.where(svc.isNull()).withColumn("reason", F.lit("no_service_date"))
    cover = spans.where(F.col("ins_med_eff_date").isNotNull()
                        & F.col("ins_med_term_date").isNotNull()).select(
        F.col("dw_member_id").alias("_m"), "ins_med_eff_date", "ins_med_term_date")
    dated = base.where(svc.isNotNull())
    uncovered = dated.join(cover, (dated["dw_member_id"] == cover["_m"])
                           & (cover["ins_med_eff_date"] <= svc)
                           & (svc <= cover["ins_med_term_date"]), "left_anti")
    members = spans.select("dw_member_id").distinct().withColumn("_known", F.lit(True))
    reasoned = (uncovered.join(members, "dw_member_id", "left")
                         .select("dw_record_id", "dw_member_id", "svc_service_frm_date",
                                 F.when(F.col("_known").isNull(), F.lit("unknown_member"))
                                  .otherwise(F.lit("not_covered")).alias("reason")))
    return undated.unionByName(reasoned)


def duplicate_claim_lines(lines: DataFrame, key: str = "dw_record_id") -> DataFrame:
    """Rows delivered more than once as identical rows, with their copies.

    Identical rows share their record id, so only rows whose id occurs more
    than once can be copies: those ids are found with a one-column aggregate
    first, and only their rows are grouped on every column (NULL equal to
    NULL). Re-sent lines are a small share of a feed, so the wide shuffle
    stays small.
    """
    repeated = (lines.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                     .where(F.col("_n") >= 2).select(key))
    candidates = lines.join(repeated, key, "left_semi")
    cols = [F.col(f"`{c}`") for c in lines.columns]
    counted = candidates.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    return (counted.where(F.col("copies") >= 2)
                   .select("dw_record_id", "rev_claim_id", "rev_claim_line_id", "copies"))


def top_providers_by_paid(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` providers with the highest paid, ties by id ascending."""
    per = (lines.where(non_empty(F.col("prv_service_provider_id")))
                .groupBy("prv_service_provider_id")
                .agg(F.count(F.lit(1)).alias("lines"), paid_total().alias("paid")))
    w = Window.orderBy(F.col("paid").desc(), F.col("prv_service_provider_id").asc())
    top = per.orderBy(F.col("paid").desc(), F.col("prv_service_provider_id").asc()).limit(k)
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "prv_service_provider_id", "lines", "paid")


def top_diagnoses_per_group(lines: DataFrame, k: int = 3, group: str = "ins_emp_group_id"
                            ) -> DataFrame:
    """Each group's ``k`` most frequent primary diagnosis codes, ties by code."""
    per = (lines.where(non_empty(F.col("svc_diag_1_code")))
                .groupBy(group, "svc_diag_1_code").agg(F.count(F.lit(1)).alias("lines")))
    w = Window.partitionBy(group).orderBy(F.col("lines").desc(), F.col("svc_diag_1_code").asc())
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(group, "rank", "svc_diag_1_code", "lines")


def member_cost_summary(spans: DataFrame, lines: DataFrame, fills: DataFrame) -> DataFrame:
    """Medical and pharmacy lines and paid per eligible member.

    Claims are aggregated per member first, so each join sees one row per
    member on both sides.
    """
    members = spans.select("dw_member_id").distinct()
    med = lines.groupBy("dw_member_id").agg(F.count(F.lit(1)).alias("med_lines"),
                                            paid_total().alias("med_paid"))
    rx = fills.groupBy("dw_member_id").agg(F.count(F.lit(1)).alias("rx_lines"),
                                           paid_total().alias("rx_paid"))
    out = members.join(med, "dw_member_id", "left").join(rx, "dw_member_id", "left")
    zero_l, zero_d = F.lit(0).cast("long"), F.lit(0.0)
    med_paid = F.coalesce(F.col("med_paid"), zero_d)
    rx_paid = F.coalesce(F.col("rx_paid"), zero_d)
    return out.select("dw_member_id",
                      F.coalesce(F.col("med_lines"), zero_l).alias("med_lines"),
                      med_paid.alias("med_paid"),
                      F.coalesce(F.col("rx_lines"), zero_l).alias("rx_lines"),
                      rx_paid.alias("rx_paid"),
                      (med_paid + rx_paid).alias("total_paid"))


def procedure_category_summary(lines: DataFrame) -> DataFrame:
    """Lines, members and paid per surgical procedure category present."""
    tagged = classify_procedure(
        lines.select("dw_member_id", "svc_procedure_type", "svc_procedure_code", "rev_paid_amt"))
    return (tagged.where(F.col("selected_procedure_type") != F.lit(""))
                  .groupBy("selected_procedure_type")
                  .agg(F.count(F.lit(1)).alias("lines"),
                       F.count_distinct("dw_member_id").alias("members"),
                       paid_total().alias("paid")))


def rx_days_supply_by_drug(fills: DataFrame) -> DataFrame:
    """Fills, members, days of supply and paid per drug code."""
    return fills.groupBy("svc_ndc_code").agg(
        F.count(F.lit(1)).alias("fills"),
        F.count_distinct("dw_member_id").alias("members"),
        F.coalesce(F.sum(F.col("svc_days_of_supply").cast("long")), F.lit(0).cast("long"))
         .alias("days_supply"),
        paid_total().alias("paid"))


def parse_feed_controls(files: DataFrame) -> DataFrame:
    """Declared counts, cycle and sender of each delivered file's control record."""
    cols = control_columns(F.col("control"))
    return files.select("file_name", "feed", *[c.alias(n) for n, c in cols.items()])


def feed_control_reconcile(files: DataFrame, records: DataFrame) -> DataFrame:
    """Declared against received record counts per delivered file."""
    declared = control_columns(F.col("control"))["declared_records"]
    actual = records.groupBy("file_name").agg(F.count(F.lit(1)).alias("actual_records"))
    out = files.select("file_name", "feed", declared.alias("declared_records")).join(
        actual, "file_name", "left")
    n = F.coalesce(F.col("actual_records"), F.lit(0).cast("long"))
    status = (F.when(F.col("declared_records").isNull(), F.lit("bad_control"))
               .when(F.col("declared_records") == n, F.lit("ok"))
               .otherwise(F.lit("count_mismatch")))
    return out.select("file_name", "feed", "declared_records", n.alias("actual_records"),
                      status.alias("status"))


def add_run_constants(df: DataFrame, params: RunParams = DEFAULT_PARAMS,
                      source_feed: str = "eligibility") -> DataFrame:
    return df.withColumns({"client_type": F.lit(params.client_type),
                           "cycle_start": F.lit(params.cycle_start),
                           "cycle_end": F.lit(params.eoc),
                           "source_feed": F.lit(source_feed)})


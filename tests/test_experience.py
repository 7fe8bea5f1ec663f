"""Coverage, reserves, prices and levels of reporting on rows given by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from claimflow.operators import experience, reports
from claimflow.params import RunParams


def day(text: str | None) -> dt.date | None:
    return dt.date.fromisoformat(text) if text else None


SPAN = ("dw_record_id string, dw_member_id string, ins_emp_group_id string, ins_plan_id string, "
        "mbr_relationship_code string, ins_med_eff_date date, ins_med_term_date date")


def spans_of(spark, rows):
    return spark.createDataFrame([(r, m, g, p, "E", day(a), day(b)) for r, m, g, p, a, b in rows], SPAN)


def test_the_latest_covering_span_counts(spark):
    spans = spans_of(spark, [
        ("s1", "A", "G1", "P1", "2013-01-01", "2013-12-31"), ("s0", "A", "G1", "P1", "2013-01-01", "2013-12-31"),
        ("s2", "A", "G2", None, "2013-06-01", "9999-12-31"), ("s3", "B", "G1", "P1", None, "2013-12-31")])
    lines = spark.createDataFrame(
        [(r, m, day(d), g, p) for r, m, d, g, p in [
            ("1", "A", "2013-01-01", "G1", "P1"), ("1", "A", "2013-01-01", "G1", "P1"),  # sent twice
            ("2", "A", "2013-06-01", "G1", "P1"), ("3", "A", "2014-06-01", "G2", None),
            ("4", "A", "2012-12-31", "G1", "P1"), ("5", "B", "2013-01-01", "G1", "P1"), ("6", None, None, None, None)]],
        "dw_record_id string, dw_member_id string, svc_service_frm_date date, ins_emp_group_id string, "
        "ins_plan_id string")
    got = {tuple(r) for r in experience.assign_claims_to_coverage(lines, spans).collect()}
    assert got == {("1", "s1", "G1", "P1", False), ("2", "s2", "G2", None, True), ("3", "s2", "G2", None, False),
                   *[(r, None, None, None, None) for r in "456"]}


def test_reserve_follows_the_growth_of_older_months(spark):
    lines = spark.createDataFrame([(r, day(s), day(p), a) for r, s, p, a in [
        ("1", "2014-07-10", "2014-07-20", 100.0), ("2", "2014-07-10", "2014-08-20", 100.0),
        ("2", "2014-07-10", "2014-08-20", 100.0),                                           # sent twice
        ("3", "2014-08-10", "2014-08-01", 50.0), ("4", "2014-08-10", "2014-09-30", 150.0),  # paid before the service
        ("5", "2014-09-10", "2014-09-20", 30.0), ("6", "2014-09-10", "2014-10-01", 999.0),  # paid after the cycle
        ("7", "2014-09-10", "2014-09-20", None)]],
        "dw_record_id string, svc_service_frm_date date, rev_paid_date date, rev_paid_amt float")
    rows = experience.outstanding_claims_reserve(lines).collect()
    got = {r.service_month.isoformat()[:7]: r for r in rows}
    assert len(rows) == len(got) == 60
    # From age 0 to 1 both older months together grew from 150 to 400; later ages show no growth.
    last = got["2014-09"]
    assert (last.age, last.paid, last.outstanding) == (0, 30.0, 50.0)
    assert last.completion == pytest.approx(150 / 400) and last.ultimate == pytest.approx(80)
    assert (got["2014-08"].paid, got["2014-08"].outstanding, got["2009-10"].age) == (200.0, 0.0, 59)
    assert experience.outstanding_claims_reserve(lines.limit(0)).count() == 60


def test_providers_are_compared_on_the_same_procedures(spark):
    lines = spark.createDataFrame([
        ("1", "A", "CPT4", "1", 30.0), ("2", "B", "CPT4", "1", 10.0), ("2", "B", "CPT4", "1", 10.0),
        ("3", "B", None, "1", 5.0), ("4", "A", "CPT4", "2", None), ("5", "", "CPT4", "1", 1.0),
        ("6", "C", "", "9", -5.0)],
        "dw_record_id string, prv_service_provider_id string, svc_procedure_type string, "
        "svc_procedure_code string, rev_paid_amt float")
    got = {r[0]: tuple(r)[1:] for r in experience.provider_cost_index(lines).collect()}
    assert got == {"A": (1, 1, 30.0, 20.0, 1.5), "B": (2, 2, 15.0, 25.0, 0.6), "C": (1, 1, -5.0, -5.0, None)}


def test_member_months_count_once_per_plan(spark):
    spans = spans_of(spark, [
        ("1", "A", "G", "P", "2013-08-31", "2013-10-01"), ("2", "A", "G", "P", "2013-09-01", "2013-09-30"),
        ("3", "A", "G", None, "2014-09-30", "9999-12-31"), ("4", "B", "G", "P", "2009-01-01", "2009-10-01"),
        ("5", "C", "G", "P", "2012-01-01", None)])
    assert {tuple(r) for r in experience.member_months_by_plan(spans).collect()} == {
        ("P", 2013, 2), ("P", 2014, 1), (None, 2014, 1), ("P", 2010, 1)}


def test_levels_add_up_and_missing_ids_are_no_subtotals(spark):
    claim = ("dw_record_id string, dw_member_id string, ins_plan_type_code string, ins_carrier_id string, "
             "ins_emp_group_id string, ins_division_id string, rev_paid_amt float")
    lines = spark.createDataFrame([("1", "A", "T", "C", "G", None, 5.0), ("1", "A", "T", "C", "G", None, 5.0),
                                   ("2", "A", "T", "C", "G", "D", None)], claim)
    fills = spark.createDataFrame([("1", "B", "T", "C", None, None, 2.0)], claim)
    rows = [tuple(r) for r in experience.cost_by_reporting_level(lines, fills).collect()]
    total = (2, 2, 5.0, 1, 2.0)
    assert sorted(rows, key=str) == sorted([
        (0, None, None, None, None, *total), (1, "T", None, None, None, *total), (2, "T", "C", None, None, *total),
        (3, "T", "C", "G", None, 1, 2, 5.0, 0, 0.0), (3, "T", "C", None, None, 1, 0, 0.0, 1, 2.0),
        (4, "T", "C", "G", None, 1, 1, 5.0, 0, 0.0), (4, "T", "C", "G", "D", 1, 1, 0.0, 0, 0.0),
        (4, "T", "C", None, None, 1, 0, 0.0, 1, 2.0)], key=str)


def test_covered_months_are_merged_per_member_before_they_become_rows(spark):
    rows = [("a", dt.date(2003, 1, 31), dt.date(2003, 3, 1)), ("a", dt.date(2003, 3, 5), dt.date(2003, 4, 2)),
            ("a", dt.date(2008, 2, 1), dt.date(2008, 4, 30)), ("a", dt.date(2013, 12, 1), dt.date(2030, 1, 1)),
            ("b", dt.date(1990, 1, 1), dt.date(2040, 1, 1)), ("c", dt.date(2003, 5, 1), None),
            (None, dt.date(2003, 5, 1), dt.date(2003, 5, 2))]
    spans = spark.createDataFrame(
        rows, "dw_member_id string, ins_med_eff_date date, ins_med_term_date date")
    # Eleven years need more than one set of marks.
    params = RunParams(cycle_start=dt.date(2003, 1, 1), eoc=dt.date(2013, 12, 31))
    found = reports.eligibility_gaps(spans, params)
    assert {tuple(r) for r in found.collect()} == {
        ("a", dt.date(2003, 1, 1), dt.date(2013, 12, 1), 8, 124, 2),
        ("b", dt.date(2003, 1, 1), dt.date(2013, 12, 1), 132, 0, 0)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan and "Join" not in plan
    months = reports.covered_member_months(spans, params)
    assert months.count() == months.distinct().count() == 141

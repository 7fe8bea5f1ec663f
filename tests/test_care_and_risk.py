"""Settlement, hospital stays, medication supply and health risk on rows given by hand."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimflow.operators import risk
from claimflow.operators.episodes import inpatient_stays, medication_adherence
from claimflow.operators.settlement import settle_claim_lines
from claimflow.plans import catalog


def day(text: str | None) -> dt.date | None:
    return dt.date.fromisoformat(text) if text else None


LINE = ("dw_record_id string, dw_member_id string, rev_claim_id string, rev_claim_line_id string, "
        "rev_paid_amt float, rev_paid_date date")


def settled(spark, rows):
    lines = spark.createDataFrame([(r, "M1", c, "1", a, day(d)) for r, c, a, d in rows], LINE)
    return {r[0]: (r["copies"], r["status"]) for r in settle_claim_lines(lines).collect()}


def test_reversals_take_back_the_earliest_payments(spark):
    got = settled(spark, [
        ("late", "C1", 10.0, "2014-03-01"), ("early", "C1", 10.0, "2014-01-01"),
        ("undated", "C1", 10.0, None), ("back", "C1", -10.0, "2014-04-01"),
        ("back", "C1", -10.0, "2014-04-01"), ("other", "C1", 11.0, "2014-01-01"),
        ("alone", "C2", -10.0, "2014-01-01"), ("zero", "C1", 0.0, None), ("none", "C1", None, None)])
    assert got == {"early": (1, "reversed"), "back": (2, "reversal"), "late": (1, "final"),
                   "undated": (1, "final"), "other": (1, "final"), "alone": (1, "open_reversal"),
                   "zero": (1, "final"), "none": (1, "final")}


def test_more_reversals_than_payments_stay_open_by_record_order(spark):
    got = settled(spark, [("p", "C", 5.0, "2014-01-01"), ("n2", "C", -5.0, "2014-02-01"),
                          ("n1", "C", -5.0, "2014-02-01")])
    assert {k: v[1] for k, v in got.items()} == {
        "p": "reversed", "n1": "reversal", "n2": "open_reversal"}


CARE = ("dw_record_id string, dw_member_id string, rev_claim_id string, rev_claim_type string, "
        "svc_pos_code string, svc_service_frm_date date, svc_service_to_date date, rev_paid_amt float")


def test_stays_join_neighbouring_days_and_find_readmissions(spark):
    rows = [("1", "A", "C1", "ub04", "21", "2014-01-01", "2014-01-05", 100.0),
            ("1", "A", "C1", "ub04", "21", "2014-01-01", "2014-01-05", 100.0),  # sent twice
            ("2", "A", "C2", "UB04", "21", "2014-01-02", None, 10.0),           # inside the first
            ("3", "A", "C3", "UB04", "21", "2014-01-06", "2014-01-07", None),   # the day after
            ("4", "A", "C4", "UB04", "21", "2014-02-06", "2014-02-01", 1.0),    # ends before it starts
            ("5", "A", "C5", "UB04", "21", "2014-04-01", "2014-04-01", 1.0),
            ("6", "A", "C6", "UB04", "11", "2014-01-09", "2014-01-09", 1.0),    # not a hospital bed
            ("7", "A", "C7", "UB04", "21", None, "2014-01-09", 1.0),
            ("8", "B", "C8", "UB04", "21", "2014-01-03", "2014-01-03", None)]
    lines = spark.createDataFrame(
        [(*r[:5], day(r[5]), day(r[6]), r[7]) for r in rows], CARE)
    got = sorted(tuple(r) for r in inpatient_stays(lines).collect())
    assert got == [
        ("A", day("2014-01-01"), day("2014-01-07"), 3, 110.0, 30, True),
        ("A", day("2014-02-06"), day("2014-02-06"), 1, 1.0, 54, False),
        ("A", day("2014-04-01"), day("2014-04-01"), 1, 1.0, None, False),
        ("B", day("2014-01-03"), day("2014-01-03"), 1, 0.0, None, False)]


FILL = ("dw_record_id string, dw_member_id string, svc_rx_class_code string, "
        "svc_service_frm_date date, svc_days_of_supply int")


def test_early_refills_carry_over(spark):
    rows = [("1", "A", "X", "2014-09-01", 30), ("2", "A", "X", "2014-09-21", 30),
            ("2", "A", "X", "2014-09-21", 30),                       # sent twice
            ("3", "A", "Y", "2014-09-01", 5), ("4", "A", "Y", "2014-09-21", 90),
            ("5", "B", "X", "2013-09-30", 30), ("6", "B", "", "2014-01-01", 30),
            ("7", "B", "Z", "2014-01-01", 0), ("8", "B", None, "2014-01-01", 3)]
    fills = spark.createDataFrame([(*r[:3], day(r[3]), r[4]) for r in rows], FILL)
    got = sorted(tuple(r) for r in medication_adherence(fills).collect())
    assert got == [("A", "X", 2, day("2014-09-01"), 30, 30, 1.0, True),
                   ("A", "Y", 2, day("2014-09-01"), 30, 15, 0.5, False)]


def test_supply_equals_a_day_by_day_count(spark):
    rng = np.random.default_rng(3)
    first = dt.date(2013, 10, 1)
    rows = [(str(i), f"M{rng.integers(12)}", "X", first + dt.timedelta(int(rng.integers(365))),
             int(rng.integers(1, 60))) for i in range(150)]
    expected = {}
    for member in {r[1] for r in rows}:
        free, taken = dt.date.min, set()
        for _, _, _, on, supply in sorted((r for r in rows if r[1] == member), key=lambda r: r[3]):
            start = max(on, free)
            taken |= {start + dt.timedelta(i) for i in range(supply)}
            free = start + dt.timedelta(supply)
        expected[member] = sum(d <= dt.date(2014, 9, 30) for d in taken)
    got = medication_adherence(spark.createDataFrame(rows, FILL)).collect()
    assert {r["dw_member_id"]: r["covered_days"] for r in got} == expected


def test_fitted_weights_equal_a_dense_least_squares_solution(spark, sf_small):
    spans, lines, fills, diag, weights = catalog._risk_inputs(spark, sf_small)
    model = weights.where(F.col("model") == "concurrent")
    applied = risk.applying_weights(risk.member_profiles(spans),
                                    risk.claimed_factors(lines, fills, diag), model).collect()
    members = sorted(r[0] for r in spans.select("dw_member_id").distinct().collect())
    ids = sorted({r["weight_id"] for r in applied})
    x = np.zeros((len(members), len(ids)))
    for r in applied:
        x[members.index(r["dw_member_id"]), ids.index(r["weight_id"])] = 1
    cost = {r[0]: r[1] for r in risk.base_year_costs(lines, fills).collect()}
    y = np.array([cost.get(m) or 0.0 for m in members])
    # The penalty as further rows of an ordinary least-squares problem.
    expected, *_ = np.linalg.lstsq(np.vstack([x, np.eye(len(ids))]),
                                   np.concatenate([y / y.mean(), np.zeros(len(ids))]), rcond=None)
    got = {r["weight_id"]: r for r in risk.refit_weights(
        spans, lines.unionAll(lines), fills, diag, model).collect()}
    assert sorted(got) == ids
    assert [got[w]["members"] for w in ids] == x.sum(axis=0).tolist()
    np.testing.assert_allclose([got[w]["fitted_weight"] for w in ids], expected, atol=1e-8)


def test_refit_of_clients_without_claims_or_members(spark, sf_tiny):
    spans, lines, fills, diag, weights = catalog._risk_inputs(spark, sf_tiny)
    none = risk.refit_weights(spans, lines.limit(0), fills.limit(0), diag, weights).collect()
    assert none and all(r["fitted_weight"] == 0 for r in none)
    assert risk.refit_weights(spans.limit(0), lines, fills, diag, weights).count() == 0


@pytest.mark.parametrize("part", ["demographic", "diagnosis", "drug"])
def test_scores_add_up_their_parts(spark, sf_tiny, part):
    scores = catalog.member_risk_scores(spark, sf_tiny)
    gap = F.abs(F.col("risk_score") - F.col("demographic_risk") - F.col("diagnosis_risk")
                - F.col("drug_risk"))
    row = scores.agg(F.max(gap), F.max(f"{part}_risk")).first()
    assert row[0] < 1e-9 and row[1] > 0

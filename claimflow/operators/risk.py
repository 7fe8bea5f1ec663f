"""Additive health-risk model: scores, refitted weights and group comparison.

A model is a table of weights. Each weight applies to a member once, by age and
sex, by a diagnosis grouper on the member's medical lines, or by a drug class
among the member's fills of the base year; the sum is the member's risk.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions.dates import age_at
from claimflow.operators.enrich import DIAG_SLOTS, diagnosis_lookup
from claimflow.operators.reshape import latest_per_key, non_empty
from claimflow.operators.settlement import once_per_record
from claimflow.params import DEFAULT_PARAMS, RunParams

MEMBER = "dw_member_id"
FACTOR_TYPES = ("demographic", "diagnosis", "drug")


def in_base_year(claims: DataFrame, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Claims serviced in the last twelve months of the reporting cycle."""
    eoc = params.eoc
    start = dt.date(eoc.year - 1, eoc.month, eoc.day) + dt.timedelta(days=1)
    return claims.where(F.col("svc_service_frm_date").between(F.lit(start), F.lit(eoc)))


def member_profiles(spans: DataFrame, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Employer group, sex and age at the cycle end from each member's latest span."""
    latest = latest_per_key(spans.select(
        MEMBER, "ins_med_term_date", "ins_med_eff_date", "mbr_relationship_code",
        "ins_emp_group_id", "dw_record_id", "mbr_gender", "mbr_dob"))
    return latest.select(MEMBER, "ins_emp_group_id",
                         F.upper(F.trim("mbr_gender")).alias("sex"),
                         age_at("mbr_dob", params.eoc).alias("age"))


def claimed_factors(lines: DataFrame, fills: DataFrame, diag_master: DataFrame,
                    params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Distinct diagnosis groupers and drug classes of each member's base-year claims."""
    groupers = diagnosis_lookup(diag_master).where(non_empty(F.col("grouper_id"))).select(
        F.col("diagnosis_code").alias("code"), F.col("grouper_id").alias("factor_code"))
    codes = F.array_distinct(F.array(*[f"svc_diag_{i}_code" for i in range(1, DIAG_SLOTS + 1)]))
    diagnoses = in_base_year(lines, params).select(MEMBER, F.explode(codes).alias("code")).join(
        groupers, "code").select(MEMBER, F.lit("diagnosis").alias("factor_type"), "factor_code")
    drugs = in_base_year(fills, params).where(non_empty(F.col("svc_rx_class_code"))).select(
        MEMBER, F.lit("drug").alias("factor_type"), F.col("svc_rx_class_code").alias("factor_code"))
    return diagnoses.unionByName(drugs).distinct()


def applying_weights(profiles: DataFrame, factors: DataFrame, weights: DataFrame) -> DataFrame:
    """One row per member of ``profiles`` and weight that applies to the member.

    Weights without a value are kept, for a model still to be fitted. The
    weights table is as large as the model, not as the data, so both joins are
    left to Spark, which ships it to every task.
    """
    values = ["model", "weight_id", "factor_type", "weight"]
    demographic = weights.where(F.col("factor_type") == "demographic").select(
        *values, F.col("sex").alias("_sex"), "age_from", "age_to")
    by_age = profiles.select(MEMBER, "sex", "age").join(
        demographic, (F.col("sex") == F.col("_sex"))
        & F.col("age").between(F.col("age_from"), F.col("age_to")))
    claimed = factors.join(profiles.select(MEMBER), MEMBER, "left_semi").join(
        weights.where(F.col("factor_type") != "demographic").select(*values, "factor_code"),
        ["factor_type", "factor_code"])
    return by_age.select(MEMBER, *values).unionByName(claimed.select(MEMBER, *values))


def score_members(spans: DataFrame, lines: DataFrame, fills: DataFrame, diag_master: DataFrame,
                  weights: DataFrame, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Risk of every member under every model, with the part that age and sex,
    diagnoses and drugs each add. A member to whom no weight applies scores 0."""
    profiles = member_profiles(spans, params)
    applied = applying_weights(profiles, claimed_factors(lines, fills, diag_master, params), weights)

    def part(kind: str):
        return F.sum(F.when(F.col("factor_type") == kind, F.col("weight"))).alias(f"{kind}_risk")

    sums = applied.groupBy(MEMBER, "model").agg(*[part(k) for k in FACTOR_TYPES])
    # Every member has a row for every model.
    models = F.array_sort(F.collect_set("model"))
    listed = profiles.withColumn("model", F.explode(weights.agg(models).scalar()))
    parts = {f"{k}_risk": F.coalesce(f"{k}_risk", F.lit(0.0)) for k in FACTOR_TYPES}
    scored = listed.join(sums, [MEMBER, "model"], "left").withColumns(parts)
    return scored.select(MEMBER, "model", "ins_emp_group_id", "sex", "age", *parts,
                         sum((F.col(c) for c in parts), F.lit(0.0)).alias("risk_score"))


def base_year_costs(lines: DataFrame, fills: DataFrame,
                    params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Medical and pharmacy paid of the base year per member, each record once."""
    paid = [once_per_record(in_base_year(c, params), MEMBER, "rev_paid_amt")
            .select(MEMBER, F.col("rev_paid_amt").cast("double").alias("paid"))
            for c in (lines, fills)]
    return paid[0].unionByName(paid[1]).groupBy(MEMBER).agg(F.sum("paid").alias("paid"))


def refit_weights(spans: DataFrame, lines: DataFrame, fills: DataFrame, diag_master: DataFrame,
                  weights: DataFrame, penalty: float = 1.0,
                  params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """The model's weights fitted to the members' own paid amounts.

    Each member's paid amount is divided by the mean of all members. The fitted
    weights minimise the squared differences between that and the member's
    score, plus ``penalty`` times the squared weights, without an intercept.

    Spark adds up how many members each pair of weights has in common and the
    paid amounts of each weight's members. These sums are as large as the model
    squared, whatever the number of members, and only they reach the session,
    which solves the equations.
    """
    profiles = member_profiles(spans, params)
    applied = applying_weights(profiles, claimed_factors(lines, fills, diag_master, params), weights)
    cost = base_year_costs(lines, fills, params)
    # A member has at most one row per weight, so the list is never longer than the model.
    members = applied.groupBy(MEMBER).agg(F.array_sort(F.collect_set("weight_id")).alias("ids"))
    observed = members.join(cost, MEMBER, "left").select(
        "ids", F.coalesce("paid", F.lit(0.0)).alias("paid"))
    first = observed.select("ids", "paid", F.posexplode("ids").alias("at", "a"))
    pairs = first.select("a", "paid", "at", F.posexplode(F.slice(
        "ids", F.col("at") + 1, F.size("ids"))).alias("step", "b"))
    sums = pairs.groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("members"),
        F.sum(F.when(F.col("step") == 0, F.col("paid"))).alias("paid")).collect()
    total = profiles.select(MEMBER).join(cost, MEMBER, "left").agg(
        F.count(F.lit(1)), F.sum("paid")).first()
    mean = (total[1] or 0.0) / total[0] if total[0] else 0.0

    ids = sorted({r["a"] for r in sums})
    at = {weight_id: i for i, weight_id in enumerate(ids)}
    shared, target = np.zeros((len(ids), len(ids))), np.zeros(len(ids))
    for r in sums:
        a, b = at[r["a"]], at[r["b"]]
        shared[a, b] = shared[b, a] = r["members"]
        if a == b and mean:
            target[a] = (r["paid"] or 0.0) / mean
    fitted = np.linalg.solve(shared + penalty * np.eye(len(ids)), target)
    rows = [(w, int(shared[i, i]), float(fitted[i])) for w, i in at.items()]
    out = weights.sparkSession.createDataFrame(
        rows, "weight_id string, members bigint, fitted_weight double")
    return out.join(weights.select("weight_id", "weight"), "weight_id").select(
        "weight_id", "members", "weight", "fitted_weight")


def compare_groups(scores: DataFrame, costs: DataFrame, group: str = "ins_emp_group_id"
                   ) -> DataFrame:
    """Employer groups' paid amounts against what their members' risk explains.

    ``scores`` is the result of :func:`score_members`, ``costs`` that of
    :func:`base_year_costs`. All groups' paid amounts are shared out by risk to
    give each group's expected amount; a share of nothing is NULL.
    """
    parts = [f"{k}_risk" for k in FACTOR_TYPES]
    sums = scores.join(costs, MEMBER, "left").groupBy("model", group).agg(
        F.count(F.lit(1)).alias("members"), F.sum("risk_score").alias("risk"),
        *[F.sum(p).alias(p) for p in parts],
        F.coalesce(F.sum("paid"), F.lit(0.0)).alias("paid"))
    of_model = Window.partitionBy("model")
    risk = F.col("risk")
    expected = F.try_divide(F.sum("paid").over(of_model) * risk, F.sum("risk").over(of_model))
    return sums.select(
        "model", group, "members", F.try_divide(risk, F.col("members")).alias("mean_risk"),
        *[F.try_divide(100 * F.col(p), risk).alias(f"{k}_pct") for k, p in zip(FACTOR_TYPES, parts)],
        "paid", expected.alias("expected_paid"))

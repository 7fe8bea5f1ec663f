"""Plan checks: lookups broadcast, no Python outside user functions, pushdown."""

from __future__ import annotations

import pytest

from claimflow.plans import catalog as C
from claimflow.session import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookups_are_broadcast(spark, sf_small):
    plan = _plan(C.diagnosis_groups(spark, sf_small))
    assert plan.count("BroadcastHashJoin") == 9
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize("name", ["diagnosis_groups", "diagnosis_groups_fill_blank"])
def test_diagnosis_lookups_run_in_generated_code(spark, sf_tiny, name):
    grouped = getattr(C, name)(spark, sf_tiny)
    grouped.collect()
    joins = [line for line in _plan(grouped).split("== Initial Plan ==")[0].splitlines()
             if "BroadcastHashJoin" in line]
    assert len(joins) == 9
    assert all("*(" in line.split("BroadcastHashJoin")[0] for line in joins)


@pytest.mark.parametrize("name", ["supergroup_paid", "cleansed_medical", "typed_medical_records",
                                  "procedure_groups", "pmpm_by_month", "repeated_claim_lines"])
def test_no_python_in_builtin_queries(spark, sf_small, name):
    plan = _plan(getattr(C, name)(spark, sf_small))
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_user_function_runs_vectorized(spark, sf_small):
    plan = _plan(C.paid_to_billed_ratio(spark, sf_small))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_record_split_is_not_copied_per_field(spark, sf_small):
    plan = _plan(C.typed_medical_records(spark, sf_small))
    assert plan.count("split(") <= 3


def test_trap_reads_records_once(spark, sf_tiny):
    assert _plan(C.all_trapped_fields(spark, sf_tiny)).count("FileScan") == 1


def test_filters_and_columns_reach_the_scan(spark, sf_small):
    plan = _plan(C.filtered_claim_lines(spark, sf_small))
    pushed = plan[plan.index("PushedFilters: ["):]
    assert "EqualTo(ins_emp_group_id,G0001)" in pushed.split("ReadSchema")[0]
    assert "ReadSchema: struct<dw_record_id:string,ins_emp_group_id:string," in plan

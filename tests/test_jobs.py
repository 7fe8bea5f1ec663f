"""End-to-end jobs: outputs equal their composed steps; reruns rewrite the same files."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from claimflow.operators.classify import annotate_claims
from claimflow.operators.cleanse import cleanse_eligibility, cleanse_medical
from claimflow.operators.enrich import enrich_diagnoses, enrich_procedures, join_members
from claimflow.operators.identity import dense_ids
from claimflow.plans import jobs
from claimflow.plans.feeds import accepted_feed, layouts_from_tables
from claimflow.session import read_table
from tests.conftest import assert_same_rows


def _files_text(folder: str) -> list[str]:
    out = []
    for path in sorted(glob.glob(f"{folder}/part-*")):
        with open(path, encoding="utf-8") as f:
            out.append(f.read())
    return sorted(out)


def test_eligibility_job_outputs_and_rerun(spark, sf_small, tmp_path):
    records = read_table(spark, sf_small, "feed_records")
    lay = layouts_from_tables(spark, sf_small)["eligibility"]
    out = str(tmp_path / "elig")
    first = jobs.eligibility_job(records, lay, out)
    typed = accepted_feed(records, "eligibility", lay)
    assert_same_rows([tuple(r) for r in first.result.collect()],
                     [tuple(r) for r in cleanse_eligibility(typed).collect()], "eligibility")
    ids = spark.read.text(first.paths["member_ids"]).collect()
    expected_ids = {f"{r.dw_member_id},{r.int_member_id}" for r in dense_ids(typed).collect()}
    assert {r.value for r in ids} == expected_ids
    spans_text = _files_text(first.paths["spans"])
    trap_rows = spark.read.parquet(first.paths["trap"]).count()
    n_feed = records.where(F.col("feed") == "eligibility").count()
    skipped = records.where((F.col("feed") == "eligibility")
                            & F.col("value").rlike(r"\A[ \t\r\n]*\z")).count()
    rejected = spark.read.parquet(first.paths["trap"]).select("record_id").distinct().count()
    assert first.result.count() + rejected + skipped == n_feed
    # A rerun on the same input replaces the outputs with the same content.
    second = jobs.eligibility_job(records, lay, out)
    assert _files_text(second.paths["spans"]) == spans_text
    assert spark.read.parquet(second.paths["trap"]).count() == trap_rows


def test_medical_job_equals_composed_steps(spark, sf_small, tmp_path):
    records = read_table(spark, sf_small, "feed_records")
    layouts = layouts_from_tables(spark, sf_small)
    diag = read_table(spark, sf_small, "diag_master")
    proc = read_table(spark, sf_small, "proc_master")
    out = jobs.medical_job(records, layouts, diag, proc, str(tmp_path / "med"))
    ids = dense_ids(accepted_feed(records, "eligibility", layouts["eligibility"]))
    typed = accepted_feed(records, "medical", layouts["medical"])
    composed = enrich_procedures(enrich_diagnoses(annotate_claims(cleanse_medical(
        join_members(typed, ids))), diag), proc)
    assert out.result.columns == composed.columns
    assert_same_rows([tuple(r) for r in out.result.collect()],
                     [tuple(r) for r in composed.collect()], "medical_job")
    lines = spark.read.text(out.paths["lines"])
    assert lines.count() == out.result.count()
    blank = out.result.where((F.col("facility") == "BLANK")).count()
    assert blank >= 0

"""Operators without reference SQL: brute-force models, round trips and laws."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from claimflow.operators.classify import PROCEDURE_CATEGORIES, category_code_rows
from claimflow.operators.enrich import enrich_diagnoses
from claimflow.operators.identity import dense_ids, unique_ids
from claimflow.operators.reshape import union_all_padded, union_distinct_padded
from claimflow.plans import catalog as C
from claimflow.session import read_table
from tests.conftest import assert_same_rows


def _latest_master(rows, key_fn, attrs):
    best = {}
    for r in rows:
        k = key_fn(r)
        if k[0] in (None, ""):
            continue
        if k not in best or int(r["seq"]) > int(best[k]["seq"]):
            best[k] = r
    return {k: tuple((v[a] or "") for a in attrs) for k, v in best.items()}


def test_code_sets_are_disjoint_and_clean():
    rows = category_code_rows()
    pairs = [(t, c) for _, t, c in rows]
    assert len(pairs) == len(set(pairs))
    assert all(c for _, _, c in rows)
    hip = [c for n, t, c in rows if n == "totalHipReplacement" and t == "CPT4"]
    assert hip == ["27130", "27132", "27134"]
    assert len(PROCEDURE_CATEGORIES) == 17


def test_classify_matches_dictionary(spark, sf_small):
    table = {(t, c): n for n, t, c in category_code_rows()}
    lines = read_table(spark, sf_small, "medical_lines").select(
        "dw_record_id", "svc_procedure_type", "svc_procedure_code").collect()
    expected = [(r[0], r[1], r[2], table.get((r[1], r[2]), "")) for r in lines]
    got = C.procedure_categories(spark, sf_small).collect()
    assert_same_rows([tuple(r) for r in got], expected, "classify")
    assert any(e[3] for e in expected)


def test_enrich_diagnoses_matches_dictionary(spark, sf_small):
    master = [r.asDict() for r in read_table(spark, sf_small, "diag_master").collect()]
    attrs = ("grouper_id", "grouper_desc", "super_grouper_id", "super_grouper_desc")
    dim = _latest_master(master, lambda r: (r["diagnosis_code"],), attrs)
    lines = read_table(spark, sf_small, "medical_lines").collect()
    for fill_blank, fn in ((False, C.diagnosis_groups), (True, C.diagnosis_groups_fill_blank)):
        expected = []
        for r in lines:
            row = [r["dw_record_id"]]
            for i in range(1, 10):
                hit = dim.get((r[f"svc_diag_{i}_code"],))
                vals = hit if hit else ("Ungroupable",) * 4
                if fill_blank:
                    vals = tuple(v or "Ungroupable" for v in vals)
                row += vals
            expected.append(tuple(row))
        got = fn(spark, sf_small)
        cols = ["dw_record_id"] + [f"diag{i}_{a}" for i in range(1, 10) for a in
                                   ("grouper_id", "grouper_desc", "supergrouper_id",
                                    "supergrouper_desc")]
        assert got.columns[:len(lines[0])] == list(lines[0].__fields__)
        assert_same_rows([tuple(r) for r in got.select(cols).collect()], expected, "diag")


@pytest.mark.parametrize("slots", [1, 2])
@pytest.mark.parametrize("fill_blank", [False, True])
def test_enrich_diagnoses_keeps_odd_lines(spark, slots, fill_blank):
    lookup = spark.createDataFrame(
        [("A1", "g1", "", "s1", None), ("B2", "g2", "two", "s2", "second")],
        "diagnosis_code string, grouper_id string, grouper_desc string, "
        "super_grouper_id string, super_grouper_desc string")
    lines = spark.createDataFrame(
        [("1", "A1", None, "old"), ("1", "A1", None, "old"), ("2", "", "B2", None), (None, "a1", "A1", "")],
        "dw_record_id string, svc_diag_1_code string, svc_diag_2_code string, diag1_grouper_id string")
    miss = ("Ungroupable",) * 4
    blank, missing = ("Ungroupable", "Ungroupable") if fill_blank else ("", None)
    a1, b2 = ("g1", blank, "s1", missing), ("g2", "two", "s2", "second")
    expected = [("1", a1, miss), ("1", a1, miss), ("2", miss, b2), (None, miss, a1)]
    got = enrich_diagnoses(lines, None, slots=slots, fill_blank=fill_blank, lookup=lookup)
    names = [f"diag{i}_{a}" for i in range(1, slots + 1)
             for a in ("grouper_id", "grouper_desc", "supergrouper_id", "supergrouper_desc")]
    assert got.columns == lines.columns + names[1:]
    assert_same_rows([tuple(r) for r in got.select("dw_record_id", *names).collect()],
                     [(i, *sum(found[:slots], ())) for i, *found in expected], "odd lines")


def test_enrich_procedures_matches_dictionary(spark, sf_small):
    master = [r.asDict() for r in read_table(spark, sf_small, "proc_master").collect()]
    attrs = ("grouper_id", "grouper_desc", "sub_grouper_id", "sub_grouper_desc")
    dim = _latest_master(master, lambda r: (r["code"], r["code_type"]), attrs)
    slots = [("svc_procedure_code", None), ("svc_rev_code", "Rev Code"), ("svc_cpt_code", "CPT4"),
             ("svc_icd_proc_1_code", "ICD9"), ("svc_icd_proc_2_code", "ICD9"),
             ("svc_drg_code", "DRG 27"), ("svc_hcpcs_code", "HCPCS")]
    expected = []
    for r in read_table(spark, sf_small, "medical_lines").collect():
        row = [r["dw_record_id"]]
        for col, t in slots:
            hit = dim.get((r[col], t if t else r["svc_procedure_type"]))
            row += hit if hit else ("Ungroupable",) * 4
        expected.append(tuple(row))
    cols = ["dw_record_id", "svc_procedure_grouper", "proc1_grouper_desc", "proc1_subgrouper_id",
            "svc_procedure_sub_grouper"] + [f"proc{j}_{a}" for j in range(2, 8) for a in
                                            ("grouper_id", "grouper_desc", "subgrouper_id",
                                             "subgrouper_desc")]
    got = C.procedure_groups(spark, sf_small).select(cols)
    assert_same_rows([tuple(r) for r in got.collect()], expected, "proc")
    assert any(e[1] != "Ungroupable" for e in expected)


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_dense_ids_are_one_to_n_whatever_the_partitioning(spark, sf_small, partitions):
    spans = read_table(spark, sf_small, "member_spans").repartition(partitions)
    ids = dense_ids(spans, partitions=partitions).collect()
    keys = sorted({r.dw_member_id for r in spans.select("dw_member_id").collect()},
                  key=lambda s: s.encode("utf-8"))
    assert sorted((r.int_member_id, r.dw_member_id) for r in ids) == list(
        zip(range(1, len(keys) + 1), keys))


def test_dense_ids_byte_order_with_odd_keys(spark):
    # Made-up keys: case, blanks and non-ASCII letters.
    keys = ["b", "B", " a", "a", "é", "Z", "a "]
    df = spark.createDataFrame([(k,) for k in keys * 2], "dw_member_id string")
    got = {r.dw_member_id: r.int_member_id for r in dense_ids(df, partitions=3).collect()}
    ordered = sorted(keys, key=lambda s: s.encode("utf-8"))
    assert got == {k: i + 1 for i, k in enumerate(ordered)}


def test_unique_ids(spark, sf_small):
    ids = unique_ids(read_table(spark, sf_small, "member_spans")).collect()
    assert len({r.member_uid for r in ids}) == len(ids)
    assert len({r.dw_member_id for r in ids}) == len(ids)
    assert all(r.member_uid is not None for r in ids)


def test_repartition_by_key_colocates_members(spark, sf_small):
    rows = C.lines_partitioned_by_member(spark, sf_small).collect()
    parts = {}
    for r in rows:
        parts.setdefault(r.dw_member_id, set()).add(r.part)
    assert all(len(p) == 1 for p in parts.values())
    assert all(0 <= r.part < 64 for r in rows)
    n = read_table(spark, sf_small, "medical_lines").count() + read_table(
        spark, sf_small, "rx_fills").count()
    assert len(rows) == n


def test_unions_pad_and_dedupe(spark):
    a = spark.createDataFrame([("1", "x", "p"), ("1", "x", "p"), ("2", "y", "")], "a string, b string, c string")
    b = spark.createDataFrame([("1", "x"), ("2", "y")], "a string, b string")
    assert sorted(tuple(r) for r in union_all_padded(a, b, "").collect()) == sorted(
        [("1", "x", "p"), ("1", "x", "p"), ("2", "y", ""), ("1", "x", ""), ("2", "y", "")])
    got = sorted((tuple(r) for r in union_distinct_padded(a, b).collect()), key=str)
    assert got == sorted([("1", "x", "p"), ("2", "y", ""), ("1", "x", None), ("2", "y", None)],
                         key=str)


def test_split_tokens_matches_python(spark, sf_small):
    expected = []
    for r in read_table(spark, sf_small, "feed_records").collect():
        pieces = r.value.split("^%~")
        while pieces and pieces[-1] == "":
            pieces.pop()
        expected += [(r.record_id, i + 1, p) for i, p in enumerate(pieces)]
    got = C.record_tokens(spark, sf_small).collect()
    assert_same_rows([tuple(x) for x in got], expected, "split_tokens")


def test_word_count_on_odd_names(spark):
    from claimflow.operators.aggregates import word_count
    # Made-up provider names with doubled, leading and trailing spaces.
    df = spark.createDataFrame([("  Lab  Corp ",), ("lab\tcorp",), (None,), ("",), ("Lab",)],
                               "prv_first_name string")
    got = dict(word_count(df).collect())
    assert got == {"Lab": 2, "Corp": 1, "lab\tcorp": 1}


def test_sink_text_lines(spark, sf_small):
    spans = read_table(spark, sf_small, "member_spans")
    lines = [r.value for r in C.spans_text_lines(spark, sf_small).collect()]
    assert len(lines) == spans.count()
    text_cols = [f.name for f in spans.schema.fields if f.dataType.simpleString() == "string"]
    inner = Counter()
    for r in spans.collect():
        inner[r.dw_record_id] = sum((r[c] or "").count(",") for c in text_cols)
    by_id = {ln.split(",", 1)[0]: ln for ln in lines}
    for rid, extra in inner.items():
        assert by_id[rid].count(",") == 37 + extra


def test_sequence_file_round_trip(spark, sf_small):
    seq = C.spans_sequence_file(spark, sf_small).collect()
    text = C.spans_text_lines(spark, sf_small).collect()
    assert {r.key for r in seq} == {""}
    assert Counter(r.value for r in seq) == Counter(r.value for r in text)


def test_approximate_aggregates_within_bounds(spark, sf_small):
    lines = read_table(spark, sf_small, "medical_lines")
    exact = dict(lines.groupBy("ins_emp_group_id").agg(F.count_distinct("dw_member_id"))
                 .collect())
    for r in C.approx_members_by_group(spark, sf_small).collect():
        assert abs(r.members_approx - exact[r.ins_emp_group_id]) <= 0.05 * exact[r.ins_emp_group_id]
    values = {}
    for r in lines.select("ins_plan_type_code", "rev_paid_amt").collect():
        if r.rev_paid_amt is not None:
            values.setdefault(r.ins_plan_type_code, []).append(float(r.rev_paid_amt))
    for r in C.approx_paid_quantiles_by_plan(spark, sf_small).collect():
        v = sorted(values.get(r.ins_plan_type_code, []))
        assert r.n == len(v)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(v))
            ranks = [i + 1 for i, x in enumerate(v) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(v) + 1


def test_member_timeline_law(spark, sf_small):
    t = C.run_member_timeline_job(spark, sf_small)
    spans = read_table(spark, sf_small, "member_spans")
    n = (spans.select("dw_member_id").distinct().count() + spans.count()
         + read_table(spark, sf_small, "rx_fills").count()
         + read_table(spark, sf_small, "medical_lines").count())
    assert t.count() == n and len(t.columns) == 64
    flags = dict(t.groupBy("inputTypeFlag").count().collect())
    assert flags[2] == spans.count()
    rx = t.where("inputTypeFlag = 1").where(F.col("rx_svc_filled_date").eqNullSafe(
        F.col("sortDate")) & F.col("mbr_dob").isNull() & F.col("svc_diag_1_code").isNull())
    assert rx.count() == flags[1]


def test_upsert_is_idempotent(spark, sf_small, tmp_path):
    from claimflow.plans import jobs
    from claimflow.plans.feeds import accepted_feed, layouts_from_tables
    lay = layouts_from_tables(spark, sf_small)["eligibility"]
    incoming = accepted_feed(read_table(spark, sf_small, "feed_records"), "eligibility", lay)
    root = str(tmp_path / "dim")
    first = jobs.upsert_member_dimension(root, incoming, initial=read_table(spark, sf_small,
                                                                           "member_spans"))
    snapshot = sorted(tuple(r) for r in first.collect())
    again = jobs.upsert_member_dimension(root, incoming)
    assert sorted(tuple(r) for r in again.collect()) == snapshot
    assert first.select("dw_member_id").distinct().count() == first.count()

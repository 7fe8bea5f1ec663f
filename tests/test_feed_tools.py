"""Layout proposals, exact money, code audit, research extracts and sequence files."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import os
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from claimflow import sinks
from claimflow.functions.formats import field_is_valid, typed_field, zero_default_field
from claimflow.operators.code_audit import unmapped_codes
from claimflow.operators.privacy import deidentified_claims, pseudonym
from claimflow.plans import catalog as C
from claimflow.plans.feeds import layouts_from_tables
from claimflow.plans.ledger import post_claims_ledger
from claimflow.session import read_table
from claimflow.sources.inference import infer_layouts
from claimflow.sources.records import first_record_fields
from tests.feed_model import BLANK_RE, SEP, check

RAW = "record_id long, feed string, value string"


def test_proposed_types_are_the_narrowest_that_fit(spark):
    # Made-up records: one column per type, then codes, mixed and empty ones.
    fields = [["TRUE", "127", "-129", "+32768", "2147483648", ".5", "2014-01-05", "00420", "1", ""],
              ["false", "-128", "12", "7", "1", "1e3", "2014-12-31", "7", "true", ""]]
    rows = [(i, "m", SEP.join(fields[i % 2])) for i in range(40)]
    rows += [(90, "m", " \t"), (91, "m", "short"), (92, "n", SEP.join("ab")), (93, "n", "a")]
    got = {(r["feed"], r["position"]): (r["first_value"], r["filled"], r["type"])
           for r in infer_layouts(spark.createDataFrame(rows, RAW)).collect()}
    types = ["boolean", "byte", "short", "int", "long", "double", "date", "string", "string", "string"]
    # One short record leaves 40 of 41 first fields, still enough to name the type.
    expected = {("m", p): (fields[0][p - 1], 41 if p == 1 else 0 if p == 10 else 40, t)
                for p, t in enumerate(types, start=1)}
    assert got == expected | {("n", 1): ("a", 2, "string"), ("n", 2): ("b", 1, "string")}


def test_proposed_layout_counts_equal_a_plain_count(spark, sf_small):
    records = [r for r in read_table(spark, sf_small, "feed_records").collect()
               if not BLANK_RE.fullmatch(r["value"])]
    widths, filled, first = defaultdict(Counter), Counter(), {}
    for r in sorted(records, key=lambda r: r["record_id"]):
        fields = r["value"].split(SEP)
        widths[r["feed"]][len(fields)] += 1
        first.setdefault(r["feed"], fields)
        filled.update((r["feed"], i) for i, x in enumerate(fields, start=1) if x)
    expected = {(f, i): (first[f][i - 1] if i <= len(first[f]) else None, filled[f, i])
                for f, w in widths.items()
                for i in range(1, max(w, key=lambda n: (w[n], n)) + 1)}
    got = C.proposed_feed_layouts(spark, sf_small).collect()
    assert {(r["feed"], r["position"]): (r["first_value"], r["filled"]) for r in got} == expected


MONEY_TEXTS = {"1.005": "1.01", "-1.005": "-1.01", ".5": "0.50", "1e3": "1000.00", "2.675": "2.68",
               "1e-400": "0.00", "0." + "3" * 60: "0.33", "9999999999999999.99": "9999999999999999.99",
               "9999999999999999.995": None, "1e16": None, "1e39": None, "1.": None, "12,50": None,
               "NaN": None, "+7": "7.00", "": None}


def test_money_is_rounded_from_its_text(spark):
    df = spark.createDataFrame([(t,) for t in MONEY_TEXTS], "t string")
    kind = "decimal(18,2)"
    got = {r[0]: (r[1], r[2]) for r in df.select(
        "t", field_is_valid(F.col("t"), kind), typed_field(F.col("t"), kind, lenient=True)).collect()}
    assert got == {t: (v is not None or t == "", Decimal(v) if v else None)
                   for t, v in MONEY_TEXTS.items()}


def test_ledger_equals_a_plain_sum_and_ignores_repeated_files(spark, sf_small, tmp_path):
    layouts = layouts_from_tables(spark, sf_small)
    records = read_table(spark, sf_small, "feed_records")
    seen, expected = set(), defaultdict(lambda: [0, Decimal(0), Decimal(0), Decimal(0)])
    for r in records.collect():
        if r["feed"] == "eligibility" or (r["feed"], r["value"]) in seen:
            continue
        seen.add((r["feed"], r["value"]))
        columns = layouts[r["feed"]].columns
        status, typed, _, _ = check(r["value"], columns)
        if status != "accepted":
            continue
        raw = dict(zip(layouts[r["feed"]].names, r["value"].split(SEP)))
        row = dict(zip(layouts[r["feed"]].names, typed))
        paid_on = row["rev_paid_date"]
        sums = expected[r["feed"], row["ins_emp_group_id"], paid_on and paid_on.replace(day=1)]
        sums[0] += 1
        for i, name in enumerate(("rev_billed_amt", "rev_allowed_amt", "rev_paid_amt"), start=1):
            sums[i] += Decimal(raw[name] or 0).quantize(Decimal("0.01"), ROUND_HALF_UP)
    again = records.unionByName(records.withColumn("file_name", F.lit("again")))
    for _ in range(2):  # the second run replaces the first
        out = post_claims_ledger(again, layouts, str(tmp_path))
    assert {tuple(r)[:3]: list(r)[3:] for r in out.result.collect()} == dict(expected)
    trap = spark.read.parquet(out.paths["trap"])
    assert trap.where("feed = 'eligibility'").count() == 0 < trap.count()


CODED = ("dw_member_id string, svc_procedure_type string, svc_procedure_code string, "
         + ", ".join(f"svc_diag_{i}_code string" for i in range(1, 10))
         + ", svc_rev_code string, svc_cpt_code string, svc_icd_proc_1_code string, "
           "svc_icd_proc_2_code string, svc_drg_code string, svc_hcpcs_code string")


def test_unknown_codes_suggest_what_was_meant(spark):
    def line(member, kind, code, diag, cpt=""):
        return (member, kind, code, *diag, *[None] * (9 - len(diag)), "", cpt, "", "", "", "")
    lines = spark.createDataFrame([
        line("A", "cpt4", "99213", ["Z00.00", "Z00.00", "Z0000"]),   # one code twice in a row
        line("A", None, "X1", ["z00.00"], cpt="99213"),
        line("B", "CPT4", "99213", ["Z00.00", "gone"])], CODED)
    diag = spark.createDataFrame([("Z0000",), ("",), ("z 0000",)], "diagnosis_code string")
    proc = spark.createDataFrame([("CPT4", "99213"), ("HCPCS", "X1")], "code_type string, code string")
    assert sorted(map(tuple, unmapped_codes(lines, diag, proc).collect())) == [
        ("", "X1", 1, 1, None), ("Diagnosis", "Z00.00", 2, 2, "Z0000"),
        ("Diagnosis", "gone", 1, 1, None), ("Diagnosis", "z00.00", 1, 1, "Z0000"),
        ("cpt4", "99213", 1, 1, "99213")]


def test_pseudonyms_are_keyed_hashes_whose_key_no_plan_shows(spark):
    secret = b"made up for this test"
    df = spark.createDataFrame([("M1",), ("Mé",), (None,)], "m string")
    keyed = df.select("m", pseudonym(F.col("m"), secret, spark))
    assert dict(map(tuple, keyed.collect())) == {
        m: m and hmac.new(secret, m.encode(), hashlib.sha256).hexdigest() for m in ("M1", "Mé", None)}
    plan = keyed._jdf.queryExecution().toString()
    padded = secret.ljust(64, b"\0")
    assert not any(bytes(b ^ pad for b in padded).hex() in plan.lower() for pad in (0, 0x36, 0x5C))
    with pytest.raises(ValueError):
        pseudonym(F.col("m"), b"", spark)


def test_research_extract_of_every_line_once(spark, sf_small):
    lines = read_table(spark, sf_small, "medical_lines")
    got = C.research_claims(spark, sf_small).collect()
    single = {r["dw_record_id"]: r for r in lines.collect()}.values()
    first = defaultdict(lambda: dt.date.max)
    for r in single:
        if r["svc_service_frm_date"]:
            first[r["dw_member_id"]] = min(first[r["dw_member_id"]], r["svc_service_frm_date"])

    def person(rows):  # what the extract says of each member, whatever the key
        return Counter(tuple(sorted(map(repr, r))) for r in rows.values())

    expected, found = defaultdict(list), defaultdict(list)
    for r in single:
        on, born = r["svc_service_frm_date"], r["mbr_dob"]
        age = None
        if on and born and born <= on:
            age = min(90, on.year - born.year - ((on.month, on.day) < (born.month, born.day)))
        sex = (r["mbr_gender"] or "").strip(" ").upper()
        expected[r["dw_member_id"]].append((
            on and on.year, on and (on - first[r["dw_member_id"]]).days, age,
            sex if sex in ("F", "M") else "U", r["svc_diag_1_code"], r["svc_procedure_type"],
            r["svc_procedure_code"], None if r["rev_paid_amt"] is None else r["rev_paid_amt"] + 0.0))
    for r in got:
        found[r["person_key"]].append(tuple(r)[1:])
    assert person(found) == person(expected)
    assert len(C.research_claims(spark, sf_small).columns) == 9


def test_only_the_first_record_of_a_file_is_listed(spark):
    rows = [("a", 2, 1, "later"), ("a", 1, 9, "x^%~ ^%~^%~y\n^%~^%~"), ("a", 1, 10, "tie"),
            ("b", 1, 2, "^%~^%~"), ("b", 2, 3, "z")]
    df = spark.createDataFrame(rows, "file_name string, line_no long, record_id long, value string")
    assert sorted(map(tuple, first_record_fields(df).collect())) == [
        ("a", 1, "x"), ("a", 2, " "), ("a", 3, ""), ("a", 4, "y\n")]


def test_narrow_types_without_a_format_check(spark):
    texts = ["", " 12\n", "127", "128", "-32768", "32768", "TRUE", " true", "1.5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(*[zero_default_field(F.col("t"), t) for t in ("byte", "short", "boolean", "binary")])
    assert [(b, s, t) for b, s, t, _ in got.collect()] == [
        (None, 0, None), (12, 12, None), (127, 127, None), (None, 128, None), (None, -32768, None),
        (None, None, None), (None, None, True), (None, None, None), (None, None, None)]
    assert [bytes(r[3]).decode() for r in got.collect()] == texts


def test_sequence_file_fills_its_target_folder(spark, tmp_path):
    path = str(tmp_path / "out")
    for rows in ([("old", 1.0)], [("é,1", 2.0), (None, 1e7), ("x", -0.25)]):
        sinks.write_sequence_file(spark.createDataFrame(rows, "a string, b double"), path)
    got = spark.sparkContext.sequenceFile(path).collect()
    assert sorted(got) == [("", ",10000000"), ("", "x,-0.25"), ("", "é,1,2")]
    assert os.listdir(tmp_path) == ["out"]


def test_sequence_file_leaves_folders_of_like_names_alone(spark, tmp_path):
    other = tmp_path / "out" / "part-00000"
    other.parent.mkdir()
    other.write_text("kept")
    sinks.write_sequence_file(spark.createDataFrame([("new",)], "a string"), str(tmp_path / "ou*"))
    assert other.read_text() == "kept"
    assert sorted(os.listdir(tmp_path)) == ["ou*", "out"]
    assert any(name.startswith("part-") for name in os.listdir(tmp_path / "ou*"))


def test_strict_mode_names_the_missing_field(spark, sf_tiny):
    from claimflow.sources.layout import Layout, check_records, fail_on_invalid
    layout = Layout((("id", "string"), ("qty", "int")))
    df = spark.createDataFrame([("only one field",)], "value string")
    with pytest.raises(Exception, match="field: qty Type: int Value: missing, .* only 1 fields"):
        fail_on_invalid(check_records(df, layout)).count()
    with pytest.raises(Exception, match="Invalid format for field: "):
        C.strict_format_check(spark, sf_tiny).collect()

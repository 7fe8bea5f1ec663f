"""Feed typing, validation and trapping against a plain-Python model."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimflow.plans import catalog as C
from claimflow.plans.feeds import layouts_from_tables, stage_feed
from claimflow.session import read_table
from claimflow.sources.layout import (
    Layout, check_mixed_records, check_records, fail_on_invalid, lenient_records, rejected_fields)
from tests.conftest import assert_same_rows
from tests.feed_model import check


@pytest.fixture(scope="module")
def records(spark, sf_small):
    rows = read_table(spark, sf_small, "feed_records").collect()
    return [r.asDict() for r in rows]


@pytest.fixture(scope="module")
def layouts(spark, sf_small):
    return {f: list(lay.columns) for f, lay in layouts_from_tables(spark, sf_small).items()}


def test_format_examples(spark):
    layout = Layout((("i", "int"), ("f", "float"), ("d", "date")))
    # Made-up records covering each format rule.
    values = ["+7^%~.5^%~2014-01-05 10:30", "+^%~1e3^%~2014-1-5", " 1^%~1.^%~2014-02-31",
              "1.5^%~NaN^%~", "2147483648^%~^%~2014-01-05", "-12^%~-1e-2^%~2014-12-31T23:59:59.123",
              "^%~", "  \r\n"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "record_id long, value string")
    got = {r.record_id: r._status for r in check_records(df, layout).collect()}
    assert got == {0: "accepted", 1: "invalid", 2: "invalid", 3: "invalid", 4: "invalid",
                   5: "accepted", 6: "short", 7: "skipped"}
    typed = C.accepted_records(check_records(df, layout), layout, ["record_id"]).collect()
    assert [tuple(r) for r in typed] == [
        (0, 7, 0.5, dt.date(2014, 1, 5)), (5, -12, pytest.approx(-0.01), dt.date(2014, 12, 31))]


def test_strict_mode_names_field_type_and_value(spark):
    layout = Layout((("qty", "int"),))
    # Made-up bad record.
    df = spark.createDataFrame([(1, "12"), (2, "1.5")], "record_id long, value string")
    with pytest.raises(Exception, match=r"Invalid format for field: qty Type: int Value: 1\.5"):
        fail_on_invalid(check_records(df, layout)).count()


def test_scan_layout_matches_model(spark, sf_small, records, layouts):
    layout = layouts["medical"]
    expected = []
    for r in records:
        if r["feed"] != "medical":
            continue
        status, typed, _, _ = check(r["value"], layout)
        if status == "accepted":
            expected.append((r["record_id"], *typed))
    got = C.typed_medical_records(spark, sf_small)
    assert got.columns == ["record_id"] + [n for n, _ in layout]
    assert_same_rows([tuple(x) for x in got.collect()], expected, "scan_layout")


def test_validate_formats_matches_model(spark, sf_small, records, layouts):
    counts = {}
    for r in records:
        status, _, _, _ = check(r["value"], layouts[r["feed"]])
        if status == "skipped":
            continue
        n, bad = counts.get(r["feed"], (0, 0))
        counts[r["feed"]] = (n + 1, bad + (status in ("short", "invalid")))
    got = {r.feed: (r.records, r.invalid_records)
           for r in C.format_check_by_feed(spark, sf_small).collect()}
    assert got == counts


def test_trap_matches_model(spark, sf_small, records, layouts):
    expected = []
    for r in records:
        status, _, errors, n = check(r["value"], layouts[r["feed"]])
        keys = (r["record_id"], r["feed"], r["file_name"])
        if status == "short":
            expected.append((*keys, None, "record", str(n)))
        expected += [(*keys, *e) for e in errors]
    got = C.trapped_rejects(spark, sf_small)
    assert_same_rows([tuple(x) for x in got.collect()], expected, "trap_rejects")


def test_trap_of_odd_records(spark):
    # Made-up records for this test: bad fields, missing fields, blank, missing and repeated ones.
    layouts = {"a": Layout.from_pairs([("n", "int"), ("t", "string"), ("m", "int")])}
    records = spark.createDataFrame(
        [(1, "a", "x^t^y"), (2, "a", "1^t"), (2, "a", "1^t"), (3, "a", "z"), (4, "a", " \t"),
         (5, "a", None), (6, "a", "1^^2"), (7, "b", "x"), (8, None, "x"), (None, "a", "1^t^q")],
        "record_id int, feed string, value string")
    checked = check_mixed_records(records, layouts, separator="^")
    expected = [(1, "n", "int", "x"), (1, "m", "int", "y"), (2, None, "record", "2"),
                (2, None, "record", "2"), (3, None, "record", "1"), (None, "m", "int", "q")]
    assert_same_rows([tuple(r) for r in rejected_fields(checked, ["record_id"]).collect()],
                     expected, "trap")


def test_lenient_typing_matches_model(spark, sf_small, records, layouts):
    layout = layouts["eligibility"]
    expected = []
    for r in records:
        if r["feed"] != "eligibility":
            continue
        status, _, _, _ = check(r["value"], layout)
        if status == "skipped":
            continue
        fields = r["value"].split("^%~")
        row = []
        for i, (name, t) in enumerate(layout):
            if i >= len(fields):
                row.append(None)
                continue
            if fields[i] == "":
                row.append("" if t == "string" else None)
                continue
            _, typed, _, _ = check(fields[i], [(name, t)])
            row.append(typed[0] if typed else None)
        expected.append((r["record_id"], *row))
    got = C.lenient_eligibility_records(spark, sf_small)
    assert_same_rows([tuple(x) for x in got.collect()], expected, "convert_types")


def test_staged_feed_equals_direct_typing(spark, sf_small, tmp_path):
    lay = layouts_from_tables(spark, sf_small)["medical"]
    recs = read_table(spark, sf_small, "feed_records")
    staged = stage_feed(recs, "medical", lay, str(tmp_path / "staged"))
    direct = C.typed_medical_records(spark, sf_small)
    assert_same_rows([tuple(r) for r in staged.accepted(spark, ["record_id"]).collect()],
                     [tuple(r) for r in direct.collect()], "staged")
    trap = staged.trap(spark, ["record_id", "feed", "file_name"])
    full = C.trapped_rejects(spark, sf_small).where(F.col("feed") == "medical")
    assert_same_rows([tuple(r) for r in trap.collect()], [tuple(r) for r in full.collect()],
                     "staged trap")


def test_accounting_law(spark, sf_small):
    counts = C.feed_status_counts(spark, sf_small).collect()
    total = read_table(spark, sf_small, "feed_records").count()
    assert sum(r.records for r in counts) == total
    for r in counts:
        assert r.records == r.accepted + r.rejected + r.skipped


def test_zero_default_typing(spark):
    layout = Layout((("s", "string"), ("d", "date"), ("i", "int"), ("f", "float")))
    # Made-up pharmacy-like records.
    df = spark.createDataFrame([(1, '"q"^%~2014-1-5^%~^%~'), (2, "x^%~^%~ 7 ^%~1."),
                                (3, "x^%~^%~1.5^%~abc"), (4, "only")],
                               "record_id long, value string")
    got = {r.record_id: tuple(r)[1:] for r in
           C.zero_default_records(df, layout, ["record_id"]).collect()}
    assert got[1] == ('"q"', "2014-1-5", 0, 0.0)
    assert got[2] == ("x", "", 7, 1.0)
    assert got[3] == ("x", "", None, None)
    assert got[4] == ("only", None, None, None)


def test_lenient_short_record(spark):
    layout = Layout((("a", "string"), ("n", "int"), ("d", "date")))
    df = spark.createDataFrame([(1, 'a"b^%~x')], "record_id long, value string")
    assert tuple(lenient_records(df, layout, ["record_id"]).first()) == (1, "ab", None, None)


def test_key_values_are_trimmed_and_comments_dropped(spark, tmp_path):
    path = tmp_path / "job.cfg"
    # Made-up settings file.
    path.write_text("# settings\n inputLayoutFile ; /layouts/elig.csv \n#trapDirectory;/x\n"
                    "eoc;2014-09-30\n\n", encoding="utf-8")
    from claimflow.sources.layout import read_key_values
    got = {r.key: r.value for r in read_key_values(spark, str(path)).collect()}
    assert got == {"inputLayoutFile": "/layouts/elig.csv", "eoc": "2014-09-30"}


def test_layout_file_round_trip(spark, sf_small, tmp_path):
    from claimflow.sources.layout import read_layout
    schema = read_table(spark, sf_small, "medical_lines").schema
    lines = ["# medical layout", "# position;name;display;stored;type;format;parent"]
    for i, f in enumerate(schema.fields, start=1):
        t = {"string": "String", "int": "INT", "float": "Float", "date": "DATE"}.get(
            f.dataType.simpleString(), f.dataType.simpleString())
        lines.append(f'{i};  "{f.name}" ;{f.name};{f.name};{t};;')
        if i == 10:
            lines.append("# a comment between entries")
    path = tmp_path / "layout.csv"
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    layout = read_layout(spark, str(path))
    assert layout == Layout.from_schema(schema)


def test_empty_text_as_null_option(spark):
    layout = Layout((("a", "string"), ("b", "string")))
    df = spark.createDataFrame([(1, "^%~x")], "record_id long, value string")
    got = lenient_records(df, layout, ["record_id"], empty_text_as_null=True).first()
    assert tuple(got) == (1, None, "x")

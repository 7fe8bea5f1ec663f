"""Expected values given by hand for field formats, sinks and control records."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from claimflow.functions.formats import field_is_valid
from claimflow.operators.reports import paid_per_member_month
from claimflow.plans.feeds import stage_feed
from claimflow.session import read_table
from claimflow.sinks import plain_text, read_csv, write_csv
from claimflow.sources.layout import Layout
from claimflow.streaming.catalog import monthly_paid_from_stream

DATES = {"2014-01-05": True, "2014-01-05 10:30": True, "2014-01-05 10:30:15": True, "2014-01-05T1030": True,
         "2014-01-05T23:59:59.123": True, "2014-01-05 10:30Z": False, "2014-01-05 10:30xy": False,
         "2014-01-05 10": False, "2014-01-05 24:00": False, "2014-02-31": False, "2014-1-5": False,
         "2014-01-05\n": False, "": True}


def test_date_fields(spark):
    df = spark.createDataFrame([(k,) for k in DATES], "x string")
    assert {r[0]: r[1] for r in df.select("x", field_is_valid(F.col("x"), "date")).collect()} == DATES


def test_plain_numbers_read_back_equal(spark):
    values = [1e-20, 1.2345678901234568e-05, 1e25, -2.5e-7, 123456789.25, 1.7e308, 5e-324, 0.0, -1.5, 1e7]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    texts = [r[0] for r in df.select(plain_text(F.col("x"), df.schema["x"].dataType)).collect()]
    assert [float(t) for t in texts] == values
    assert not any("E" in t for t in texts)
    assert texts[:4] == ["0." + "0" * 19 + "1", "0.000012345678901234568", "1" + "0" * 25, "-0.00000025"]


def test_csv_keeps_every_kind_of_line_break(spark, tmp_path):
    rows = [("a\rb", 1), ("c\r\nd", 2), ("e\nf", 3), ("", 4), (None, 5)]
    df = spark.createDataFrame(rows, "x string, n int").coalesce(1)
    write_csv(df, str(tmp_path / "csv"))
    assert sorted(map(tuple, read_csv(spark, str(tmp_path / "csv"), df.schema).collect()),
                  key=lambda r: r[1]) == rows


def test_span_that_ends_before_it_starts_counts_in_its_month(spark):
    day = dt.date
    spans = spark.createDataFrame([("m1", day(2014, 5, 20), day(2014, 5, 10))],
                                  "dw_member_id string, ins_med_eff_date date, ins_med_term_date date")
    lines = spark.createDataFrame([(day(2014, 5, 2), 8.0)], "svc_service_frm_date date, rev_paid_amt float")
    got = {r.month: r for r in paid_per_member_month(spans, lines).collect()}
    assert (got[day(2014, 5, 1)].members, got[day(2014, 5, 1)].pmpm) == (1, 8.0)
    assert got[day(2014, 6, 1)].members == 0


def test_delivery_without_records_stages_as_empty(spark, tmp_path):
    records = spark.createDataFrame([], "record_id long, feed string, file_name string, value string")
    staged = stage_feed(records, "medical", Layout((("a", "string"), ("b", "int"))), str(tmp_path / "s"))
    assert staged.accepted(spark).columns == ["record_id", "feed", "file_name", "a", "b"]
    assert staged.accepted(spark).count() == staged.trap(spark).count() == 0


@pytest.mark.parametrize("parts", [1, 3])
def test_stream_reads_tables_stored_as_folders(spark, sf_tiny, tmp_path, parts):
    lines = read_table(spark, sf_tiny, "medical_lines")
    lines.repartition(parts).write.parquet(str(tmp_path / "medical_lines.parquet"))
    got = monthly_paid_from_stream(spark, str(tmp_path))
    key = got.columns[:2]
    whole = monthly_paid_from_stream(spark, sf_tiny)
    assert got.select(*key, got.columns[2]).exceptAll(whole.select(*key, got.columns[2])).isEmpty()
    assert got.count() == whole.count() > 0

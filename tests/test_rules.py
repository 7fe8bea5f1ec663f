"""Cleansing rules and date helpers on small rows built here, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimflow.functions import dates as D
from claimflow.functions import rules as R
from claimflow.operators.cleanse import (
    cleanse_eligibility, cleanse_eligibility_overwrite, cleanse_member)
from claimflow.params import RunParams

EOC = dt.date(2014, 9, 30)
COMMERCIAL = RunParams()
MEDICARE = RunParams(client_type="medicare")

SCHEMA = ("dw_record_id string, mbr_dob date, mbr_relationship_class string, "
          "mbr_relationship_code string, mbr_gender string")


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_impute_dob_by_class(spark):
    df = _rows(spark, [("1", None, "other", None, None), ("2", None, "Spouse", None, None),
                       ("3", None, "", None, None), ("4", None, " employee", None, None),
                       ("5", dt.date(1990, 1, 1), "Dependent", None, None),
                       ("6", None, None, None, None), ("7", None, "DEPENDENT", None, None)])
    got = dict(df.select("dw_record_id", R.impute_dob("mbr_dob", "mbr_relationship_class", EOC)
                         ).collect())
    assert got == {"1": dt.date(2006, 9, 30), "2": dt.date(1987, 9, 30), "3": None, "4": None,
                   "5": dt.date(1990, 1, 1), "6": None, "7": dt.date(2006, 9, 30)}


def test_years_before_clamps_leap_day(spark):
    df = spark.createDataFrame([(dt.date(2016, 2, 29),), (None,)], "d date")
    got = [r[0] for r in df.select(D.years_before(F.col("d"), 1)).collect()]
    assert got == [dt.date(2015, 2, 28), None]


@pytest.mark.parametrize("dob,ref,age", [
    (dt.date(1988, 2, 29), dt.date(2015, 2, 28), 26),
    (dt.date(1988, 2, 29), dt.date(2015, 3, 1), 27),
    (dt.date(1987, 9, 30), EOC, 27),
    (dt.date(1987, 10, 1), EOC, 26),
    (dt.date(2015, 1, 1), EOC, None),
    (None, EOC, None),
])
def test_age_at(spark, dob, ref, age):
    df = spark.createDataFrame([(dob,)], "d date")
    assert df.select(D.age_at(F.col("d"), ref)).first()[0] == age


@pytest.mark.parametrize("code,dob,params,expected", [
    ("", dt.date(1987, 9, 30), COMMERCIAL, "E"),
    ("", dt.date(1987, 10, 1), COMMERCIAL, "D"),
    ("", dt.date(2010, 1, 1), MEDICARE, "E"),
    ("", None, COMMERCIAL, ""),
    (None, dt.date(2015, 1, 1), COMMERCIAL, ""),
    (None, None, MEDICARE, "E"),
    (" ", dt.date(1950, 1, 1), COMMERCIAL, " "),
    ("e", dt.date(2010, 1, 1), COMMERCIAL, "e"),
])
def test_infer_relationship_code(spark, code, dob, params, expected):
    df = spark.createDataFrame([(code, dob)], "c string, d date")
    assert df.select(R.infer_relationship_code("c", "d", params)).first()[0] == expected


@pytest.mark.parametrize("code,desc", [("d", "Dependent"), ("D", "Dependent"), ("S", "Employee"),
                                       ("e", "Employee"), ("C", "C"), ("", ""), (None, None),
                                       (" D", " D")])
def test_describe_relationship(spark, code, desc):
    df = spark.createDataFrame([(code,)], "c string")
    assert df.select(R.describe_relationship("c")).first()[0] == desc


@pytest.mark.parametrize("value,expected", [("", "U"), (None, "U"), (" ", " "), ("f", "f")])
def test_default_string_keeps_white_space(spark, value, expected):
    df = spark.createDataFrame([(value,)], "g string")
    once = df.select(R.default_string("g", "U").alias("g"))
    twice = once.select(R.default_string("g", "U"))
    assert once.first()[0] == expected and twice.first()[0] == expected


def test_cleanse_member_example(spark):
    df = _rows(spark, [("1", None, "Spouse", "", "")])
    r = cleanse_member(df).first()
    assert (r.mbr_dob, r.mbr_relationship_code, r.mbr_relationship_desc, r.mbr_gender) == (
        dt.date(1987, 9, 30), "E", "Employee", "U")


def test_cleanse_eligibility_class_and_dates(spark):
    df = spark.createDataFrame(
        [("1", None, "Employee", "C", "M", "Spouse", None, dt.date(9999, 12, 31))],
        SCHEMA + ", mbr_relationship_desc string, ins_med_eff_date date, ins_med_term_date date")
    r = cleanse_eligibility(df).first()
    assert r.mbr_relationship_class == "C" and r.mbr_relationship_desc == "C"
    assert r.ins_med_eff_date == dt.date(2099, 12, 31)
    assert r.ins_med_term_date == dt.date(9999, 12, 31)
    assert cleanse_eligibility(df).dtypes == df.dtypes


def test_cleanse_overwrite_recomputes(spark):
    df = spark.createDataFrame(
        [("1", dt.date(1951, 1, 1), "Dependent", "C", "F", None, None),
         ("2", dt.date(1951, 1, 1), "unknown", None, "F", None, None)],
        SCHEMA + ", ins_med_eff_date date, ins_med_term_date date")
    rows = {r.dw_record_id: r for r in cleanse_eligibility_overwrite(df).collect()}
    assert (rows["1"].mbr_dob, rows["1"].mbr_relationship_code) == (dt.date(2006, 9, 30), "D")
    assert rows["1"].mbr_relationship_class == "Dependent"
    assert (rows["2"].mbr_dob, rows["2"].mbr_relationship_code) == (dt.date(1951, 1, 1), "E")


def test_epoch_millis_round_trip_any_time_zone(spark):
    df = spark.createDataFrame([(dt.date(1969, 12, 31),), (dt.date(1988, 2, 29),), (None,)],
                               "d date")
    ms = D.to_epoch_millis(F.col("d"))
    for tz in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", tz)
        got = df.select(ms, D.date_text(D.from_epoch_millis(ms))).collect()
        assert [tuple(r) for r in got] == [(-86_400_000, "1969-12-31"),
                                           (573_091_200_000, "1988-02-29"), (None, None)]
    spark.conf.set("spark.sql.session.timeZone", "UTC")

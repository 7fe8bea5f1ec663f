"""Cleansing rule sets for eligibility, medical and pharmacy rows.

Each rule set is a few ``withColumns`` projections: later rules read the
results of earlier ones, and Catalyst collapses the chain into one pass.
Column types never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions import rules as R
from claimflow.params import DEFAULT_PARAMS, RunParams


def cleanse_member(df: DataFrame, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Member rules, in order: birth date, relationship code, description, gender."""
    step1 = df.withColumns({
        "mbr_dob": R.impute_dob("mbr_dob", "mbr_relationship_class", params.eoc)})
    step2 = step1.withColumns({
        "mbr_relationship_code": R.infer_relationship_code(
            "mbr_relationship_code", "mbr_dob", params)})
    return step2.withColumns({
        "mbr_relationship_desc": R.describe_relationship("mbr_relationship_code"),
        "mbr_gender": R.default_string("mbr_gender", R.UNKNOWN_GENDER)})


def _coverage_defaults(df: DataFrame) -> DataFrame:
    return df.withColumns({
        "ins_med_eff_date": R.default_date("ins_med_eff_date"),
        "ins_med_term_date": R.default_date("ins_med_term_date")})


def cleanse_eligibility(df: DataFrame, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Member rules, class from the relationship code, default coverage dates."""
    member = cleanse_member(df, params)
    return _coverage_defaults(member.withColumns({
        "mbr_relationship_class": R.describe_relationship("mbr_relationship_code")}))


def cleanse_eligibility_overwrite(df: DataFrame,
                                  params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """As :func:`cleanse_eligibility`, but birth date and relationship code are
    recomputed from class and age even when delivered."""
    step1 = df.withColumns({
        "mbr_dob": R.overwrite_dob("mbr_dob", "mbr_relationship_class", params.eoc)})
    step2 = step1.withColumns({
        "mbr_relationship_code": R.overwrite_relationship_code(
            "mbr_relationship_code", "mbr_dob", params)})
    step3 = step2.withColumns({
        "mbr_relationship_desc": R.describe_relationship("mbr_relationship_code"),
        "mbr_relationship_class": R.describe_relationship("mbr_relationship_code"),
        "mbr_gender": R.default_string("mbr_gender", R.UNKNOWN_GENDER)})
    return _coverage_defaults(step3)


def _field_defaults(df: DataFrame, text: dict[str, str], dates, numbers) -> DataFrame:
    types = dict(df.dtypes)
    cols = {c: R.default_string(c, d) for c, d in text.items()}
    cols.update({c: R.default_date(c) for c in dates})
    cols.update({c: R.default_number(c, types[c]) for c in numbers})
    return df.withColumns(cols)


def cleanse_medical(df: DataFrame, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Member rules, then defaults for 26 empty claim fields."""
    return _field_defaults(cleanse_member(df, params), R.MEDICAL_TEXT_DEFAULTS,
                           R.MEDICAL_DATE_DEFAULTS, R.MEDICAL_NUMBER_DEFAULTS)


def cleanse_pharmacy(df: DataFrame, params: RunParams = DEFAULT_PARAMS) -> DataFrame:
    """Member rules, then defaults for 12 empty fill fields."""
    return _field_defaults(cleanse_member(df, params), R.PHARMACY_TEXT_DEFAULTS,
                           R.PHARMACY_DATE_DEFAULTS, R.PHARMACY_NUMBER_DEFAULTS)


def replace_value(df: DataFrame, column: str, match: str, replacement: str) -> DataFrame:
    """``column`` set to ``replacement`` where it equals ``match`` ignoring case."""
    c = F.col(column)
    return df.withColumn(column, F.when(F.lower(c) == F.lit(match.lower()), F.lit(replacement))
                                  .otherwise(c))

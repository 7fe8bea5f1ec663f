"""Cleansing ("golden") rules as column expressions.

Each rule fills a gap in a delivered field. Rules are plain ``Column``
expressions so a whole rule set becomes one projection.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimflow.functions.dates import age_at, as_date_col, years_before
from claimflow.params import RunParams

# Far-future date that stands for a missing date.
FAR_FUTURE = dt.date(2099, 12, 31)

# Relationship classes whose missing birth date is imputed, and the number of
# years subtracted from the cycle end for each group.
YOUNG_CLASSES = ("dependent", "other")
YOUNG_CLASS_YEARS = 8
ADULT_CLASSES = ("employee", "spouse")
ADULT_CLASS_YEARS = 27

# Age at the cycle end above which an unknown relationship code means employee.
ADULT_AGE = 26


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_empty(c: Column | str) -> Column:
    """True for '' and NULL; white space is a value."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def default_string(c: Column | str, default: str) -> Column:
    """'' or NULL becomes ``default``; anything else, white space included, stays."""
    return F.coalesce(F.nullif(_col(c), F.lit("")), F.lit(default))


def default_date(c: Column | str, default: dt.date = FAR_FUTURE) -> Column:
    """NULL date becomes ``default``."""
    return F.coalesce(_col(c), F.lit(default))


def default_number(c: Column | str, data_type: str) -> Column:
    """NULL number becomes zero of the column's own type."""
    return F.coalesce(_col(c), F.lit(0).cast(data_type))


def impute_dob(dob: Column | str, relationship_class: Column | str,
               eoc: dt.date | Column) -> Column:
    """Missing birth date from the relationship class.

    Dependents and others get the cycle end minus 8 years, employees and
    spouses minus 27 (class compared ignoring case, never trimmed). Other
    classes keep NULL.
    """
    cls = F.lower(_col(relationship_class))
    return F.coalesce(_col(dob), _dob_for_class(cls, eoc))


def _dob_for_class(lower_class: Column, eoc: dt.date | Column) -> Column:
    eoc = as_date_col(eoc)
    return (F.when(lower_class.isin(*YOUNG_CLASSES), years_before(eoc, YOUNG_CLASS_YEARS))
             .when(lower_class.isin(*ADULT_CLASSES), years_before(eoc, ADULT_CLASS_YEARS)))


def _code_from_age(dob: Column, params: RunParams) -> Column:
    """'E' for government clients or ages over 26, 'D' for a known lower age."""
    age = age_at(dob, params.eoc)
    if params.is_government_client:
        return F.lit("E")
    return F.when(age > ADULT_AGE, "E").when(age.isNotNull(), "D")


def infer_relationship_code(code: Column | str, dob: Column | str,
                            params: RunParams) -> Column:
    """Fill an empty or NULL relationship code from age at the cycle end.

    Unknown age (NULL or future birth date) leaves the code '' unless the
    client is Medicare or Medicaid, which always gives 'E'.
    """
    code = _col(code)
    inferred = F.coalesce(_code_from_age(_col(dob), params), F.lit(""))
    return F.when(is_empty(code), inferred).otherwise(code)


def describe_relationship(code: Column | str) -> Column:
    """'D' is Dependent, 'E' or 'S' Employee (any case); other codes as they are."""
    code = _col(code)
    upper = F.upper(code)
    return (F.when(upper == F.lit("D"), F.lit("Dependent"))
             .when(upper.isin("E", "S"), F.lit("Employee"))
             .otherwise(code))


def overwrite_dob(dob: Column | str, relationship_class: Column | str,
                  eoc: dt.date | Column) -> Column:
    """Birth date recomputed from the class even when delivered."""
    cls = F.lower(_col(relationship_class))
    return F.coalesce(_dob_for_class(cls, eoc), _col(dob))


def overwrite_relationship_code(code: Column | str, dob: Column | str,
                                params: RunParams) -> Column:
    """Relationship code recomputed from age even when delivered.

    With unknown age the code is kept, NULL becoming ''.
    """
    return F.coalesce(_code_from_age(_col(dob), params), _col(code), F.lit(""))


def normalise_version(c: Column | str) -> Column:
    return F.upper(_col(c))


# Defaults for empty medical claim fields, by rule: text columns take the text
# default when '' or NULL, dates and numbers when NULL.
MEDICAL_TEXT_DEFAULTS = {
    "svc_diag_1_code": "BK",
    "svc_procedure_code": "BK",
    "svc_procedure_type": "BK",
    "prv_service_provider_id": "BK",
    "svc_diag_1_desc": "BLANK",
    "svc_procedure_desc": "BLANK",
    "prv_first_name": "BLANK",
    "svc_procedure_grouper": "Ungroupable",
    "proc1_grouper_desc": "Ungroupable",
    "proc1_subgrouper_id": "Ungroupable",
    "svc_procedure_sub_grouper": "Ungroupable",
    "diag1_grouper_id": "Ungroupable",
    "diag1_grouper_desc": "Ungroupable",
    "diag1_supergrouper_id": "Ungroupable",
    "diag1_supergrouper_desc": "Ungroupable",
    "prv_in_network_flag": "U",
    "svc_pos_code": "99",
    "svc_pos_desc": "Other",
    "svc_benefit_code": "Unknown",
    "svc_benefit_desc": "Unknown",
    "rev_claim_type": "UB04",
}
MEDICAL_DATE_DEFAULTS = ("rev_paid_date", "svc_service_frm_date")
MEDICAL_NUMBER_DEFAULTS = ("rev_paid_amt", "svc_service_qty", "svc_ip_days")

# Defaults for empty pharmacy claim fields.
PHARMACY_TEXT_DEFAULTS = {
    "svc_ndc_code": "BK",
    "prv_prescriber_id": "BK",
    "svc_ndc_desc": "BLANK",
    "prv_prescriber_first_name": "BLANK",
    "svc_drug_name": "BLANK",
    "svc_rx_class_desc": "Ungroupable",
    "svc_rx_class_code": "U",
}
PHARMACY_DATE_DEFAULTS = ("rev_paid_date", "svc_service_frm_date")
PHARMACY_NUMBER_DEFAULTS = ("rev_paid_amt", "svc_days_of_supply", "rev_copay_amt")

# Default for a missing gender.
UNKNOWN_GENDER = "U"

"""Claim annotation and category totals on rows with results given by hand."""

import pytest

from claimflow.operators.classify import annotate_claims
from claimflow.operators.reports import procedure_category_summary
from tests.conftest import assert_same_rows

# Claim lines made up for these tests.
LINES = [
    ("r1", "m1", "CPT4", "27130", "UB04", "St. Mary", 10.0),
    ("r2", "m1", "ICD9", "81.51", "CMS1500", "Dr. Lee", -2.5),
    ("r3", "m2", "ICD9", "27130", "ub04", "St. Mary", 4.0),
    ("r4", "m2", "cpt4", "27130", "", "Dr. Lee", 4.0),
    ("r5", "m3", None, "27130", None, "Dr. Lee", 4.0),
    ("r6", "m3", "CPT4", "34001", "UB04", None, 5.0),
    ("r7", "m2", "CPT4", "34001", "UB04", "", None),
]


@pytest.fixture
def lines(spark):
    return spark.createDataFrame(
        LINES, "dw_record_id string, dw_member_id string, svc_procedure_type string, svc_procedure_code string, "
               "rev_claim_type string, prv_first_name string, rev_paid_amt float")


def test_annotated_claims(lines):
    got = annotate_claims(lines).select("dw_record_id", "selected_procedure_type", "facility",
                                        "duplicate_flag", "reversal_flag").collect()
    assert_same_rows([tuple(r) for r in got], [
        ("r1", "totalHipReplacement", "St. Mary", "N", "N"),
        ("r2", "totalHipReplacement", "Other", "N", "N"),
        ("r3", "", "St. Mary", "N", "N"),
        ("r4", "", "Other", "N", "N"),
        ("r5", "", "Other", "N", "N"),
        ("r6", "carotidEndarterectomy", None, "N", "N"),
        ("r7", "carotidEndarterectomy", "", "N", "N"),
    ])


def test_procedure_category_totals(lines):
    assert_same_rows([tuple(r) for r in procedure_category_summary(lines).collect()], [
        ("totalHipReplacement", 2, 1, 7.5),
        ("carotidEndarterectomy", 2, 2, 5.0),
    ])

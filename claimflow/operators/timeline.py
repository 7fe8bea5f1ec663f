"""Member timeline: eligibility, pharmacy and medical rows in one table.

Every source is projected onto the same 64 typed columns, NULL where a column
belongs to another source, and the projections are stacked with a source flag
and a sort date. No shuffle beyond the latest-span aggregate and the member-id
join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.operators.reshape import latest_per_key

SHARED_COLUMNS = (
    "dw_member_id", "ins_emp_group_id", "ins_emp_group_name", "ins_division_id",
    "ins_division_name", "ins_carrier_id", "ins_carrier_name", "ins_plan_id",
    "ins_plan_type_code",
) + tuple(f"udf{i}" for i in range(16, 26))
ELIGIBILITY_COLUMNS = (
    "mbr_dob", "ins_med_eff_date", "ins_med_term_date", "mbr_gender",
    "mbr_relationship_code", "mbr_relationship_desc", "mbr_current_status", "mbr_id",
    "mbr_first_name", "mbr_middle_name", "mbr_last_name", "int_member_id",
)
MEDICAL_COLUMNS = (
    "svc_service_frm_date", "svc_service_to_date", "rev_paid_date", "rev_claim_id",
    "rev_claim_line_id", "prv_service_provider_id", "svc_cpt_code", "svc_pos_code",
    "svc_drg_code", "svc_rev_code", "svc_procedure_code", "svc_hcpcs_code",
    "svc_icd_proc_1_code",
) + tuple(f"svc_diag_{i}_code" for i in range(1, 10))
AMOUNT_COLUMNS = ("rev_billed_amt", "rev_paid_amt", "rev_allowed_amt")
PHARMACY_COLUMNS = ("rx_svc_filled_date", "rev_transaction_num", "svc_ndc_code",
                    "svc_days_of_supply", "prv_prescriber_id", "svc_unit_qty")
TIMELINE_COLUMNS = (SHARED_COLUMNS + ELIGIBILITY_COLUMNS + MEDICAL_COLUMNS + AMOUNT_COLUMNS
                    + PHARMACY_COLUMNS + ("inputTypeFlag", "sortDate"))

FLAG_LATEST_SPAN = 3
FLAG_SPAN = 2
FLAG_PHARMACY = 1
FLAG_MEDICAL = 0


def _types(spans: DataFrame, medical: DataFrame, pharmacy: DataFrame) -> dict[str, str]:
    types: dict[str, str] = {}
    for df in (pharmacy, medical, spans):
        types.update(dict(df.dtypes))
    types["rx_svc_filled_date"] = types.get("svc_service_frm_date", "date")
    types["int_member_id"] = "bigint"
    return types


def _project(df: DataFrame, filled: dict[str, Column], flag: int, sort_date: Column,
             types: dict[str, str]) -> DataFrame:
    cols = []
    for name in TIMELINE_COLUMNS[:-2]:
        value = filled.get(name)
        if value is None:
            value = F.lit(None)
        cols.append(value.cast(types.get(name, "string")).alias(name))
    cols.append(F.lit(flag).cast("int").alias("inputTypeFlag"))
    cols.append(sort_date.cast("date").alias("sortDate"))
    return df.select(*cols)


def member_timeline(spans: DataFrame, medical: DataFrame, pharmacy: DataFrame,
                    member_ids: DataFrame) -> DataFrame:
    """The stacked timeline.

    Flags: 3 each member's latest span, 2 every span, 1 every fill, 0 every
    medical line. ``sortDate`` is the span's term date or the claim's service
    date. ``member_ids`` maps ``dw_member_id`` to ``int_member_id``.
    """
    types = _types(spans, medical, pharmacy)
    with_ids = spans.join(member_ids, "dw_member_id", "left")
    elig_cols = SHARED_COLUMNS + ELIGIBILITY_COLUMNS
    latest = latest_per_key(spans).join(member_ids, "dw_member_id", "left")

    def elig(df: DataFrame, flag: int) -> DataFrame:
        return _project(df, {c: F.col(c) for c in elig_cols}, flag,
                        F.col("ins_med_term_date"), types)

    med = _project(medical, {c: F.col(c) for c in SHARED_COLUMNS + MEDICAL_COLUMNS
                             + AMOUNT_COLUMNS},
                   FLAG_MEDICAL, F.col("svc_service_frm_date"), types)
    rx_filled = {c: F.col(c) for c in SHARED_COLUMNS + AMOUNT_COLUMNS + PHARMACY_COLUMNS
                 if c != "rx_svc_filled_date"}
    rx_filled["rx_svc_filled_date"] = F.col("svc_service_frm_date")
    rx = _project(pharmacy, rx_filled, FLAG_PHARMACY, F.col("svc_service_frm_date"), types)
    return (elig(latest, FLAG_LATEST_SPAN)
            .unionByName(elig(with_ids, FLAG_SPAN))
            .unionByName(rx)
            .unionByName(med))

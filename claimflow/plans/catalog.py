"""Named queries over a folder of claims tables.

Each function takes a session and the folder holding the Parquet tables
(``member_spans``, ``medical_lines``, ``rx_fills``, ``diag_master``,
``proc_master``, ``feed_records``, ``feed_files``) and returns a DataFrame.
Functions that write (sinks, jobs, loads, streams) write under a fresh folder
from :func:`claimflow.session.work_dir` and return what they wrote, read back.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow import sinks
from claimflow.functions import dates as D
from claimflow.functions import rules as R
from claimflow.functions.strings import clean_name, combined_key, split_tokens
from claimflow.operators import aggregates as A
from claimflow.operators import experience
from claimflow.operators import reports as Q
from claimflow.operators import risk
from claimflow.operators.classify import annotate_claims, classify_procedure, derive_facility
from claimflow.operators.cleanse import (
    cleanse_eligibility, cleanse_eligibility_overwrite, cleanse_medical, cleanse_member,
    cleanse_pharmacy, replace_value)
from claimflow.operators.code_audit import unmapped_codes, with_types
from claimflow.operators.enrich import (
    PROCEDURE_SLOTS, enrich_diagnoses, enrich_procedures, join_members, update_from_table)
from claimflow.operators.episodes import inpatient_stays, medication_adherence
from claimflow.operators.identity import dense_ids, distinct_keys, unique_ids
from claimflow.operators.masters import (
    diagnosis_dimension, grouper_dictionaries, procedure_dimension, validate_master)
from claimflow.operators.privacy import deidentified_claims
from claimflow.operators.reshape import (
    add_constants, filter_rows, latest_per_key, project_columns, relax_nullability,
    repartition_by_key, union_all_padded, union_distinct_padded)
from claimflow.operators.settlement import settle_claim_lines
from claimflow.operators.udfs import paid_ratio, sum_above_by_group_sql
from claimflow.params import DEFAULT_PARAMS
from claimflow.plans import jobs
from claimflow.plans.feeds import (
    accepted_feed, feed_records, layouts_from_tables, load_feeds, status_counts,
    trap_all)
from claimflow.plans.incremental import incremental_feed_load
from claimflow.plans.ledger import post_claims_ledger
from claimflow.session import read_table, state_dir, work_dir
from claimflow.sources.inference import infer_layouts
from claimflow.sources.layout import (
    STATUS, accepted_records, check_mixed_records, fail_on_invalid,
    lenient_records, zero_default_records)
from claimflow.sources.records import first_record_fields


def _t(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return read_table(spark, sf_dir, name)


def _spans(spark, sf_dir):
    return _t(spark, sf_dir, "member_spans")


def _medical(spark, sf_dir):
    return _t(spark, sf_dir, "medical_lines")


def _rx(spark, sf_dir):
    return _t(spark, sf_dir, "rx_fills")


def _diag(spark, sf_dir):
    return _t(spark, sf_dir, "diag_master")


def _proc(spark, sf_dir):
    return _t(spark, sf_dir, "proc_master")


def _records(spark, sf_dir):
    return _t(spark, sf_dir, "feed_records")


# --- Aggregations ---------------------------------------------------------

def distinct_member_keys(spark, sf_dir):
    """Distinct members with medical claim lines."""
    return distinct_keys(_medical(spark, sf_dir))


def lines_per_group(spark, sf_dir):
    """Lines, paid, largest paid and largest quantity per employer group."""
    return A.group_aggregate(_medical(spark, sf_dir))


def paid_above_500_by_class(spark, sf_dir):
    """Pharmacy paid above 500 per drug class."""
    return A.sum_above_threshold(_rx(spark, sf_dir), "svc_rx_class_code")


def gender_mix_by_group(spark, sf_dir):
    """Female and male members per employer group and the dominant sex."""
    return A.total_and_dominant(_spans(spark, sf_dir))


def diagnosis_dimension_table(spark, sf_dir):
    """Diagnosis grouping dimension: one row per code, latest master row, description fallback."""
    return diagnosis_dimension(_diag(spark, sf_dir))


def grouper_dictionary_table(spark, sf_dir):
    """Grouper and super-grouper ids with the description of their earliest master row."""
    return grouper_dictionaries(_diag(spark, sf_dir))


def procedure_dimension_table(spark, sf_dir):
    """Procedure grouping dimension: one row per (code, code type), latest master row."""
    return procedure_dimension(_proc(spark, sf_dir))


def provider_name_words(spark, sf_dir):
    """Word counts of provider names over all medical lines, case-sensitive."""
    return A.word_count(_medical(spark, sf_dir), "prv_first_name")


def latest_span_per_member(spark, sf_dir):
    """Each member's latest eligibility span, all columns."""
    return latest_per_key(_spans(spark, sf_dir))


def _member_lists(spark, sf_dir):
    a = _spans(spark, sf_dir).select("dw_member_id", "ins_emp_group_id", "ins_plan_id")
    b = _rx(spark, sf_dir).select("dw_member_id", "ins_emp_group_id")
    return a, b


def member_lists_union_all(spark, sf_dir):
    """Span and fill member lists stacked by position, fills padded with ''."""
    a, b = _member_lists(spark, sf_dir)
    return union_all_padded(a, b, "")


def member_lists_union_distinct(spark, sf_dir):
    """Distinct rows of span and fill member lists, fills padded with NULL."""
    a, b = _member_lists(spark, sf_dir)
    return union_distinct_padded(a, b)


# --- Cleansing rules ------------------------------------------------------

def default_gender_and_zip(spark, sf_dir):
    """Gender 'U' and zip 'BK' where empty; white space kept."""
    return _spans(spark, sf_dir).select(
        "dw_record_id", R.default_string("mbr_gender", "U").alias("mbr_gender"),
        R.default_string("mbr_zip", "BK").alias("mbr_zip"))


def default_coverage_dates(spark, sf_dir):
    """Missing coverage dates set to 2099-12-31."""
    return _spans(spark, sf_dir).select(
        "dw_record_id", R.default_date("ins_med_eff_date").alias("ins_med_eff_date"),
        R.default_date("ins_med_term_date").alias("ins_med_term_date"))


def default_fill_numbers(spark, sf_dir):
    """Missing pharmacy amounts and days of supply set to zero of their type."""
    rx = _rx(spark, sf_dir)
    types = dict(rx.dtypes)
    return rx.select("dw_record_id", *[R.default_number(c, types[c]).alias(c) for c in
                                       ("rev_paid_amt", "svc_days_of_supply", "rev_copay_amt")])


def imputed_birth_dates(spark, sf_dir):
    """Missing birth dates imputed from the relationship class."""
    p = DEFAULT_PARAMS
    return _spans(spark, sf_dir).select(
        "dw_record_id", "mbr_relationship_class",
        R.impute_dob("mbr_dob", "mbr_relationship_class", p.eoc).alias("mbr_dob"))


def inferred_relationship_codes(spark, sf_dir):
    """Empty relationship codes inferred from age at the cycle end."""
    return _spans(spark, sf_dir).select(
        "dw_record_id", "mbr_dob",
        R.infer_relationship_code("mbr_relationship_code", "mbr_dob", DEFAULT_PARAMS)
         .alias("mbr_relationship_code"))


def relationship_descriptions(spark, sf_dir):
    """Relationship descriptions derived from the code alone."""
    return _spans(spark, sf_dir).select(
        "dw_record_id", "mbr_relationship_code",
        R.describe_relationship("mbr_relationship_code").alias("mbr_relationship_desc"))


def cleansed_members(spark, sf_dir):
    """Member rules in order: birth date, relationship code, description, gender."""
    return cleanse_member(_spans(spark, sf_dir)).select(
        "dw_record_id", "mbr_dob", "mbr_relationship_code", "mbr_relationship_desc",
        "mbr_gender")


def cleansed_eligibility(spark, sf_dir):
    """Eligibility spans after the eligibility rule set, all columns."""
    return cleanse_eligibility(_spans(spark, sf_dir))


def cleansed_medical(spark, sf_dir):
    """Medical lines after member rules and claim-field defaults, all columns."""
    return cleanse_medical(_medical(spark, sf_dir))


def cleansed_pharmacy(spark, sf_dir):
    """Pharmacy fills after member rules and fill-field defaults, all columns."""
    return cleanse_pharmacy(_rx(spark, sf_dir))


def cleansed_eligibility_overwrite(spark, sf_dir):
    """Eligibility spans with birth date and code recomputed even when present."""
    return cleanse_eligibility_overwrite(_spans(spark, sf_dir))


# --- Classification -------------------------------------------------------

def procedure_categories(spark, sf_dir):
    """Surgical procedure category of each medical line ('' when none)."""
    return classify_procedure(_medical(spark, sf_dir)).select(
        "dw_record_id", "svc_procedure_type", "svc_procedure_code", "selected_procedure_type")


def claim_facilities(spark, sf_dir):
    """Facility of each medical line: provider name for UB04 claims, else Other."""
    return derive_facility(_medical(spark, sf_dir)).select(
        "dw_record_id", "rev_claim_type", "facility")


def annotated_claims(spark, sf_dir):
    """Category, facility and duplicate and reversal flags of each medical line."""
    return annotate_claims(_medical(spark, sf_dir)).select(
        "dw_record_id", "selected_procedure_type", "facility", "duplicate_flag",
        "reversal_flag")


# --- Member ids and lookups -----------------------------------------------

def dense_member_id_map(spark, sf_dir):
    """Distinct eligible members numbered 1..N in key order."""
    return dense_ids(_spans(spark, sf_dir))


def unique_member_id_map(spark, sf_dir):
    """Distinct eligible members with a unique long id."""
    return unique_ids(_spans(spark, sf_dir))


def claims_with_member_ids(spark, sf_dir):
    """Medical lines of known members with their dense member id."""
    return join_members(_medical(spark, sf_dir), dense_ids(_spans(spark, sf_dir)))


def gender_from_latest_span(spark, sf_dir):
    """Line gender overwritten from the member's latest span; NULL without one."""
    latest = latest_per_key(_spans(spark, sf_dir).select(
        "dw_member_id", "mbr_gender", "ins_med_term_date", "ins_med_eff_date",
        "mbr_relationship_code", "ins_emp_group_id", "dw_record_id"))
    lines = _medical(spark, sf_dir).select("dw_record_id", "dw_member_id", "mbr_gender")
    return update_from_table(lines, latest, "dw_member_id", "mbr_gender")


def primary_diagnosis_groups(spark, sf_dir):
    """Primary diagnosis grouping of each medical line."""
    lines = _medical(spark, sf_dir).select("dw_record_id", "svc_diag_1_code")
    return enrich_diagnoses(lines, _diag(spark, sf_dir), slots=1)


def diagnosis_groups(spark, sf_dir):
    """Grouping attributes for all nine diagnosis slots of each medical line."""
    return enrich_diagnoses(_medical(spark, sf_dir), _diag(spark, sf_dir))


def procedure_groups(spark, sf_dir):
    """Grouping attributes for the seven procedure slots of each medical line."""
    return enrich_procedures(_medical(spark, sf_dir), _proc(spark, sf_dir))


def diagnosis_groups_fill_blank(spark, sf_dir):
    """Diagnosis slot groupings with empty master attributes as Ungroupable."""
    return enrich_diagnoses(_medical(spark, sf_dir), _diag(spark, sf_dir), fill_blank=True)


def master_validation(spark, sf_dir):
    """Width and version counts of both grouping masters."""
    v = DEFAULT_PARAMS.master_version
    return validate_master(_diag(spark, sf_dir), "diagnosis", v).unionByName(
        validate_master(_proc(spark, sf_dir), "procedure", v))


# --- Reshaping ------------------------------------------------------------

def pharmacy_timeline_columns(spark, sf_dir):
    """Pharmacy columns kept, reordered and renamed for the timeline."""
    return project_columns(_rx(spark, sf_dir),
                           ["dw_member_id", "svc_service_frm_date", "svc_ndc_code",
                            "rev_paid_amt"],
                           {"svc_service_frm_date": "rx_svc_filled_date"})


def eligibility_with_run_constants(spark, sf_dir):
    """Run parameters added to each eligibility row."""
    p = DEFAULT_PARAMS
    return add_constants(_spans(spark, sf_dir).select("dw_record_id"),
                         {"client_type": p.client_type, "cycle_start": p.cycle_start,
                          "cycle_end": p.eoc, "source_feed": "eligibility"})


def filtered_claim_lines(spark, sf_dir):
    """Lines of one employer group with a procedure-code prefix and a provider name."""
    return filter_rows(_medical(spark, sf_dir), equals={"ins_emp_group_id": "G0001"},
                       prefixes={"svc_procedure_code": "27"},
                       non_empty_cols=["prv_first_name"]).select(
        "dw_record_id", "ins_emp_group_id", "svc_procedure_code", "prv_first_name")


def normalised_dependent_class(spark, sf_dir):
    """Relationship class 'Dependent' wherever it reads dependent in any case."""
    return replace_value(_spans(spark, sf_dir).select("dw_record_id", "mbr_relationship_class"),
                         "mbr_relationship_class", "dependent", "Dependent")


def nullable_member_keys(spark, sf_dir):
    """Record and member keys declared nullable."""
    return relax_nullability(_spans(spark, sf_dir).select("dw_record_id", "dw_member_id"),
                             ["dw_record_id", "dw_member_id"])


def lines_partitioned_by_member(spark, sf_dir, partitions: int = 64):
    """Medical and pharmacy lines hash-partitioned alike by member, with their partition."""
    def tagged(df, source):
        return repartition_by_key(df.select("dw_record_id", "dw_member_id"), "dw_member_id",
                                  partitions).select(
            F.lit(source).alias("source"), "dw_record_id", "dw_member_id",
            F.spark_partition_id().alias("part"))
    return tagged(_medical(spark, sf_dir), "medical").unionByName(
        tagged(_rx(spark, sf_dir), "pharmacy"))


def cleaned_names(spark, sf_dir):
    """Names without quotes and brackets, trimmed, and a combined member key."""
    return _spans(spark, sf_dir).select(
        "dw_record_id", clean_name(F.col("mbr_first_name")).alias("first_name_clean"),
        clean_name(F.col("mbr_last_name")).alias("last_name_clean"),
        combined_key(F.col("dw_member_id"), F.col("mbr_id")).alias("member_key"))


# --- Dates ----------------------------------------------------------------

def birth_date_millis(spark, sf_dir):
    """Birth dates as epoch milliseconds and back as text, time-zone independent."""
    millis = D.to_epoch_millis(F.col("mbr_dob"))
    return _spans(spark, sf_dir).select(
        "dw_record_id", "mbr_dob", millis.alias("dob_millis"),
        D.date_text(D.from_epoch_millis(millis)).alias("dob_text"))


def lookback_starts(spark, sf_dir):
    """Coverage start dates moved back one year."""
    return _spans(spark, sf_dir).select(
        "dw_record_id", "ins_med_eff_date",
        D.years_before(F.col("ins_med_eff_date"), 1).alias("lookback_start"))


def member_ages(spark, sf_dir):
    """Age in completed years at the cycle end."""
    return _spans(spark, sf_dir).select(
        "dw_record_id", "mbr_dob", D.age_at(F.col("mbr_dob"), DEFAULT_PARAMS.eoc).alias("age"))


# --- Raw feed records -----------------------------------------------------

def record_tokens(spark, sf_dir):
    """Raw records exploded into positioned fields, trailing empty fields dropped."""
    return _records(spark, sf_dir).select(
        "record_id", F.posexplode(split_tokens(F.col("value"))).alias("pos", "token")
    ).select("record_id", (F.col("pos") + 1).cast("int").alias("position"), "token")


def typed_medical_records(spark, sf_dir):
    """Accepted raw medical records typed by the medical layout."""
    layouts = layouts_from_tables(spark, sf_dir)
    return accepted_feed(_records(spark, sf_dir), "medical", layouts["medical"])


def format_check_by_feed(spark, sf_dir):
    """Records and invalid records per feed."""
    layouts = layouts_from_tables(spark, sf_dir)
    checked = check_mixed_records(_records(spark, sf_dir), layouts)
    st = F.col(STATUS)
    return (checked.where(st != F.lit("skipped")).groupBy("feed")
                   .agg(F.count(F.lit(1)).alias("records"),
                        F.count_if(st.isin("short", "invalid")).alias("invalid_records")))


def first_records_by_file(spark, sf_dir):
    """The fields of each delivered file's first record only."""
    return first_record_fields(_records(spark, sf_dir))


def proposed_feed_layouts(spark, sf_dir):
    """Position, first value, filled records and narrowest type of each feed's fields."""
    return infer_layouts(_records(spark, sf_dir))


def strict_format_check(spark, sf_dir):
    """Stops with an error naming field, type and value at an invalid record of any feed."""
    checked = check_mixed_records(_records(spark, sf_dir), layouts_from_tables(spark, sf_dir))
    return fail_on_invalid(checked).select("record_id", STATUS)


def trapped_rejects(spark, sf_dir):
    """Loads every feed (accepted records per feed, rejects to a trap folder)
    and returns the trap read back."""
    layouts = layouts_from_tables(spark, sf_dir)
    result = load_feeds(_records(spark, sf_dir), layouts, work_dir(spark, "trap_rejects"))
    return spark.read.parquet(result.trap).select(
        "record_id", "feed", "file_name", "field", "type", "value")


def lenient_eligibility_records(spark, sf_dir):
    """Raw eligibility records typed leniently: invalid fields become NULL."""
    layouts = layouts_from_tables(spark, sf_dir)
    return lenient_records(feed_records(_records(spark, sf_dir), "eligibility"),
                           layouts["eligibility"], ["record_id"])


def zero_default_pharmacy_records(spark, sf_dir):
    """Raw pharmacy records typed with no format check, empty numbers as zero."""
    layouts = layouts_from_tables(spark, sf_dir)
    return zero_default_records(feed_records(_records(spark, sf_dir), "pharmacy"),
                                layouts["pharmacy"], ["record_id"])


# --- Sinks ----------------------------------------------------------------

def spans_csv_round_trip(spark, sf_dir):
    """Spans written as headerless CSV and read back."""
    spans = _spans(spark, sf_dir)
    path = work_dir(spark, "sink_csv")
    sinks.write_csv(spans, path)
    return sinks.read_csv(spark, path, spans.schema)


def spans_text_lines(spark, sf_dir):
    """Writes the lines and returns them as written, one per row."""
    path = work_dir(spark, "sink_text")
    return sinks.write_text(_spans(spark, sf_dir), path)


def spans_sequence_file(spark, sf_dir):
    """Spans written as a sequence file of comma-joined lines and read back."""
    path = work_dir(spark, "sink_sequence")
    sinks.write_sequence_file(_spans(spark, sf_dir), path)
    return sinks.read_sequence_file(spark, path)


# --- User functions and SQL -------------------------------------------------

def paid_to_billed_ratio(spark, sf_dir):
    """Paid-to-billed ratio of each medical line from a vectorized user function."""
    return paid_ratio(_medical(spark, sf_dir), 1.0)


def paid_above_500_by_group_udaf(spark, sf_dir):
    """Paid above 500 per employer group from a registered user aggregate in SQL."""
    return sum_above_by_group_sql(spark, _rx(spark, sf_dir))


def plan_type_summary_sql(spark, sf_dir):
    """Members, lines and paid per plan type, answered in SQL over a view."""
    _medical(spark, sf_dir).createOrReplaceTempView("medical_lines")
    return spark.sql("""
        SELECT ins_plan_type_code,
               COUNT(DISTINCT dw_member_id) AS members,
               COUNT(*) AS lines,
               COALESCE(SUM(CAST(rev_paid_amt AS DOUBLE)), 0D) AS paid
        FROM medical_lines
        GROUP BY ins_plan_type_code
    """)


def feed_control_fields(spark, sf_dir):
    """Declared counts, cycle end and sender of each delivered file's control record."""
    return Q.parse_feed_controls(_t(spark, sf_dir, "feed_files"))


# --- Approximate aggregates -------------------------------------------------

def approx_members_by_group(spark, sf_dir):
    """Approximate distinct members with claims per employer group."""
    return A.approx_distinct_members(_medical(spark, sf_dir))


def approx_paid_quantiles_by_plan(spark, sf_dir):
    """Approximate paid percentiles per plan type."""
    return A.approx_paid_quantiles(_medical(spark, sf_dir))


# --- Jobs -------------------------------------------------------------------

def run_eligibility_job(spark, sf_dir):
    """Runs the eligibility job over the raw records; returns the cleansed spans."""
    layouts = layouts_from_tables(spark, sf_dir)
    out = jobs.eligibility_job(_records(spark, sf_dir), layouts["eligibility"],
                               work_dir(spark, "eligibility_job"))
    return out.result


def run_eligibility_variant_job(spark, sf_dir):
    """Runs the overwriting eligibility job; returns the cleansed spans."""
    layouts = layouts_from_tables(spark, sf_dir)
    out = jobs.eligibility_variant_job(_records(spark, sf_dir), layouts["eligibility"],
                                       work_dir(spark, "eligibility_variant_job"))
    return out.result


def run_medical_job(spark, sf_dir):
    """Runs the medical job over the raw records; returns the enriched lines."""
    layouts = layouts_from_tables(spark, sf_dir)
    out = jobs.medical_job(_records(spark, sf_dir), layouts, _diag(spark, sf_dir),
                           _proc(spark, sf_dir), work_dir(spark, "medical_job"))
    return out.result


def run_pharmacy_job(spark, sf_dir):
    """Runs the pharmacy job over the raw records; returns the cleansed fills."""
    layouts = layouts_from_tables(spark, sf_dir)
    out = jobs.pharmacy_job(_records(spark, sf_dir), layouts, work_dir(spark, "pharmacy_job"))
    return out.result


def run_member_timeline_job(spark, sf_dir):
    """Writes the member timeline and returns it."""
    out = jobs.member_timeline_job(_spans(spark, sf_dir), _medical(spark, sf_dir),
                                   _rx(spark, sf_dir), work_dir(spark, "member_timeline"))
    return out.result


def run_master_tables_job(spark, sf_dir):
    """Validates the masters, writes their tables and returns the row counts."""
    out = jobs.master_tables_job(_diag(spark, sf_dir), _proc(spark, sf_dir),
                                 work_dir(spark, "master_tables"))
    return out.result


def run_incremental_feed_load(spark, sf_dir):
    """Loads the delivered files that no earlier run has loaded; returns the load log."""
    layouts = layouts_from_tables(spark, sf_dir)
    return incremental_feed_load(_t(spark, sf_dir, "feed_files"), _records(spark, sf_dir),
                                 layouts, state_dir(spark, "incremental_load", sf_dir))


def run_member_dimension_upsert(spark, sf_dir):
    """Merges accepted eligibility records into the member dimension."""
    layouts = layouts_from_tables(spark, sf_dir)
    incoming = accepted_feed(_records(spark, sf_dir), "eligibility", layouts["eligibility"])
    return jobs.upsert_member_dimension(state_dir(spark, "member_dimension", sf_dir), incoming,
                                        initial=_spans(spark, sf_dir))


def run_claims_ledger(spark, sf_dir):
    """Posts medical and pharmacy claims to the ledger and returns it."""
    out = post_claims_ledger(_records(spark, sf_dir), layouts_from_tables(spark, sf_dir),
                             state_dir(spark, "claims_ledger", sf_dir))
    return out.result


# --- Reports ------------------------------------------------------------------

def supergroup_paid(spark, sf_dir):
    """Lines, members and paid per primary-diagnosis super-group of enrolled members."""
    return Q.supergroup_paid_report(_medical(spark, sf_dir), _spans(spark, sf_dir),
                                    _diag(spark, sf_dir))


def control_reconciliation(spark, sf_dir):
    """Declared against received record counts per delivered file."""
    return Q.feed_control_reconcile(_t(spark, sf_dir, "feed_files"), _records(spark, sf_dir))


def pmpm_by_month(spark, sf_dir):
    """Enrolled members, paid and paid per member for each cycle month."""
    return Q.paid_per_member_month(_spans(spark, sf_dir), _medical(spark, sf_dir))


def pmpm_by_group_month(spark, sf_dir):
    """Enrolled members, paid and paid per member per employer group and cycle month."""
    return Q.paid_per_member_month_by_group(_spans(spark, sf_dir), _medical(spark, sf_dir))


def enrollment_gaps(spark, sf_dir):
    """First and last covered month, covered and uncovered months, and gaps per member."""
    return Q.eligibility_gaps(_spans(spark, sf_dir))


def unknown_member_claim_totals(spark, sf_dir):
    """Lines, members and paid of claims whose member is not in eligibility."""
    return Q.unknown_member_claims(_medical(spark, sf_dir), _rx(spark, sf_dir),
                                   _spans(spark, sf_dir))


def lag_triangle(spark, sf_dir):
    """Paid by service month and payment lag, with cumulative paid."""
    return Q.claim_lag_triangle(_medical(spark, sf_dir))


def uncovered_claim_lines(spark, sf_dir):
    """Medical lines not covered by an eligibility span on the service date."""
    return Q.claims_outside_coverage(_medical(spark, sf_dir), _spans(spark, sf_dir))


def repeated_claim_lines(spark, sf_dir):
    """Medical lines delivered more than once, with their copies."""
    return Q.duplicate_claim_lines(_medical(spark, sf_dir))


def top_paid_providers(spark, sf_dir):
    """The ten providers with the highest medical paid."""
    return Q.top_providers_by_paid(_medical(spark, sf_dir))


def top_group_diagnoses(spark, sf_dir):
    """Each employer group's three most frequent primary diagnoses."""
    return Q.top_diagnoses_per_group(_medical(spark, sf_dir))


def member_costs(spark, sf_dir):
    """Medical and pharmacy lines and paid per eligible member."""
    return Q.member_cost_summary(_spans(spark, sf_dir), _medical(spark, sf_dir),
                                 _rx(spark, sf_dir))


def procedure_category_totals(spark, sf_dir):
    """Lines, members and paid per surgical procedure category."""
    return Q.procedure_category_summary(_medical(spark, sf_dir))


def drug_supply_totals(spark, sf_dir):
    """Fills, members, days of supply and paid per drug code."""
    return Q.rx_days_supply_by_drug(_rx(spark, sf_dir))


def feed_status_counts(spark, sf_dir):
    """Records, accepted, rejected and skipped per delivered file."""
    layouts = layouts_from_tables(spark, sf_dir)
    return status_counts(_records(spark, sf_dir), layouts, ["file_name", "feed"])


def all_trapped_fields(spark, sf_dir):
    """Rejected fields of all feeds, without writing."""
    return trap_all(_records(spark, sf_dir), layouts_from_tables(spark, sf_dir))



# --- Settlement and episodes --------------------------------------------------

def settled_claim_lines(spark, sf_dir):
    """Final, re-sent and reversed medical lines told apart."""
    return settle_claim_lines(_medical(spark, sf_dir))


def hospital_readmissions(spark, sf_dir):
    """Hospital stays and whether the member was readmitted within 30 days."""
    return inpatient_stays(_medical(spark, sf_dir))


def drug_class_adherence(spark, sf_dir):
    """Share of days of the last cycle year covered by medication."""
    return medication_adherence(_rx(spark, sf_dir))


# --- Health risk ----------------------------------------------------------------

def _risk_inputs(spark, sf_dir):
    return (_spans(spark, sf_dir), _medical(spark, sf_dir), _rx(spark, sf_dir),
            _diag(spark, sf_dir), _t(spark, sf_dir, "risk_weights"))


def member_risk_scores(spark, sf_dir):
    """Health risk of every member under every model."""
    return risk.score_members(*_risk_inputs(spark, sf_dir))


def refitted_risk_weights(spark, sf_dir):
    """Weights of the concurrent model fitted to the client's own paid amounts."""
    *claims, weights = _risk_inputs(spark, sf_dir)
    return risk.refit_weights(*claims, weights.where(F.col("model") == "concurrent"))


def group_costs_by_risk(spark, sf_dir):
    """Employer groups' paid amounts against what their members' risk explains."""
    spans, lines, fills, diag, weights = _risk_inputs(spark, sf_dir)
    scores = risk.score_members(spans, lines, fills, diag, weights)
    return risk.compare_groups(scores, risk.base_year_costs(lines, fills))


# --- Pricing and reserving ----------------------------------------------------------

def claim_coverage(spark, sf_dir):
    """The span that covered each medical line's member on the service date."""
    return experience.assign_claims_to_coverage(_medical(spark, sf_dir), _spans(spark, sf_dir))


def claims_reserve(spark, sf_dir):
    """What services of each cycle month will still cost after the cycle end."""
    return experience.outstanding_claims_reserve(_medical(spark, sf_dir))


def provider_price_index(spark, sf_dir):
    """Providers' paid amounts against the usual price of what they did."""
    return experience.provider_cost_index(_medical(spark, sf_dir))


def plan_member_months(spark, sf_dir):
    """Enrolled member-months per plan and cycle year."""
    return experience.member_months_by_plan(_spans(spark, sf_dir))


def reporting_level_costs(spark, sf_dir):
    """Members, claims and paid amounts at every level of the reporting hierarchy."""
    return experience.cost_by_reporting_level(_medical(spark, sf_dir), _rx(spark, sf_dir))


# --- Code audit and research extract ----------------------------------------------

def codes_without_master(spark, sf_dir):
    """Diagnosis and procedure codes the masters lack, for a client that codes its
    inpatient procedures in ICD-10."""
    slots = with_types(PROCEDURE_SLOTS, {"svc_icd_proc_1_code": "ICD10",
                                         "svc_icd_proc_2_code": "ICD10"})
    return unmapped_codes(_medical(spark, sf_dir), _diag(spark, sf_dir), _proc(spark, sf_dir), slots)


PSEUDONYM_SECRET = "claimflow.pseudonym.secret"


def research_claims(spark, sf_dir):
    """Medical claim lines without anything that names a member.

    The session setting ``claimflow.pseudonym.secret`` keeps a member's
    pseudonym the same from one extract to the next. Without it the session
    draws a secret of its own, so that its extracts match each other only.
    """
    if not spark.conf.get(PSEUDONYM_SECRET, None):
        spark.conf.set(PSEUDONYM_SECRET, secrets.token_hex(32))
    return deidentified_claims(_medical(spark, sf_dir), spark.conf.get(PSEUDONYM_SECRET).encode())

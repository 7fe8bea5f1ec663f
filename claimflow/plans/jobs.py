"""End-to-end jobs: raw feeds in, cleansed and grouped files out.

Every job writes with Spark's overwrite mode into folders it is given, so a
rerun on the same input rewrites the same outputs, and returns the
DataFrame of its main output for inspection.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow import sinks
from claimflow.operators.classify import annotate_claims
from claimflow.operators.cleanse import (
    cleanse_eligibility, cleanse_eligibility_overwrite, cleanse_medical, cleanse_pharmacy)
from claimflow.operators.enrich import (
    diagnosis_lookup, enrich_diagnoses, enrich_procedures, join_members, procedure_lookup)
from claimflow.operators.identity import dense_ids, unique_ids
from claimflow.operators.masters import (
    diagnosis_dimension, grouper_dictionaries, procedure_dimension, validate_master)
from claimflow.operators.reshape import LATEST_SPAN_ORDER, latest_per_key
from claimflow.operators.timeline import member_timeline
from claimflow.params import DEFAULT_PARAMS, RunParams
from claimflow.plans.feeds import feed_records, stage_feed
from claimflow.session import read_parquet_if_present
from claimflow.sources.layout import Layout


@dataclass
class JobOutput:
    """A job's main result and the folders it wrote."""

    result: DataFrame
    paths: dict[str, str] = field(default_factory=dict)


def _out(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}"


def _stage(records: DataFrame, feed: str, layout: Layout, out_dir: str):
    staged = stage_feed(records, feed, layout, _out(out_dir, f"staged/{feed}"))
    return staged


def eligibility_job(records: DataFrame, layout: Layout, out_dir: str,
                    params: RunParams = DEFAULT_PARAMS) -> JobOutput:
    """Raw eligibility records → trap, cleansed spans (CSV) and member id map.

    Records are checked and typed once into a staging table partitioned by
    outcome; the trap, the cleansed spans and the member ids all read it.
    The member id map numbers the distinct members of accepted records densely
    in key order and is written as comma-joined text.
    """
    spark = records.sparkSession
    paths = {"trap": _out(out_dir, "trap"), "spans": _out(out_dir, "spans"),
             "member_ids": _out(out_dir, "member_ids")}
    staged = _stage(records, "eligibility", layout, out_dir)
    staged.trap(spark).write.mode("overwrite").parquet(paths["trap"])
    typed = staged.accepted(spark, ["record_id"])
    cleansed = cleanse_eligibility(typed, params)
    sinks.write_csv(cleansed.drop("record_id"), paths["spans"])
    sinks.write_text(dense_ids(typed), paths["member_ids"])
    return JobOutput(cleansed, paths)


def eligibility_variant_job(records: DataFrame, layout: Layout, out_dir: str,
                            params: RunParams = DEFAULT_PARAMS) -> JobOutput:
    """Raw eligibility records → overwriting rules → sequence files.

    Spans are written as (empty key, comma-joined line) and members as
    (empty key, "member,unique id").
    """
    spark = records.sparkSession
    paths = {"trap": _out(out_dir, "trap"), "spans": _out(out_dir, "spans"),
             "member_uids": _out(out_dir, "member_uids")}
    staged = _stage(records, "eligibility", layout, out_dir)
    staged.trap(spark).write.mode("overwrite").parquet(paths["trap"])
    typed = staged.accepted(spark, ["record_id"])
    cleansed = cleanse_eligibility_overwrite(typed, params)
    sinks.write_sequence_file(cleansed.drop("record_id"), paths["spans"])
    sinks.write_sequence_file(unique_ids(typed), paths["member_uids"])
    return JobOutput(cleansed, paths)


def member_ids_from_feed(records: DataFrame, layout: Layout, out_dir: str) -> DataFrame:
    """Dense member ids of the eligibility records the layout accepts."""
    staged = _stage(records, "eligibility", layout, out_dir)
    return dense_ids(staged.accepted(records.sparkSession, ["record_id"]))


MEDICAL_ANNOTATIONS = ["selected_procedure_type", "facility", "duplicate_flag", "reversal_flag"]


def _write_table_and_text(df: DataFrame, table_path: str, text_path: str) -> DataFrame:
    """Write ``df`` as Parquet, then its comma-joined lines from the written
    table; returns the table read back (no recomputation downstream)."""
    spark = df.sparkSession
    df.write.mode("overwrite").parquet(table_path)
    written = spark.read.parquet(table_path)
    sinks.write_text(written, text_path)
    return written


def medical_job(records: DataFrame, layouts: dict[str, Layout], diag_master: DataFrame,
                proc_master: DataFrame, out_dir: str,
                params: RunParams = DEFAULT_PARAMS,
                member_ids: DataFrame | None = None) -> JobOutput:
    """Raw medical records → known members' lines, cleansed, annotated and
    grouped → Parquet table and comma-joined text.

    Order matters: defaults first (so a line with no claim type and no
    provider name gets facility 'BLANK'), then annotation, then the grouping
    lookups, which overwrite the defaulted grouping columns.
    """
    spark = records.sparkSession
    paths = {"trap": _out(out_dir, "trap"), "lines": _out(out_dir, "lines"),
             "table": _out(out_dir, "lines_table")}
    staged = _stage(records, "medical", layouts["medical"], out_dir)
    staged.trap(spark).write.mode("overwrite").parquet(paths["trap"])
    if member_ids is None:
        member_ids = member_ids_from_feed(records, layouts["eligibility"], out_dir)
    typed = staged.accepted(spark, ["record_id"])
    known = join_members(typed, member_ids)
    cleansed = cleanse_medical(known, params)
    annotated = annotate_claims(cleansed)
    grouped = enrich_procedures(enrich_diagnoses(annotated, diag_master,
                                                 lookup=diagnosis_lookup(diag_master)),
                                proc_master, lookup=procedure_lookup(proc_master))
    written = _write_table_and_text(grouped, paths["table"], paths["lines"])
    return JobOutput(written, paths)


def pharmacy_job(records: DataFrame, layouts: dict[str, Layout], out_dir: str,
                 params: RunParams = DEFAULT_PARAMS,
                 member_ids: DataFrame | None = None) -> JobOutput:
    """Raw pharmacy records → known members' fills, cleansed → Parquet table
    and comma-joined text."""
    spark = records.sparkSession
    paths = {"trap": _out(out_dir, "trap"), "fills": _out(out_dir, "fills"),
             "table": _out(out_dir, "fills_table")}
    staged = _stage(records, "pharmacy", layouts["pharmacy"], out_dir)
    staged.trap(spark).write.mode("overwrite").parquet(paths["trap"])
    if member_ids is None:
        member_ids = member_ids_from_feed(records, layouts["eligibility"], out_dir)
    typed = staged.accepted(spark, ["record_id"])
    cleansed = cleanse_pharmacy(join_members(typed, member_ids), params)
    written = _write_table_and_text(cleansed, paths["table"], paths["fills"])
    return JobOutput(written, paths)


def member_timeline_job(spans: DataFrame, medical: DataFrame, pharmacy: DataFrame,
                        out_dir: str) -> JobOutput:
    """Writes the member timeline as a Parquet table, replacing it; returns it
    read back."""
    path = _out(out_dir, "timeline")
    member_timeline(spans, medical, pharmacy, dense_ids(spans)).write.mode("overwrite") \
        .parquet(path)
    return JobOutput(spans.sparkSession.read.parquet(path), {"timeline": path})


def master_tables_job(diag_master: DataFrame, proc_master: DataFrame, out_dir: str,
                      params: RunParams = DEFAULT_PARAMS) -> JobOutput:
    """Validates both masters (reported, not fatal) and writes the diagnosis
    and procedure dimensions and the two grouper dictionaries.

    Returns one row per written table with its row count; the validation
    report is written as ``validation``.
    """
    spark = diag_master.sparkSession
    paths = {"validation": _out(out_dir, "validation")}
    (validate_master(diag_master, "diagnosis", params.master_version)
        .unionByName(validate_master(proc_master, "procedure", params.master_version))
        .write.mode("overwrite").parquet(paths["validation"]))
    dictionaries = grouper_dictionaries(diag_master)
    outputs = {
        "diagnosis_dimension": diagnosis_dimension(diag_master),
        "procedure_dimension": procedure_dimension(proc_master),
        "grouper_dictionary": dictionaries.where(F.col("kind") == "grouper").drop("kind"),
        "super_grouper_dictionary":
            dictionaries.where(F.col("kind") == "super_grouper").drop("kind"),
    }
    counts = None
    for name, df in outputs.items():
        paths[name] = _out(out_dir, name)
        df.write.mode("overwrite").parquet(paths[name])
        n = spark.read.parquet(paths[name]).agg(F.count(F.lit(1)).alias("rows")) \
            .select(F.lit(name).alias("output"), "rows")
        counts = n if counts is None else counts.unionByName(n)
    return JobOutput(counts, paths)


MEMBER_DIMENSION_COLUMNS = ["dw_member_id", "dw_record_id", "mbr_dob", "mbr_gender",
                            "mbr_relationship_code", "ins_emp_group_id", "ins_plan_id",
                            "ins_med_eff_date", "ins_med_term_date"]


def merge_member_dimension(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Each member's latest span among the stored dimension and new spans.

    ``current`` holds the dimension columns and ``source``; ``incoming`` the
    new spans (source 'feed'). Ties on the whole order prefer the incoming
    span, so merging the same batch twice changes nothing.
    """
    cur = current.select(*MEMBER_DIMENSION_COLUMNS, "source", F.lit(0).alias("_pref"))
    new = incoming.select(*MEMBER_DIMENSION_COLUMNS, F.lit("feed").alias("source"),
                          F.lit(1).alias("_pref"))
    return latest_per_key(cur.unionByName(new), "dw_member_id",
                          LATEST_SPAN_ORDER + ("_pref",)).drop("_pref")


def upsert_member_dimension(dim_root: str, incoming: DataFrame,
                            initial: DataFrame | None = None) -> DataFrame:
    """Merge new spans into the member dimension stored under ``dim_root``.

    Versions are written as ``dim_root/v=N``; a merge reads the newest
    version and writes the next, so a failed merge leaves the previous
    version intact. ``initial`` seeds version 0 from a span table.
    """
    spark = incoming.sparkSession
    versions = _versions(spark, dim_root)
    if not versions:
        seed = latest_per_key(initial) if initial is not None else None
        if seed is None:
            raise ValueError("no stored dimension and no initial spans")
        seed.select(*MEMBER_DIMENSION_COLUMNS, F.lit("table").alias("source")) \
            .write.mode("overwrite").parquet(f"{dim_root}/v=0")
        versions = [0]
    current = spark.read.parquet(f"{dim_root}/v={versions[-1]}")
    nxt = f"{dim_root}/v={versions[-1] + 1}"
    merge_member_dimension(current, incoming).write.mode("overwrite").parquet(nxt)
    return spark.read.parquet(nxt)


def _versions(spark, root: str) -> list[int]:
    """Committed versions under ``root``, from the files of ``v=N`` folders.

    Only committed files are listed (a failed write leaves none), and listing
    reads no data.
    """
    table = read_parquet_if_present(spark, root)
    if table is None:
        return []
    found = set()
    for path in table.inputFiles():
        for part in path.split("/"):
            if part.startswith("v=") and part[2:].isdigit():
                found.add(int(part[2:]))
    return sorted(found)


__all__ = [
    "JobOutput", "eligibility_job", "eligibility_variant_job", "medical_job", "pharmacy_job",
    "member_timeline_job", "master_tables_job", "merge_member_dimension",
    "upsert_member_dimension", "member_ids_from_feed", "feed_records",
]

"""Codes on claims that the grouping masters lack."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.operators.enrich import DIAG_SLOTS, PROCEDURE_SLOTS, PROCEDURE_TYPE_COLUMN
from claimflow.operators.reshape import non_empty

DIAGNOSIS = "Diagnosis"


def with_types(slots: tuple[tuple[str, str | None], ...], types: dict[str, str]
               ) -> tuple[tuple[str, str | None], ...]:
    """Procedure slots with the code types of some columns replaced."""
    return tuple((column, types.get(column, code_type)) for column, code_type in slots)


def _loose(code: Column) -> Column:
    """A code without spaces, dots and case."""
    return F.lower(F.translate(code, " .", ""))


def master_codes(diag_master: DataFrame, proc_master: DataFrame) -> DataFrame:
    """(code_type, code) of every code that either master holds."""
    diagnoses = diag_master.select(F.lit(DIAGNOSIS).alias("code_type"),
                                   F.col("diagnosis_code").alias("code"))
    procedures = proc_master.select(F.coalesce("code_type", F.lit("")).alias("code_type"), "code")
    return diagnoses.unionByName(procedures).where(non_empty(F.col("code"))).distinct()


def unmapped_codes(lines: DataFrame, diag_master: DataFrame, proc_master: DataFrame,
                   slots: tuple[tuple[str, str | None], ...] = PROCEDURE_SLOTS) -> DataFrame:
    """Codes of claim lines that no master row equals, with the rows and members
    that have them and the master code that was probably meant.

    A row that repeats a code in several slots counts once. Codes the masters
    know are dropped before anything is shuffled, so only the unknown ones are
    counted. The suggestion ignores spaces, dots and case; of several master
    codes the lowest is given.
    """
    known = master_codes(diag_master, proc_master)

    def coded(code: str, code_type: Column) -> Column:
        return F.struct(F.coalesce(code_type, F.lit("")).alias("code_type"), F.col(code).alias("code"))

    found = [coded(f"svc_diag_{i}_code", F.lit(DIAGNOSIS)) for i in range(1, DIAG_SLOTS + 1)]
    found += [coded(c, F.col(PROCEDURE_TYPE_COLUMN) if t is None else F.lit(t)) for c, t in slots]
    filled = F.array_distinct(F.filter(F.array(*found), lambda c: non_empty(c["code"])))
    used = lines.select("dw_member_id", F.inline(filled))
    unknown = used.join(known, ["code_type", "code"], "left_anti")
    # Per member first, so that a frequent code is counted by many tasks.
    counted = (unknown.groupBy("code_type", "code", "dw_member_id").agg(F.count(F.lit(1)).alias("n"))
                      .groupBy("code_type", "code").agg(F.sum("n").alias("lines"),
                                                        F.count(F.lit(1)).alias("members")))
    loose = known.groupBy(F.lower("code_type").alias("_type"), _loose(F.col("code")).alias("_code")
                          ).agg(F.min("code").alias("suggested_code"))
    return counted.join(loose, (F.lower("code_type") == F.col("_type"))
                        & (_loose(F.col("code")) == F.col("_code")), "left").select(
        "code_type", "code", "lines", "members", "suggested_code")

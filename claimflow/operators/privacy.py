"""Research extracts of claims that name no member."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.dates import age_at
from claimflow.operators.settlement import once_per_record

# Ages above 89 are rare enough to point to a person.
OLDEST_AGE = 89
BLOCK = 64


def _hidden_bytes(spark: SparkSession, value: bytes) -> Column:
    """``value`` read from a one-row table when the query runs, so that it shows
    neither in query plans nor in event logs, as a literal would."""
    return spark.createDataFrame([(bytearray(value),)], "b binary").select("b").scalar()


def pseudonym(value: Column, secret: bytes, spark: SparkSession) -> Column:
    """HMAC-SHA-256 of a text under ``secret``, in hex.

    Equal texts give equal pseudonyms. Without the secret nobody can compute
    the pseudonym of a known id and so find its rows.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    if len(secret) > BLOCK:
        raise ValueError(f"the secret may have at most {BLOCK} bytes")
    key = secret.ljust(BLOCK, b"\0")
    inner = _hidden_bytes(spark, bytes(b ^ 0x36 for b in key))
    outer = _hidden_bytes(spark, bytes(b ^ 0x5C for b in key))
    digest = F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256)
    return F.sha2(F.concat(outer, F.unhex(digest)), 256)


def deidentified_claims(lines: DataFrame, secret: bytes) -> DataFrame:
    """Claim lines with a pseudonym for the member and days since the member's
    first service instead of dates.

    Ages above 89 are given as 90; sex is F, M or U. Only the columns built
    here leave, each claim line once.
    """
    service = F.col("svc_service_frm_date")
    first = lines.groupBy("dw_member_id").agg(F.min(service).alias("first_service")).withColumn(
        "person_key", pseudonym(F.col("dw_member_id"), secret, lines.sparkSession))
    sex = F.upper(F.trim("mbr_gender"))
    age = F.when(service.isNotNull(), age_at("mbr_dob", service))
    kept = ["svc_diag_1_code", "svc_procedure_type", "svc_procedure_code", "rev_paid_amt"]
    single = once_per_record(lines, "dw_member_id", "svc_service_frm_date", "mbr_dob",
                             "mbr_gender", *kept)
    return single.join(first, "dw_member_id").select(
        "person_key", F.year(service).alias("service_year"),
        F.datediff(service, "first_service").alias("day_offset"),
        F.when(age > OLDEST_AGE, OLDEST_AGE + 1).otherwise(age).alias("age"),
        F.when(sex.isin("F", "M"), sex).otherwise("U").alias("sex"), *kept)

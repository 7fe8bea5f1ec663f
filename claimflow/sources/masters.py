"""Grouping master files: pipe-delimited, quoted, all text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

# The CSV reader maps both an unquoted empty field and "" to its nullValue;
# a character data never holds keeps '' apart from NULL.
NULL_SENTINEL = "\u0000"

# Diagnosis master columns, in file order.
DIAGNOSIS_MASTER_COLUMNS = (
    "seq", "diagnosis_code", "description", "super_grouper_id", "super_grouper_desc",
    "grouper_id", "grouper_desc", "old_grouper_id", "old_grouper_desc",
    "old_sub_grouper_desc", "is_icd10", "version",
)

# Procedure master columns, in file order: eight described fields, ten
# reserved ones, then the sub-grouper id and the version.
PROCEDURE_MASTER_COLUMNS = (
    ("seq", "code", "short_desc", "long_desc", "code_type", "grouper_id",
     "grouper_desc", "sub_grouper_desc")
    + tuple(f"reserved_{i}" for i in range(8, 18))
    + ("sub_grouper_id", "version")
)


def master_schema(columns) -> StructType:
    return StructType([StructField(c, StringType()) for c in columns])


def scan_master(spark: SparkSession, path: str | list[str], columns=DIAGNOSIS_MASTER_COLUMNS,
                sep: str = "|", multiline: bool = False) -> DataFrame:
    """Read a delimited, quoted master into its string columns.

    Lines starting with '#' and empty lines are skipped. A separator inside
    quotes is data, doubled quotes inside quotes are one quote, an empty
    unquoted or absent trailing field is NULL and ``""`` is ''.
    """
    return (spark.read
            .option("sep", sep)
            .option("quote", '"')
            .option("escape", '"')
            .option("comment", "#")
            .option("header", "false")
            .option("nullValue", NULL_SENTINEL)
            .option("emptyValue", "")
            .option("mode", "PERMISSIVE")
            .option("multiLine", str(multiline).lower())
            .option("lineSep", "\n")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .schema(master_schema(columns))
            .csv(path))

"""Raw feed files: records ended by a multi-character delimiter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.functions.strings import RECORD_DELIMITER, split_tokens


def scan_records(spark: SparkSession, path: str | list[str],
                 delimiter: str = RECORD_DELIMITER, schema: str | None = None) -> DataFrame:
    """Records of delivered feed files, one row per record.

    The text source splits on ``delimiter`` itself, so records may hold line
    feeds, carriage returns and the field separator, and large files split
    across tasks without breaking a record. Nothing after the final delimiter
    means no empty trailing record. Columns: ``file_name`` (the file's base
    name), ``value``, plus any partition columns of the folder layout, typed
    by ``schema`` when given (e.g. ``"value string, delivery string"``).
    """
    reader = spark.read.option("lineSep", delimiter)
    if schema:
        reader = reader.schema(schema)
    df = reader.text(path)
    return df.select(F.col("_metadata.file_name").alias("file_name"), "*")


def scan_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Plain newline-ended lines with their file name."""
    return spark.read.text(path).select(F.col("_metadata.file_name").alias("file_name"), "*")


def first_record_fields(records: DataFrame) -> DataFrame:
    """The positioned fields of each delivered file's first record only.

    The first record has the lowest ``line_no``, then the lowest ``record_id``,
    blank records included. The lowest line numbers are found without reading
    any text, so looking at a new feed costs little.
    """
    first_lines = records.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
    first = records.join(first_lines, ["file_name", "line_no"]).groupBy("file_name").agg(
        F.min_by("value", "record_id").alias("value"))
    return first.select("file_name", F.posexplode(split_tokens(F.col("value"))).alias("pos", "token")
                        ).select("file_name", (F.col("pos") + 1).cast("int").alias("position"), "token")

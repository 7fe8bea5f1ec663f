"""Writers for cleansed tables: CSV, joined text lines and sequence files.

Every writer replaces its target folder through Spark's overwrite mode and
writes in parallel, one part per partition; a single part only on request.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

# Reader setting that keeps '' apart from NULL when reading CSV back.
NULL_SENTINEL = "\u0000"


def _single(df: DataFrame, single_file: bool) -> DataFrame:
    return df.coalesce(1) if single_file else df


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Headerless CSV, replacing the folder.

    Text holding a comma, quote or line break is quoted with inner quotes
    doubled; NULL is an empty field and '' is written as ``""``; dates are
    yyyy-MM-dd.
    """
    (_single(df, single_file).write.mode("overwrite")
        .option("header", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("dateFormat", "yyyy-MM-dd")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back :func:`write_csv` output with the table's schema.

    An unquoted empty field is NULL and ``""`` is ''. The CSV reader maps both
    to its ``nullValue``, so that is set to a character data never holds.
    """
    return (spark.read
            .option("header", "false")
            .option("nullValue", NULL_SENTINEL)
            .option("emptyValue", "")
            .option("quote", '"')
            .option("escape", '"')
            .option("multiLine", "true")
            .option("lineSep", "\n")
            .option("dateFormat", "yyyy-MM-dd")
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .schema(schema)
            .csv(path))


def _without_exponent(text: Column) -> Column:
    """Number text such as -1.25E-7 in plain decimals, from its own digits."""
    digits = F.regexp_replace(F.regexp_replace(text, r"E.*|[-.]", ""), r"(?<=.)0+\z", "")
    power = F.regexp_extract(text, r"E(-?\d+)", 1).try_cast("int")
    point = power + 1  # digits before the decimal point
    plain = (F.when(power < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
              .when(F.length(digits) <= point, F.rpad(digits, point, F.lit("0")))
              .otherwise(F.concat(F.substring(digits, F.lit(1), point), F.lit("."),
                                  F.substring(digits, point + 1, F.length(digits)))))
    return F.concat(F.when(text.startswith("-"), "-").otherwise(""), plain)


def plain_text(c: Column, data_type) -> Column:
    """A value as text: dates yyyy-MM-dd, numbers in their shortest plain decimal
    form, so whole ones have no point."""
    text = c.cast("string")
    if isinstance(data_type, (DoubleType, FloatType)):
        return F.when(text.contains("E"), _without_exponent(text)).otherwise(
            F.regexp_replace(text, r"\.0\z", ""))
    return text


def joined_line(df: DataFrame, sep: str = ",", null_text: str = "") -> Column:
    """Every column as text, in order, joined by ``sep``; NULL as ``null_text``.

    Data is left untouched: no quoting or escaping.
    """
    parts = [F.coalesce(plain_text(F.col(f"`{f.name}`"), f.dataType), F.lit(null_text))
             for f in df.schema.fields]
    return F.concat_ws(sep, *parts)


def as_lines(df: DataFrame, sep: str = ",", null_text: str = "") -> DataFrame:
    return df.select(joined_line(df, sep, null_text).alias("value"))


def write_text(df: DataFrame, path: str, sep: str = ",", null_text: str = "",
               single_file: bool = False) -> DataFrame:
    """Write each row as one joined line, line-feed terminated; returns the lines."""
    lines = as_lines(df, sep, null_text)
    _single(lines, single_file).write.mode("overwrite").option("lineSep", "\n").text(path)
    return lines


def write_sequence_file(df: DataFrame, path: str, sep: str = ",",
                        null_text: str = "") -> None:
    """Key-value sequence file of (empty key, joined line), replacing the folder.

    Spark's sequence-file writer refuses an existing folder. So the parts are
    first written beside the target; then the target is replaced by an empty
    text table with Spark's overwrite mode, and the parts take that table's place.
    """
    spark, target = df.sparkSession, path.rstrip("/")
    beside = f"{target}-parts-{uuid.uuid4().hex[:12]}"
    (as_lines(df, sep, null_text).select(F.lit("").alias("key"), "value").rdd
        .map(tuple).saveAsSequenceFile(beside))
    spark.createDataFrame([], "value string").write.mode("overwrite").text(target)

    def hadoop_path(name: str):
        return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)

    files = hadoop_path(target).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def parts(folder: str) -> list:
        # Listed, not matched by a pattern: a folder's name may hold * or ?.
        found = [status.getPath() for status in files.listStatus(hadoop_path(folder))]
        return [part for part in found if part.getName().startswith("part-")]

    for placeholder in parts(target):
        files.delete(placeholder, False)
    for part in parts(beside):
        if not files.rename(part, hadoop_path(f"{target}/{part.getName()}")):
            raise OSError(f"{part} could not be moved to {target}")
    files.delete(hadoop_path(beside), True)


def read_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    """Read back :func:`write_sequence_file` output as (key, value) text."""
    text = "org.apache.hadoop.io.Text"
    return spark.createDataFrame(spark.sparkContext.sequenceFile(path, text, text),
                                 "key string, value string")

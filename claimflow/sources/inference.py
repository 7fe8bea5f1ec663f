"""Layout proposals for raw feeds that come without one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.functions.formats import INT_PATTERN, field_is_valid
from claimflow.functions.strings import FIELD_SEPARATOR, is_blank_record, split_fields

# Types from narrow to wide. Whatever fits a whole-number type also fits the
# ones after it, up to double.
NUMBERS = {"byte": "tinyint", "short": "smallint", "int": "int", "long": "bigint"}
TYPES = ("boolean", *NUMBERS, "double", "date", "string")
# Digits after a leading zero are a code, as in 00420, not a number.
CODE_PATTERN = r"\A[-+]?0[0-9]"
FITTING_PERCENT = 95


def narrowest_type(x: Column) -> Column:
    """The first of ``TYPES`` that a non-empty field fits."""
    found = F.when(F.lower(x).isin("true", "false"), "boolean")
    number = ~x.rlike(CODE_PATTERN)
    for name, spark_type in NUMBERS.items():
        found = found.when(number & x.rlike(INT_PATTERN)
                           & x.try_cast(spark_type).isNotNull(), name)
    return (found.when(number & field_is_valid(x, "double"), "double")
                 .when(field_is_valid(x, "date"), "date").otherwise("string"))


def infer_layouts(records: DataFrame, feed: str = "feed", value: str = "value",
                  order: str = "record_id", separator: str = FIELD_SEPARATOR,
                  percent: int = FITTING_PERCENT) -> DataFrame:
    """Each feed's fields by position: the first record's value, how many records
    fill it, and the narrowest type that ``percent`` of the filled fields fit.

    A feed is as wide as most of its records; of equally common widths the
    larger counts. Every field is put into its own narrowest type, so one small
    count per type and position is all that tasks exchange.
    """
    read = records.where(~is_blank_record(F.col(value)))
    split = read.select(F.col(feed).alias("feed"), F.col(order).alias("_at"),
                        split_fields(F.col(value), separator).alias("_fields"))
    widths = (split.groupBy("feed", F.size("_fields").alias("_width"))
                   .agg(F.count(F.lit(1)).alias("_n"), F.min("_at").alias("_at"))
                   .groupBy("feed").agg(F.max_by("_width", F.struct("_n", "_width")).alias("_width"),
                                        F.min("_at").alias("_at")))
    layouts = split.withColumnRenamed("_fields", "_first").join(widths, ["feed", "_at"])
    field = F.col("_field")
    counts = (split.select("feed", F.posexplode("_fields").alias("_pos", "_field"))
                   .groupBy("feed", "_pos", F.when(field != "", narrowest_type(field)).alias("_type"))
                   .agg(F.count(F.lit(1)).alias("_n"))
                   .groupBy("feed", "_pos").agg(
                       F.coalesce(F.sum(F.when(F.col("_type").isNotNull(), F.col("_n"))),
                                  F.lit(0)).alias("filled"),
                       *[F.coalesce(F.sum(F.when(F.col("_type") == t, F.col("_n"))),
                                    F.lit(0)).alias(t) for t in TYPES]))
    proposed, numbers = F.when(F.col("filled") == 0, "string"), F.lit(0)
    for t in TYPES[:-1]:
        fitting = F.col(t)
        if t in NUMBERS or t == "double":
            fitting = numbers = numbers + fitting
        proposed = proposed.when(100 * fitting >= percent * F.col("filled"), t)
    return counts.join(layouts, "feed").where(F.col("_pos") < F.col("_width")).select(
        "feed", (F.col("_pos") + 1).cast("int").alias("position"),
        F.get("_first", F.col("_pos")).alias("first_value"), "filled",
        proposed.otherwise("string").alias("type"))

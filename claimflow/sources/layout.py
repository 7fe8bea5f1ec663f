"""Layout-driven typing of raw feed records.

A layout is the ordered list of a feed's columns with their types. Records are
split once on the field separator; validity is checked for all fields in one
higher-order expression, so a wide layout does not copy the split into every
predicate, and the typed columns are built in one projection.

Record outcomes:

* ``skipped``  - only spaces, tabs, CR or LF;
* ``short``    - fewer fields than the layout (fields past it are dropped);
* ``invalid``  - at least one field fails its format;
* ``accepted`` - everything else.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from claimflow.functions.formats import (
    field_is_valid, layout_type, spark_type, typed_field, zero_default_field)
from claimflow.functions.strings import FIELD_SEPARATOR, is_blank_record, split_fields

FIELDS = "_fields"
STATUS = "_status"
ERRORS = "_errors"


@dataclass(frozen=True)
class Layout:
    """Ordered (name, type) pairs; types are the layout type names."""

    columns: tuple[tuple[str, str], ...]

    @property
    def names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def types(self) -> list[str]:
        return [t for _, t in self.columns]

    @property
    def width(self) -> int:
        return len(self.columns)

    @classmethod
    def from_schema(cls, schema: StructType) -> "Layout":
        """The layout of a typed table: its columns and types, in order."""
        return cls(tuple((f.name, layout_type(f.dataType.simpleString()))
                         for f in schema.fields))

    @classmethod
    def from_pairs(cls, pairs) -> "Layout":
        return cls(tuple((str(n), str(t)) for n, t in pairs))

    def with_types(self, types: dict[str, str]) -> "Layout":
        """The layout with other types for the columns named in ``types``."""
        return Layout(tuple((n, types.get(n, t)) for n, t in self.columns))

    def spark_schema(self) -> StructType:
        from pyspark.sql.types import _parse_datatype_string
        return StructType([StructField(n, _parse_datatype_string(spark_type(t)))
                           for n, t in self.columns])


# Layout file columns: position; name; display name; stored name; type;
# format; parent. Lines starting with '#' are comments.
LAYOUT_FILE_SCHEMA = StructType([
    StructField("position", StringType()),
    StructField("name", StringType()),
    StructField("display_name", StringType()),
    StructField("stored_name", StringType()),
    StructField("type", StringType()),
    StructField("format", StringType()),
    StructField("parent", StringType()),
])


def read_layout_table(spark: SparkSession, path: str) -> DataFrame:
    """A ';'-separated layout file as (position, name, type) rows.

    Comment lines are dropped, quotes around names are removed, names and
    types are trimmed and types lower-cased.
    """
    raw = (spark.read
           .option("sep", ";")
           .option("comment", "#")
           .option("quote", '"')
           .option("mode", "PERMISSIVE")
           .schema(LAYOUT_FILE_SCHEMA)
           .csv(path))
    return (raw.where(F.col("name").isNotNull())
               .select(F.trim(F.col("position")).try_cast("int").alias("position"),
                       F.trim(F.translate("name", '"', "")).alias("name"),
                       F.lower(F.trim(F.col("type"))).alias("type")))


# Job settings files: key;value lines, '#' lines are comments.
KEY_VALUE_SCHEMA = StructType([StructField("key", StringType()), StructField("value", StringType())])


def read_key_values(spark: SparkSession, path: str) -> DataFrame:
    """A ';'-separated key/value settings file as (key, value) rows, both
    trimmed; comment lines and lines without a key are dropped."""
    raw = (spark.read.option("sep", ";").option("comment", "#").option("quote", '"')
           .schema(KEY_VALUE_SCHEMA).csv(path))
    return (raw.select(F.trim("key").alias("key"), F.trim("value").alias("value"))
               .where(F.col("key").isNotNull() & (F.col("key") != F.lit(""))))


def read_layout(spark: SparkSession, path: str) -> Layout:
    """The layout a file declares, in position order.

    A layout has one row per column, so bringing it to the driver is bounded
    by the feed's width, not its size.
    """
    rows = read_layout_table(spark, path).orderBy("position").collect()
    return Layout.from_pairs((r["name"], r["type"] or "string") for r in rows)


def _field_valid(x: Column, t: Column, kinds: set[str]) -> Column:
    """Validity of one present field ``x`` whose layout type ``t`` is one of ``kinds``."""
    valid = F.when(x == F.lit(""), F.lit(True))
    for kind in sorted(kinds - {"string"}):
        valid = valid.when(t == F.lit(kind), field_is_valid(x, kind))
    return valid.otherwise(F.lit(True))


def field_errors(fields: Column, layouts: "list[Layout]", *, names: Column, types: Column,
                 width: Column) -> Column:
    """Array of (field, type, value) for every invalid field of a record, then the
    first missing field of a short record, with value NULL.

    ``names``, ``types`` and ``width`` are those of the record's own layout, one
    of ``layouts``; as columns they let one pass check records of several feeds.
    """
    kinds = {t for layout in layouts for t in layout.types}

    def error(at: Column, value: Column) -> Column:
        return F.struct(F.get(names, at).alias("field"), F.get(types, at).alias("type"),
                        value.alias("value"))

    def errors(split: Column) -> Column:
        checked = F.transform(
            F.slice(split, F.lit(1), width),
            lambda x, i: F.when(~_field_valid(x, F.get(types, i), kinds), error(i, x)))
        missing = F.when(F.size(split) < width, error(F.size(split), F.lit(None).cast("string")))
        return F.filter(F.concat(checked, F.array(missing)), lambda e: e.isNotNull())

    # As the argument of a function the record is split once, however often it is used.
    return F.get(F.transform(F.array(fields), errors), F.lit(0))


def record_status(value: Column, fields: Column, errors: Column, width: Column | int) -> Column:
    width_col = width if isinstance(width, Column) else F.lit(width)
    return (F.when(is_blank_record(value), F.lit("skipped"))
             .when(F.size(fields) < width_col, F.lit("short"))
             .when(F.size(errors) > 0, F.lit("invalid"))
             .otherwise(F.lit("accepted")))


def check_records(records: DataFrame, layout: Layout, value_col: str = "value",
                  separator: str = FIELD_SEPARATOR) -> DataFrame:
    """Records with their split fields, field errors and outcome added."""
    split = records.withColumn(FIELDS, split_fields(F.col(value_col), separator))
    errors = field_errors(F.col(FIELDS), [layout], width=F.lit(layout.width),
                          names=F.array(*[F.lit(n) for n in layout.names]),
                          types=F.array(*[F.lit(t) for t in layout.types]))
    return (split.withColumn(ERRORS, errors)
                 .withColumn(STATUS, record_status(F.col(value_col), F.col(FIELDS),
                                                   F.col(ERRORS), layout.width)))


def check_mixed_records(records: DataFrame, layouts: dict[str, Layout], feed_col: str = "feed",
                        value_col: str = "value",
                        separator: str = FIELD_SEPARATOR) -> DataFrame:
    """As :func:`check_records` for records of several feeds in one pass.

    Each record is checked against its feed's layout, chosen per row; records
    of a feed without a layout get status 'unknown_feed'.
    """
    feed = F.col(feed_col)

    def pick(values):
        expr = None
        for name, v in values.items():
            expr = F.when(feed == F.lit(name), v) if expr is None else expr.when(
                feed == F.lit(name), v)
        return expr

    names = pick({f: F.array(*[F.lit(n) for n in lay.names]) for f, lay in layouts.items()})
    types = pick({f: F.array(*[F.lit(t) for t in lay.types]) for f, lay in layouts.items()})
    width = pick({f: F.lit(lay.width) for f, lay in layouts.items()})
    split = records.withColumn(FIELDS, split_fields(F.col(value_col), separator))
    errors = field_errors(F.col(FIELDS), list(layouts.values()), names=names, types=types,
                          width=F.coalesce(width, F.lit(0)))
    status = F.when(width.isNull(), F.lit("unknown_feed")).otherwise(
        record_status(F.col(value_col), F.col(FIELDS), F.col(ERRORS), width))
    return split.withColumn(ERRORS, errors).withColumn(STATUS, status)


def typed_columns(layout: Layout, lenient: bool = False,
                  empty_text_as_null: bool = False) -> list[Column]:
    """Typed layout columns from the split fields.

    Empty text is '' unless ``empty_text_as_null``, which some feeds expect.
    """
    fields = F.col(FIELDS)
    cols = []
    for i, (n, t) in enumerate(layout.columns):
        c = typed_field(F.get(fields, i), t, strip_quotes=True, lenient=lenient)
        if empty_text_as_null and t == "string":
            c = F.nullif(c, F.lit(""))
        cols.append(c.alias(n))
    return cols


def accepted_records(checked: DataFrame, layout: Layout, keep: list[str]) -> DataFrame:
    """Accepted records as typed layout columns, after the ``keep`` columns."""
    return (checked.where(F.col(STATUS) == F.lit("accepted"))
                   .select(*[F.col(k) for k in keep], *typed_columns(layout)))


def type_records(records: DataFrame, layout: Layout, keep: list[str],
                 value_col: str = "value") -> DataFrame:
    """Split, validate and type records; only accepted records are returned."""
    return accepted_records(check_records(records, layout, value_col), layout, keep)


def rejected_fields(checked: DataFrame, keep: list[str]) -> DataFrame:
    """One row per failing field of an invalid record, one per short record.

    Columns: the ``keep`` columns, ``field``, ``type`` and ``value`` (the raw
    text). A short record gives field NULL, type 'record' and its field count.
    """
    record = F.struct(F.lit(None).cast("string").alias("field"), F.lit("record").alias("type"),
                      F.size(F.col(FIELDS)).cast("string").alias("value"))
    rejects = F.when(F.col(STATUS) == F.lit("short"), F.array(record)).otherwise(F.col(ERRORS))
    return (checked.where(F.col(STATUS).isin("invalid", "short"))
                   .select(*keep, F.inline(rejects)))


def lenient_records(records: DataFrame, layout: Layout, keep: list[str],
                    value_col: str = "value", empty_text_as_null: bool = False) -> DataFrame:
    """Every non-blank record typed; an invalid or missing field becomes NULL.

    With ``empty_text_as_null`` empty text fields are NULL too.
    """
    split = (records.where(~is_blank_record(F.col(value_col)))
                    .withColumn(FIELDS, split_fields(F.col(value_col))))
    return split.select(*keep, *typed_columns(layout, lenient=True,
                                              empty_text_as_null=empty_text_as_null))


def zero_default_records(records: DataFrame, layout: Layout, keep: list[str],
                         value_col: str = "value") -> DataFrame:
    """Every non-blank record typed with no format check.

    Text stays exactly as delivered, dates stay text, empty numbers become 0
    and unconvertible numbers NULL.
    """
    split = (records.where(~is_blank_record(F.col(value_col)))
                    .withColumn(FIELDS, split_fields(F.col(value_col))))
    fields = F.col(FIELDS)
    cols = [zero_default_field(F.get(fields, i), t).alias(n)
            for i, (n, t) in enumerate(layout.columns)]
    return split.select(*keep, *cols)


def fail_on_invalid(checked: DataFrame) -> DataFrame:
    """A filter that stops the job at the first invalid or short record.

    The error names the failing field, its layout type and its raw value. The
    check sits in a filter so the optimizer cannot prune it away.
    """
    first = F.get(F.col(ERRORS), 0)
    value = F.coalesce(first["value"], F.concat(
        F.lit("missing, the record has only "), F.size(F.col(FIELDS)).cast("string"),
        F.lit(" fields")))
    message = F.concat(F.lit("Invalid format for field: "), first["field"],
                       F.lit(" Type: "), first["type"], F.lit(" Value: "), value)
    bad = F.col(STATUS).isin("short", "invalid")
    return checked.where(F.when(bad, F.raise_error(message)).otherwise(F.lit(True)))


__all__ = [
    "Layout", "read_layout", "read_key_values", "read_layout_table", "check_records", "type_records",
    "accepted_records", "rejected_fields", "check_mixed_records", "lenient_records", "zero_default_records",
    "fail_on_invalid", "field_errors",
]

"""Projections, constants, filters, unions, partitioning and latest rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Order that picks a member's latest eligibility span: all descending, NULL
# lowest. The unique record id last makes the pick deterministic.
LATEST_SPAN_ORDER = ("ins_med_term_date", "ins_med_eff_date", "mbr_relationship_code",
                     "ins_emp_group_id", "dw_record_id")


def project_columns(df: DataFrame, columns: list[str], renames: dict[str, str] | None = None
                    ) -> DataFrame:
    """Keep ``columns`` in order, renaming per ``renames`` (old → new)."""
    renames = renames or {}
    return df.select(*[F.col(c).alias(renames.get(c, c)) for c in columns])


def add_constants(df: DataFrame, constants: dict[str, object]) -> DataFrame:
    """Literal columns added in one projection."""
    return df.withColumns({name: F.lit(value) for name, value in constants.items()})


def non_empty(c: Column) -> Column:
    return c.isNotNull() & (c != F.lit(""))


def filter_rows(df: DataFrame, equals: dict[str, str] | None = None,
                prefixes: dict[str, str] | None = None,
                non_empty_cols: list[str] | None = None) -> DataFrame:
    """Rows matching every equality, prefix and non-empty predicate.

    Equality predicates reach the Parquet scan as pushed filters.
    """
    cond = F.lit(True)
    for c, v in (equals or {}).items():
        cond = cond & (F.col(c) == F.lit(v))
    for c, p in (prefixes or {}).items():
        cond = cond & F.col(c).startswith(p)
    for c in non_empty_cols or []:
        cond = cond & non_empty(F.col(c))
    return df.where(cond)


def relax_nullability(df: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` declared nullable; values unchanged."""
    return df.withColumns({c: F.when(F.col(c).isNotNull(), F.col(c)) for c in columns})


def repartition_by_key(df: DataFrame, key: str, partitions: int) -> DataFrame:
    """Hash-partition by ``key``; equal keys of any table partitioned the same
    way land in the same partition number."""
    return df.repartition(partitions, key)


def pad_to(df: DataFrame, names: list[str], fill) -> DataFrame:
    """Columns renamed by position to ``names``; missing ones filled with ``fill``."""
    cols = [F.col(f"`{c}`").alias(n) for c, n in zip(df.columns, names)]
    cols += [F.lit(fill).cast("string").alias(n) for n in names[len(df.columns):]]
    return df.select(*cols)


def union_all_padded(a: DataFrame, b: DataFrame, fill: object = "") -> DataFrame:
    """Positional union keeping duplicates; the narrower side padded with ``fill``."""
    names = a.columns if len(a.columns) >= len(b.columns) else b.columns
    return pad_to(a, names, fill).union(pad_to(b, names, fill))


def union_distinct_padded(a: DataFrame, b: DataFrame) -> DataFrame:
    """Positional union without duplicate rows; the narrower side padded with NULL."""
    return union_all_padded(a, b, None).distinct()


def latest_per_key(df: DataFrame, key: str = "dw_member_id",
                   order: tuple[str, ...] = LATEST_SPAN_ORDER) -> DataFrame:
    """Each key's first row by ``order`` descending, NULL lowest.

    An aggregate (``max_by`` over a struct of the order columns) rather than a
    window, so a key with very many rows is combined on the map side instead
    of being sorted in one task. Struct ordering compares field by field with
    NULL lowest, text as UTF-8 bytes.
    """
    cols = df.columns
    best = F.max_by(F.struct(*[F.col(f"`{c}`") for c in cols]),
                    F.struct(*[F.col(c) for c in order]))
    return df.groupBy(key).agg(best.alias("_r")).select(*[F.col(f"_r.`{c}`").alias(c)
                                                         for c in cols])

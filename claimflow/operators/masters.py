"""Grouping masters: validation, dimensions and grouper dictionaries.

Masters are small, fixed code lists, but they may repeat a key. The winner of
a repeated key is chosen by the master's ``seq`` read as a whole number: the
highest for dimensions and lookups, the lowest for dictionaries. Each choice
is an aggregate with partial aggregation, not a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNGROUPABLE = "Ungroupable"


def seq_number(c: str = "seq") -> Column:
    """``seq`` text as a whole number for ordering."""
    return F.col(c).try_cast("decimal(38,0)")


def _blank(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(""))


def _latest(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Per key, the ``values`` of the row with the highest numeric seq."""
    winner = F.max_by(F.struct(*[F.col(v) for v in values]), seq_number())
    return (df.groupBy(*keys).agg(winner.alias("_w"))
              .select(*keys, *[F.col(f"_w.{v}").alias(v) for v in values]))


def diagnosis_rows(diag_master: DataFrame, fallback: bool = True) -> DataFrame:
    """Master rows with a non-empty code, NULL read as '', and (optionally) an
    empty grouper description taking the super-grouper's."""
    rows = diag_master.where(F.col("diagnosis_code").isNotNull()
                             & (F.col("diagnosis_code") != F.lit("")))
    cols = {c: _blank(c) for c in ("seq", "grouper_id", "grouper_desc",
                                    "super_grouper_id", "super_grouper_desc")}
    rows = rows.withColumns(cols)
    if fallback:
        rows = rows.withColumn("grouper_desc", F.when(F.col("grouper_desc") == F.lit(""),
                                                      F.col("super_grouper_desc"))
                                                .otherwise(F.col("grouper_desc")))
    return rows


DIAGNOSIS_VALUES = ["seq", "grouper_id", "grouper_desc", "super_grouper_id", "super_grouper_desc"]


def diagnosis_dimension(diag_master: DataFrame, fallback: bool = True) -> DataFrame:
    """One row per diagnosis code, latest master row winning.

    With ``fallback`` an empty grouper description takes the super-grouper's;
    lookups use the dimension without it.
    """
    rows = diagnosis_rows(diag_master, fallback)
    return _latest(rows, ["diagnosis_code"], DIAGNOSIS_VALUES)


PROCEDURE_VALUES = ["seq", "grouper_id", "grouper_desc", "sub_grouper_id", "sub_grouper_desc"]


def procedure_dimension(proc_master: DataFrame, fallback: bool = True) -> DataFrame:
    """One row per (code, code type), latest master row winning.

    With ``fallback`` an empty sub-grouper description takes the grouper's.
    """
    rows = proc_master.where(F.col("code").isNotNull() & (F.col("code") != F.lit("")))
    rows = rows.withColumns({c: _blank(c) for c in PROCEDURE_VALUES})
    if fallback:
        rows = rows.withColumn("sub_grouper_desc",
                               F.when(F.col("sub_grouper_desc") == F.lit(""),
                                      F.col("grouper_desc"))
                                .otherwise(F.col("sub_grouper_desc")))
    return _latest(rows, ["code", "code_type"], PROCEDURE_VALUES)


def grouper_dictionaries(diag_master: DataFrame) -> DataFrame:
    """(kind, id, description): each grouper and super-grouper id with the
    description of its earliest master row (lowest numeric seq)."""
    rows = diagnosis_rows(diag_master, fallback=True).withColumn("_seq", seq_number())

    def first_desc(kind: str, id_col: str, desc_col: str) -> DataFrame:
        return (rows.where(F.col(id_col) != F.lit(""))
                    .groupBy(F.col(id_col).alias("id"))
                    .agg(F.min_by(F.col(desc_col), F.col("_seq")).alias("description"))
                    .select(F.lit(kind).alias("kind"), "id", "description"))

    return (first_desc("grouper", "grouper_id", "grouper_desc")
            .unionByName(first_desc("super_grouper", "super_grouper_id", "super_grouper_desc")))


def validate_master(master: DataFrame, name: str, expected_version: str = "M1.5") -> DataFrame:
    """Counts of rows, rows missing a field and rows of another version.

    Every row is checked, not just the first. Versions compare ignoring case.
    """
    any_null = F.lit(False)
    for c in master.columns:
        any_null = any_null | F.col(c).isNull()
    bad_version = ~F.coalesce(F.upper(F.col("version")) == F.lit(expected_version.upper()),
                              F.lit(False))
    return (master.agg(F.count(F.lit(1)).alias("rows"),
                       F.count_if(any_null).alias("bad_width"),
                       F.count_if(bad_version).alias("bad_version"))
                  .select(F.lit(name).alias("master"), "rows", "bad_width", "bad_version",
                          ((F.col("bad_width") == 0) & (F.col("bad_version") == 0)).alias("valid")))

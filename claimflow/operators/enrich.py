"""Lookups that add member ids and grouping attributes to claim lines.

Grouping lookups are left joins against a deduplicated master dimension,
broadcast after a size check, so claim lines never shuffle for them and a
skewed diagnosis or procedure code costs nothing extra. Row counts never
change: dimension keys are unique. The slots' build sides differ only in
column names, so adaptive execution builds and ships the lookup once and
reuses it for every slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.operators.joins import is_small, maybe_broadcast
from claimflow.operators.masters import UNGROUPABLE, diagnosis_dimension, procedure_dimension

DIAG_SLOTS = 9
DIAG_ATTRS = (("grouper_id", "grouper_id"), ("grouper_desc", "grouper_desc"),
              ("supergrouper_id", "super_grouper_id"),
              ("supergrouper_desc", "super_grouper_desc"))

# Procedure slots: (code column, code type). Slot 1 takes the line's own type.
PROCEDURE_SLOTS = (
    ("svc_procedure_code", None),
    ("svc_rev_code", "Rev Code"),
    ("svc_cpt_code", "CPT4"),
    ("svc_icd_proc_1_code", "ICD9"),
    ("svc_icd_proc_2_code", "ICD9"),
    ("svc_drg_code", "DRG 27"),
    ("svc_hcpcs_code", "HCPCS"),
)
PROCEDURE_TYPE_COLUMN = "svc_procedure_type"
# Slot 1's output columns keep the delivered names.
PROC1_COLUMNS = ("svc_procedure_grouper", "proc1_grouper_desc", "proc1_subgrouper_id",
                 "svc_procedure_sub_grouper")
PROC_ATTRS = ("grouper_id", "grouper_desc", "subgrouper_id", "subgrouper_desc")
PROC_MASTER_ATTRS = ("grouper_id", "grouper_desc", "sub_grouper_id", "sub_grouper_desc")


def join_members(claims: DataFrame, member_ids: DataFrame,
                 key: str = "dw_member_id") -> DataFrame:
    """Claims of known members with their member id appended; others dropped.

    No broadcast hint: the member table grows with the client, so adaptive
    execution picks a broadcast only when it proves small, and splits a hot
    member's partition in a shuffle join. Columns: the claim columns in their
    order, then the member id columns.
    """
    extra = [c for c in member_ids.columns if c != key]
    return claims.join(member_ids, key, "inner").select(
        *[F.col(f"`{c}`") for c in claims.columns], *extra)


def keep_known_members(claims: DataFrame, members: DataFrame,
                       key: str = "dw_member_id") -> DataFrame:
    """Claims whose member key appears in ``members``; a member's several
    spans do not multiply lines."""
    return claims.join(members.select(key), key, "left_semi")


def update_from_table(df: DataFrame, source: DataFrame, key: str, column: str) -> DataFrame:
    """``column`` overwritten from ``source`` by ``key``; unmatched rows get NULL.

    ``source`` must hold one row per key.
    """
    src = source.select(F.col(key).alias("_k"), F.col(column).alias("_v"))
    joined = df.join(src, df[key] == src["_k"], "left")
    return joined.select(*[F.col("_v").alias(c) if c == column else df[c] for c in df.columns])


def _slot_value(matched: Column, value: Column, fill_blank: bool) -> Column:
    if fill_blank:
        value = F.coalesce(F.nullif(value, F.lit("")), F.lit(UNGROUPABLE))
    return F.when(matched, value).otherwise(F.lit(UNGROUPABLE))


def diagnosis_lookup(diag_master: DataFrame) -> DataFrame:
    """Lookup table: code → four attributes, latest row winning, NULL as ''."""
    return diagnosis_dimension(diag_master, fallback=False)


def enrich_diagnoses(lines: DataFrame, diag_master: DataFrame, slots: int = DIAG_SLOTS,
                     fill_blank: bool = False, lookup: DataFrame | None = None) -> DataFrame:
    """Grouper and super-grouper columns for each diagnosis slot.

    Slot 1's four columns replace the delivered ones in place (or are added);
    the others follow in slot order. A miss gives 'Ungroupable'; with
    ``fill_blank`` an empty attribute on a hit does too.
    """
    dim = lookup if lookup is not None else diagnosis_lookup(diag_master)
    small = is_small(dim)
    out = lines
    new_cols: dict[str, Column] = {}
    # Spark leaves joins of more than 100 columns (spark.sql.codegen.maxFields) out of
    # generated code and copies the whole line at each. Several slots therefore bring their
    # attributes as one array each; a single slot keeps columns, so unused ones are pruned.
    as_array = slots > 1
    attrs = [src for _, src in DIAG_ATTRS]
    for i in range(1, slots + 1):
        p = f"_d{i}_"
        values = ([F.array(*attrs).alias(p + "attrs")] if as_array
                  else [F.col(src).alias(p + src) for src in attrs])
        side = maybe_broadcast(dim.select(F.col("diagnosis_code").alias(p + "code"), *values), small)
        out = out.join(side, out[f"svc_diag_{i}_code"] == side[p + "code"], "left")
        matched = F.col(p + ("attrs" if as_array else "code")).isNotNull()
        for at, (name, src) in enumerate(DIAG_ATTRS):
            value = F.get(F.col(p + "attrs"), at) if as_array else F.col(p + src)
            new_cols[f"diag{i}_{name}"] = _slot_value(matched, value, fill_blank)
    return _place(lines, out, new_cols)


def _place(original: DataFrame, joined: DataFrame, new_cols: dict[str, Column]) -> DataFrame:
    """Original columns (replaced in place where named), then the new ones."""
    existing = set(original.columns)
    cols = [new_cols[c].alias(c) if c in new_cols else F.col(f"`{c}`") for c in original.columns]
    cols += [expr.alias(name) for name, expr in new_cols.items() if name not in existing]
    return joined.select(*cols)


def procedure_lookup(proc_master: DataFrame) -> DataFrame:
    """Lookup table: (code, type) → four attributes, latest row winning."""
    return procedure_dimension(proc_master, fallback=False)


def enrich_procedures(lines: DataFrame, proc_master: DataFrame,
                      lookup: DataFrame | None = None,
                      slots: tuple[tuple[str, str | None], ...] = PROCEDURE_SLOTS) -> DataFrame:
    """Grouper and sub-grouper columns for the seven procedure slots.

    ``slots`` gives each slot's code column and code type; a client coding in
    ICD-10 passes that type for the procedure slots.

    Slot 1 is looked up by the line's code and type and fills the delivered
    grouping columns in place; slots 2-7 use a fixed type each and are
    appended as ``proc{j}_*``. A miss gives 'Ungroupable'.
    """
    dim = lookup if lookup is not None else procedure_lookup(proc_master)
    small = is_small(dim)
    out = lines
    new_cols: dict[str, Column] = {}
    for j, (code_col, code_type) in enumerate(slots, start=1):
        p = f"_p{j}_"
        side = dim
        if code_type is not None:
            side = side.where(F.col("code_type") == F.lit(code_type))
        side = side.select(F.col("code").alias(p + "code"), F.col("code_type").alias(p + "type"),
                           *[F.col(a).alias(p + a) for a in PROC_MASTER_ATTRS])
        side = maybe_broadcast(side, small)
        cond = out[code_col] == side[p + "code"]
        if code_type is None:
            cond = cond & (out[PROCEDURE_TYPE_COLUMN] == side[p + "type"])
        out = out.join(side, cond, "left")
        matched = F.col(p + "code").isNotNull()
        names = PROC1_COLUMNS if j == 1 else tuple(f"proc{j}_{a}" for a in PROC_ATTRS)
        for name, src in zip(names, PROC_MASTER_ATTRS):
            new_cols[name] = _slot_value(matched, F.col(p + src), False)
    return _place(lines, out, new_cols)


def lookup_primary_diagnosis(lines: DataFrame, diag_master: DataFrame) -> DataFrame:
    """Slot 1 only: the primary diagnosis code's four grouping attributes."""
    return enrich_diagnoses(lines, diag_master, slots=1)

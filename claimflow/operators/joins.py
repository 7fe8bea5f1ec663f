"""Join helpers: size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table (rows) shipped whole to every task. Grouping masters
# hold a few thousand codes; a full ICD-10 code list is under 100,000.
MAX_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The count is a small job over a lookup table. A larger table is returned
    unmarked, so the join falls back to a shuffle join (or adaptive execution
    broadcasts it if it proves small at run time).
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def is_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (a count job)."""
    return df.count() <= max_rows


def maybe_broadcast(df: DataFrame, small: bool) -> DataFrame:
    return F.broadcast(df) if small else df

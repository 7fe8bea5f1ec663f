"""Every query with reference SQL returns what the SQL states (DuckDB)."""

from __future__ import annotations

import pytest

from claimflow.plans import catalog
from claimflow.plans.reference import functions_with_sql, reference_sql
from claimflow.streaming import catalog as stream_catalog
from tests.conftest import assert_same_rows, duckdb_tables

CASES = [(m, n, f) for m in (catalog, stream_catalog)
         for n, f in functions_with_sql(m).items()]


@pytest.mark.parametrize("name,fn", [(n, f) for _, n, f in CASES], ids=[n for _, n, _ in CASES])
def test_query_matches_reference_sql(spark, sf_small, name, fn):
    result = fn(spark, sf_small)
    con = duckdb_tables(sf_small)
    expected_rel = con.execute(reference_sql(fn))
    expected_cols = [d[0] for d in expected_rel.description]
    expected = expected_rel.fetchall()
    assert result.columns == expected_cols, f"{name}: columns {result.columns}"
    assert_same_rows([tuple(r) for r in result.collect()], expected, name)

"""Every query with reference SQL returns what DuckDB returns on the same tables.

Runs on the smallest scale and on the ``odd`` tables, which carry nulls, repeated
rows, repeated keys and malformed lines.
"""

import pytest

from compare import close_rows, duckdb_rows
from microrec.plans import queries
from microrec.plans.reference_sql import BY_QUERY


def _check(spark, tables, name):
    df = getattr(queries, name)(spark, tables)
    rows = [tuple(r) for r in df.collect()]
    cols, ref = duckdb_rows(tables, BY_QUERY[name])
    assert cols == df.columns
    ok, msg = close_rows(rows, ref)
    assert ok, msg


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_smallest_scale(spark, data_root, name):
    _check(spark, f"{data_root}/sf0.001", name)

"""Every query that has reference SQL returns the same rows as DuckDB on the same tables."""

from __future__ import annotations

import pytest

from compare import diff, duckdb_rows, spark_rows
from parcelytics.operators.reference_sql import reference_sql
from parcelytics.plans import analyses, maintenance

REFERENCE = reference_sql()


def runner(name):
    return getattr(analyses, name, None) or getattr(maintenance, name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_matches_reference(spark, data_root, name, scale):
    base = str(data_root / scale)
    result = diff(spark_rows(runner(name)(spark, base)), duckdb_rows(base, REFERENCE[name]))
    assert result is None, result

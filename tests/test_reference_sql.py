"""Every exact query equals its DuckDB reference SQL on the sample tables."""

import pytest

from orderlens.plans import customer_jobs, exploration, forecasting, ingest, operations, series_features
from orderlens.plans.sql import query_names, reference_sql
from tests.compare import diff_rows, duckdb_rows

MODULES = (exploration, series_features, customer_jobs, forecasting, ingest, operations)


def _job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("name", query_names())
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, scale):
    source = f"{data_dir}/{scale}"
    df = _job(name)(spark, source)
    rows = [tuple(r) for r in df.collect()]
    cols, ref = duckdb_rows(source, reference_sql(name))
    assert df.columns == cols
    problem = diff_rows(rows, ref, rel=1e-6)
    assert problem is None, problem

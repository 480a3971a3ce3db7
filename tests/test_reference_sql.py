"""Every report that has reference SQL returns the same bag of rows as that SQL (DuckDB)."""

from __future__ import annotations

import pytest

from tests.compare import duckdb_rows, same_bag, spark_rows
from touchline import jobs
from touchline.plans import reference_sql, reference_sql_names


@pytest.mark.parametrize("name", reference_sql_names())
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_matches_reference_sql(spark, name, scale, tmp_path):
    import os

    from tests.conftest import data_root

    data_dir = os.path.join(data_root(), scale)
    job = getattr(jobs, name)
    try:
        df = job(spark, data_dir, output_dir=str(tmp_path))
    except TypeError:
        df = job(spark, data_dir)
    cols, got = spark_rows(df)
    ref_cols, want = duckdb_rows(data_dir, reference_sql(name))
    assert cols == ref_cols
    ok, why = same_bag(got, want)
    assert ok, why

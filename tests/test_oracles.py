"""Every query that has DuckDB SQL returns the same rows as that SQL."""

import pytest

from linkpulse import jobs
from linkpulse.oracles import oracle_queries

from compare import diff, duckdb_rows, spark_rows

ORACLES = oracle_queries()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_query_matches_sql(spark, data_dir, folder, name):
    tables = f"{data_dir}/{folder}"
    got = spark_rows(getattr(jobs, name)(spark, tables))
    want = duckdb_rows(ORACLES[name], tables)
    problem = diff(got, want)
    assert not problem, f"{name} on {folder}: {problem}"

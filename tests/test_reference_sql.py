"""Each query against its DuckDB statement, on regular and on dirty data.

The dirty copy holds nulls, repeated rows and repeated keys.
"""

import pytest

from cohortlens.plans import audit, cohort, devices, ecg, followup, index, medication, tables
from cohortlens.plans.reference import load_all
from cohortlens.streaming import jobs
from compare import diff, duck_rows, duckdb_connection, spark_rows

QUERIES = {}
for module in (audit, cohort, devices, ecg, followup, index, medication, tables, jobs):
    for name in dir(module):
        QUERIES.setdefault(name, getattr(module, name))

SQL = load_all()


@pytest.fixture(scope="module")
def connections(data_root):
    return {d: duckdb_connection(f"{data_root}/{d}") for d in ("sf0.01", "odd")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, data_root, connections, name, folder):
    df = QUERIES[name](spark, f"{data_root}/{folder}")
    got = spark_rows(df)
    cols, expected = duck_rows(connections[folder], SQL[name])
    assert df.columns == cols
    only_spark, only_sql = diff(got, expected)
    assert not only_spark and not only_sql, (list(only_spark.items())[:3], list(only_sql.items())[:3])

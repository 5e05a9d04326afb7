"""Each job with a DuckDB statement of its result must return the same bag of rows,
on the small delivery and on the copy with nulls, repeats and repeated keys."""

import pytest

from facetwise.plans import jobs
from facetwise.sql import oracle_queries
from tests.compare import assert_same_bag, duckdb_over

ORACLES = oracle_queries()


@pytest.mark.parametrize("name", sorted(ORACLES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_oracle(spark, request, name, which):
    folder = request.getfixturevalue(which)
    job = getattr(jobs, name)
    df = job(spark, folder)
    con = duckdb_over(folder)
    rel = con.sql(ORACLES[name])
    assert [c for c in df.columns] == list(rel.columns), (df.columns, rel.columns)
    assert_same_bag(df, rel.fetchall())

"""Every job with reference SQL returns exactly the rows DuckDB computes."""

import os
from collections import Counter

import pytest

from tests.compare import diff, duckdb_rows, spark_rows
from wordtide.catalog import JOBS, reference_sql

CHECKED = sorted(name for name in JOBS if reference_sql(name) is not None)


@pytest.mark.parametrize("scale", ["sf0.01"])
@pytest.mark.parametrize("job", CHECKED)
def test_job_matches_reference_sql(spark, data_dir, job, scale):
    tables = os.path.join(data_dir, scale)
    df = JOBS[job](spark, tables)
    names, want = duckdb_rows(reference_sql(job), tables)
    assert df.columns == names
    got = spark_rows(df)
    assert Counter(got) == Counter(want), diff(got, want)

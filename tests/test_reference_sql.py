"""Every job that has reference SQL returns the same rows as that SQL run by DuckDB on the same tables."""

import pytest

from conftest import assert_rows_match, data_dir, duck_for
from quarry.jobs import JOBS

WITH_SQL = sorted(name for name, job in JOBS.items() if job.sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_job_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    job = JOBS[name]
    df = job.run(spark, path)
    got = [tuple(r) for r in df.collect()]
    con = duck_for(path)
    rel = con.sql(job.sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    want = [tuple(r) for r in rel.fetchall()]
    assert_rows_match(got, want)

"""Every job that has reference SQL returns exactly the rows DuckDB returns."""

import pytest
from compare import diff, duck

from tideline.plans import delivery_jobs, delivery_sql, mobility_jobs, mobility_sql, weblog_jobs, weblog_sql

CASES = [(weblog_jobs, weblog_sql, n) for n in dir(weblog_sql)] + \
        [(mobility_jobs, mobility_sql, n) for n in dir(mobility_sql)] + \
        [(delivery_jobs, delivery_sql, n) for n in dir(delivery_sql)]
CASES = [(j, s, n) for j, s, n in CASES
         if n.isupper() and not n.startswith("_") and n not in ("PARSED_LOG", "SIGHTINGS_CTE")]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    path = f"{data_dir}/{request.param}"
    return path, duck(path)


@pytest.mark.parametrize("jobs,sqls,name", CASES, ids=[c[2].lower() for c in CASES])
def test_job_matches_reference_sql(spark, tables, jobs, sqls, name):
    path, con = tables
    df = getattr(jobs, name.lower())(spark, path)
    cur = con.execute(getattr(sqls, name))
    assert [c[0] for c in cur.description] == df.columns
    assert diff(df.collect(), cur.fetchall()) == ""

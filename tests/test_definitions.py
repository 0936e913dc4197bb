"""Check that every job with a SQL definition returns the same result as that SQL."""

import pytest

from shopheat.definitions import load_sql_definition
from shopheat.jobs import get_all_jobs
from tests.compare import assert_same_table, run_sql

JOBS = get_all_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if load_sql_definition(job)]


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir", "empty_dir"])
def test_job_matches_sql_definition(spark, request, tables, name):
    data_dir = request.getfixturevalue(tables)
    job = JOBS[name]
    assert_same_table(job(spark, data_dir), run_sql(data_dir, load_sql_definition(job)))


@pytest.mark.parametrize(
    "name",
    [
        "batch_hot_analysis",
        "traffic_cube",
        "late_event_audit",
        "stream_topics_to_archive",
    ],
)
def test_results_do_not_depend_on_the_session_time_zone(spark, awkward_dir, name):
    non_utc_session = spark.newSession()
    non_utc_session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    job = JOBS[name]
    assert_same_table(
        job(non_utc_session, awkward_dir),
        run_sql(awkward_dir, load_sql_definition(job)),
    )

"""Tests that every job with a reference SQL query returns the same result as that query."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from gaugeline.plans.directory import all_jobs
from tests.compare import assert_matches_sql

ORDERED_JOBS = {
    "recent_trends",
    "recent_anomalies",
    "anomaly_feed",
    "anomalies_by_sensor",
    "latest",
    "count_by",
}


def find_jobs_with_sql():
    for name, job in all_jobs().items():
        sql_module = f"{job.__module__}_sql"
        if find_spec(sql_module) and (
            sql := getattr(import_module(sql_module), name.upper(), None)
        ):
            yield pytest.param(job, sql, id=name)


@pytest.mark.parametrize(("job", "sql"), list(find_jobs_with_sql()))
def test_job_matches_sql(spark, any_dir, job, sql):
    assert_matches_sql(
        job(spark, any_dir), sql, any_dir, ordered=job.__name__ in ORDERED_JOBS
    )
    assert not spark.streams.active

"""Every job whose result is stated in SQL returns exactly the rows the SQL returns."""

import os

import pytest

from annalist.plans import activity_jobs, dimension_jobs, fact_jobs, snapshot_jobs
from annalist.plans.expected import expected_sql, expected_sql_names
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

MODULES = [fact_jobs, snapshot_jobs, dimension_jobs, activity_jobs]


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


SCALES = [s for s in ("sf0.01", "odd") if os.path.isdir(data_dir(s))]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", expected_sql_names())
def test_job_matches_expected_sql(spark, name, scale):
    src = data_dir(scale)
    cols, rows = duck(src, expected_sql(name))
    df = job(name)(spark, src)
    assert_same_rows(df, cols, rows, f"{name}@{scale}")

"""Every job that has a SQL statement of its result returns exactly those rows, on clean and on odd tables."""

from __future__ import annotations

import os

import pytest

from data_folders import data_root
from lotwise.jobs import pages, refresh, stored
from lotwise.jobs.expected import expected_sql, jobs_with_sql
from oracle import diff


def job(name: str):
    for module in (stored, pages, refresh):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", jobs_with_sql())
def test_job_matches_sql(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    assert diff(job(name)(spark, data_dir), expected_sql(name), data_dir) == []

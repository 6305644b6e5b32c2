"""Plan checks: every job runs inside the JVM (no Python evaluation) and never pairs all rows of two inputs."""

from __future__ import annotations

import inspect
import os

import pytest

from data_folders import data_root
from lotwise.jobs import pages, refresh, stored

# The full store refresh and the stream apply many batches; their per-batch plans are the upsert jobs checked here.
SKIPPED = {"listing_store_refresh", "page_stream_ingest"}
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def jobs():
    out = []
    for module in (stored, pages, refresh):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "data_dir"] and name not in SKIPPED:
                out.append((name, fn))
    return out


@pytest.mark.parametrize("name,fn", jobs(), ids=[n for n, _ in jobs()])
def test_plan_stays_in_the_jvm(spark, name, fn):
    df = fn(spark, os.path.join(data_root(), "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert [node for node in FORBIDDEN if node in plan] == []

"""A page store holds every page once, whatever the order and number of deliveries, and leaves other parts alone."""

from __future__ import annotations

import glob
import os

from data_folders import data_root
from lotwise.sources.page_store import deliver_pages, read_page_store
from lotwise.sources.tables import Tables


def test_deliveries(spark, scratch_dir):
    pages = Tables(spark, os.path.join(data_root(), "sf0.001")).captured_pages
    path = f"{scratch_dir}/pages"
    late = pages.where("page_id % 5 = 0 AND source = 'carmax'")
    deliver_pages(pages.where("NOT (page_id % 5 = 0 AND source = 'carmax')"), path)
    files = lambda: set(glob.glob(f"{path}/source=*/**/*.parquet", recursive=True))
    before = files()
    deliver_pages(late, path)
    added = files() - before
    assert before <= files() and added and all("source=carmax" in name for name in added)
    parts = {(r.kind, r.run_id) for r in late.select("kind", "run_id").distinct().collect()}
    assert len({os.path.dirname(name) for name in added}) == len(parts)
    deliver_pages(pages, path)
    assert files() == before | added
    stored = read_page_store(spark, path)
    assert stored.schema.simpleString() == pages.schema.simpleString()
    assert stored.exceptAll(pages).count() == 0 and pages.exceptAll(stored).count() == 0
    assert "PartitionFilters: [isnotnull(source" in stored.where("source = 'carmax'")._jdf.queryExecution().toString()

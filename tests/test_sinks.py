"""Sinks: the CSV export read back with Python's csv module, and the site-partitioned listing store."""

from __future__ import annotations

import csv
import glob
import os
from collections import Counter

from pyspark.sql import functions as F

from lotwise.sources import store
from lotwise.sources.tables import SCHEMAS, read_table


def test_csv_export_round_trip(spark, odd_dir, scratch_dir):
    stored = read_table(spark, odd_dir, "listing_snapshot")
    # A made-up row whose text holds commas, quotes, line breaks, a tab and non-ASCII letters.
    tricky = (stored.limit(1)
              .withColumn("listing_title", F.lit('1999 911, "Carrera" coupé'))
              .withColumn("listing_description", F.lit("one,\r\ntwo\tthree \u2713 \"quoted\"")))
    listings = stored.unionByName(tricky)
    path = os.path.join(scratch_dir, "export")
    store.listing_csv_export(listings, path)
    header = [name for name, _ in store.EXPORT_COLUMNS]
    rows = []
    files = glob.glob(os.path.join(path, "part-*.csv"))
    assert files
    for name in files:
        with open(name, newline="", encoding="utf-8") as f:
            lines = list(csv.reader(f))
        if not lines:
            continue
        assert lines[0] == header
        assert header not in lines[1:]
        rows += [tuple(r) for r in lines[1:]]
    want = Counter(tuple(r) for r in store.listing_csv_rows(listings).collect())
    assert Counter(rows) == want
    assert any("\n" in v or "," in v for r in rows for v in r)


def test_listing_store_partitions_by_site_and_replaces(spark, odd_dir, scratch_dir):
    listings = read_table(spark, odd_dir, "listing_snapshot")
    path = os.path.join(scratch_dir, "listing_store")
    for _ in range(2):
        store.listing_store_write(listings, path)
    sites = sorted(int(p.split("=")[1]) for p in glob.glob(os.path.join(path, "site_id=*")))
    assert sites == sorted(r[0] for r in listings.select("site_id").distinct().collect() if r[0] is not None)
    back = store.listing_store_read(spark, path, SCHEMAS["listing_snapshot"])
    assert back.count() == listings.count()
    for site in sites:
        one = store.listing_store_read(spark, path, SCHEMAS["listing_snapshot"], site)
        assert one.exceptAll(listings.where(listings.site_id == site).select(*one.columns)).count() == 0
        assert one.count() == listings.where(listings.site_id == site).count()

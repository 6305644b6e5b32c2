"""Sweeping several runs at once gives what sweeping them one after another gives."""

from __future__ import annotations

import datetime as dt

from lotwise.operators.sweep import sold_sweep, sold_sweeps

DAY = dt.date(2024, 3, 4)


def test_all_runs_of_a_day(spark):
    listings = spark.createDataFrame(
        [(k, k % 4 + 1, f"u{k % 9}", k % 3 if k % 7 else None, 1, "2024-01-01" if k % 3 == 1 else None) for k in range(60)] + [(99, 1, None, 0, 1, None)],
        "listing_id long, site_id int, listing_url string, sold_state int, active int, sold_date string")
    pages = spark.createDataFrame(
        [(source, run, kind, f"u{k}", status) for source, run, first in (("carmax", 7, 0), ("carmax", 8, 2), ("craigslist", 9, 4))
         for k in range(first, first + 4) for kind, status in (("detail", 200 if k % 3 else 404), ("search", 200))] * 2,
        "source string, run_id long, kind string, url string, status int")
    runs = {1: [7, 8], 3: [9]}
    expected = listings
    for site, source, run in ((1, "carmax", 7), (1, "carmax", 8), (3, "craigslist", 9)):
        swept = sold_sweep(expected, pages, site, source, run, DAY).select(*listings.columns)
        expected = expected.where(f"site_id <> {site}").unionByName(swept)
    rows = lambda df: sorted(map(tuple, df.collect()))
    assert rows(sold_sweeps(listings, pages, runs, DAY)) == rows(expected) != rows(listings)
    assert rows(sold_sweeps(listings, pages, {}, DAY)) == rows(listings)

"""Applying several days at once gives what applying one day after another gives."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from lotwise.operators.daily import Day, daily_observations, listings_after, matched_observations, observed_listings
from lotwise.operators.repairs import FORUM_SITE_ID, age_expiry
from lotwise.operators.sweep import sold_sweeps
from lotwise.operators.upsert import LISTING_COLUMNS, listing_upsert
from lotwise.sources.listings import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA
from lotwise.sources.tables import SCHEMAS

START = dt.datetime(2020, 5, 1)


def made_up_tables(spark, days):
    """Few VINs and urls on two sites, so that all ways of meeting a stored listing occur."""
    draw = random.Random(5)
    row = lambda names, **values: tuple(values.get(c) for c in names)
    observations, pages = [], []
    for k in range(days * 16):
        site, day = draw.choice([1, FORUM_SITE_ID]), k // 16
        run, url, at = 10 * day + site, f"u{draw.randrange(7)}", START + dt.timedelta(days=day, minutes=k)
        observations.append(row(OBSERVATION_COLUMNS, page_id=k, run_id=run, fetched_at=at, site_id=site, url=url, vin=draw.choice(["", *"ABCDEF"]),
                                listing_year=draw.choice([None, 2015, 2015, 2015]), model=draw.choice(["", "911", "Boxster"]), mileage=draw.choice([None, 0, k]),
                                title=f"t{k}", sold_state=draw.choice([None, 0, 1]), active=draw.choice([None, 0, 1]), listing_date=dt.date(2019, 11, draw.randrange(1, 9))))
        pages.append((k, run, "detail", url, 200))
    stored = [row(LISTING_COLUMNS, listing_id=k, site_id=site, vin_code=vin, listing_url=url, created=START + dt.timedelta(days=k), pcf_id=k, vin_id=k,
                  sold_state=sold, active=1, listing_date="2019-11-02")
              for k, (site, vin, url, sold) in enumerate([(1, " a", "u0", 0), (1, "A", "u0", None), (2, "", "u1", 1), (2, "A", "u2", 0), (1, None, None, 0)], 1)]
    sheets = spark.createDataFrame([(k, vin, *[None] * 7) for k, vin in enumerate("BA", 1)], SCHEMAS["sheet_snapshot"])
    return (spark.createDataFrame(stored, SCHEMAS["listing_snapshot"]), spark.createDataFrame(observations, OBSERVATION_SCHEMA), sheets,
            spark.createDataFrame(pages, "page_id long, run_id long, kind string, url string, status int"))


def test_all_days_at_once_equal_one_after_another(spark):
    listings, observations, sheets, pages = made_up_tables(spark, 3)
    days = [Day((START + dt.timedelta(days=k)).date().isoformat(), [10 * k + 1, 10 * k + 2], {1: [10 * k + 1]} if k != 1 else {}, k != 2) for k in range(3)]
    matched = matched_observations(daily_observations(observations, days).localCheckpoint(), listings, sheets)
    found = listings_after(listings, observed_listings(matched).localCheckpoint(), pages, days)
    lost = []
    for day in days:
        date = dt.date.fromisoformat(day.date)
        listings, rejects = listing_upsert(listings, observations.where(F.col("run_id").isin(day.runs)), sheets, date)
        lost += [r["page_id"] for r in rejects.collect()]
        listings = sold_sweeps(listings, pages, day.sweeps, date)
        listings = (age_expiry(listings, date) if day.expires else listings).select(*LISTING_COLUMNS).localCheckpoint()
    assert lost and sorted(lost) == sorted(r["page_id"] for r in matched.where("lost").collect())
    assert found.orderBy("listing_id").collect() == listings.orderBy("listing_id").collect()

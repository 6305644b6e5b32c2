"""A page whose search card was not captured keeps what an earlier card, or the stored listing, says."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from data_folders import data_root
from lotwise.operators.upsert import LISTING_COLUMNS, listing_upsert
from lotwise.plans.observations import source_observations
from lotwise.sources.listings import with_latest_card
from lotwise.sources.tables import Tables

CAPTURED = dt.datetime(2024, 1, 1)
# What only a card says of a listing.
FROM_CARD = {"autotrader": ["vin", "title", "price", "model", "exterior_color"], "craigslist": ["city", "price"],
             "rennlist": ["seller_type", "sold_state"], "hemmings": ["title", "listing_year", "price", "city", "state", "seller_type"]}


def test_card_of_this_run_else_the_latest_earlier_one(spark):
    at = lambda day: CAPTURED + dt.timedelta(days=day)
    # Run 5 starts before run 4; run 9 has no cards.
    pages = spark.createDataFrame([(5, at(1)), (4, at(2)), (4, at(1.5)), (9, at(3)), (8, at(0))], "run_id long, fetched_at timestamp_ntz")
    cards = spark.createDataFrame([(5, "a", 2, 1, "old"), (4, "a", 9, 1, "second"), (4, "a", 7, 2, "first"), (4, "b", 8, 0, None), (9, None, 1, 1, "none")],
                                  "run_id long, url string, page_id long, pos int, price string")
    details = spark.createDataFrame([(r, u) for r in (8, 5, 4, 9) for u in ("a", "b", None)], "run_id long, url string")
    found = {(r.run_id, r.url): r.card_price for r in with_latest_card(details, cards, pages).collect()}
    assert len(found) == 12
    assert {k: v for k, v in found.items() if v} == {(5, "a"): "old", (4, "a"): "first", (9, "a"): "first"}


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, os.path.join(data_root(), "sf0.001"))


def seen_again(pages):
    """The last run's detail pages captured once more, a hundred days later, without any search page."""
    last = pages.where("kind = 'detail'").agg(F.max("run_id")).first()[0]
    return pages.where((F.col("kind") == "detail") & (F.col("run_id") == last)).withColumns({
        "run_id": F.lit(last + 1000), "page_id": F.col("page_id") + 10**9, "fetched_at": F.expr("fetched_at + INTERVAL 100 DAYS")})


@pytest.mark.parametrize("source", FROM_CARD)
def test_page_without_card(spark, tables, source):
    pages = tables.captured_pages.where(F.col("source") == source).cache()
    again = seen_again(pages)
    observe = lambda p: source_observations(p, source, tables.state_codes, tables.metro_gazetteer)
    key, values = "page_id", FROM_CARD[source]
    both = observe(pages.unionByName(again))
    before = {r[key]: tuple(r[c] for c in values) for r in both.where(F.col(key) < 10**9).select(key, *values).collect()}
    after = {r[key] - 10**9: tuple(r[c] for c in values) for r in both.where(F.col(key) >= 10**9).select(key, *values).collect()}
    assert after and after == {k: before[k] for k in after}

    # The store has forgotten the cards: what the page doesn't show stays as stored.
    observed = observe(pages)
    upsert = lambda stored, seen: listing_upsert(stored, seen, tables.sheet_snapshot, CAPTURED.date(), first_sheet_year=9999)[0]
    stored = upsert(tables.listing_snapshot.limit(0), observed)
    stored = stored.cache()
    assert stored.count() > 0
    next_table = upsert(stored, observe(again))
    kept = [c for c in LISTING_COLUMNS if c != "updated"]
    assert next_table.count() == stored.count()
    changed = next_table.select(*kept).exceptAll(stored.select(*kept)).join(stored.select(*[F.col(c).alias(f"old_{c}") for c in kept]), F.col("listing_id") == F.col("old_listing_id"))
    differ = {c for r in changed.collect() for c in kept if r[c] != r[f"old_{c}"]}
    # A posting's page shows a price of its own, which may differ from the card's.
    assert differ <= ({"price"} if source == "craigslist" else set())

"""Profiles of made-up listings: colour, generation from the model, the sheet of a VIN, and reposts stored together."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lotwise.operators.upsert import profile_upsert
from lotwise.sources.cards import cards_craigslist
from lotwise.sources.tables import SCHEMAS

SHEET_VIN = "WP0AB2A99FS100001"


def _table(spark, name, rows):
    """A table of that name whose rows give some columns; the others are null."""
    fields = [f.split(" ", 1) for f in SCHEMAS[name].split(", ")]
    return spark.createDataFrame([tuple(row.get(column) for column, _ in fields) for row in rows], SCHEMAS[name])


def _listing(number, **values):
    return {"listing_id": number, "site_id": 2, "listing_url": f"u{number}", "created": dt.datetime(2024, 1, number),
            "listing_date": "2024-01-01", "vin_code": "", "listing_year": 1995, "listing_description": ""} | values


@pytest.fixture(scope="module")
def upserted(spark):
    listings = _table(spark, "listing_snapshot", [
        _listing(1, pcf_id=1, vin_code=SHEET_VIN, listing_year=2015, price=Decimal(50_000), listing_exterior_color="Guards RED"),
        _listing(2, listing_model="968", listing_model_detail="Cabriolet"),
        _listing(3, listing_title="911", listing_description="one owner"),
        _listing(4, listing_title="911", listing_description="one owner"),
        _listing(5, listing_title="911", listing_description="two owners"),
    ])
    profiles = _table(spark, "profile_snapshot", [{"profile_id": 1, "vid": "0000A1"}])
    sheets = _table(spark, "sheet_snapshot", [{"sheet_id": 9, "vin": SHEET_VIN, "msrp": Decimal(100_000), "model_year": 2015}])
    table, assigned = profile_upsert(listings, profiles, sheets, _table(spark, "sheet_option_snapshot", []), dt.date(2024, 2, 1))
    profile = {r.profile_id: r for r in table.collect()}
    stored = {r.listing_id: r for r in assigned.collect()}
    return {k: profile[r.pcf_id] for k, r in stored.items()}, stored


def test_a_known_profile_uses_the_sheet_now_stored_for_its_vin(upserted):
    profiles, listings = upserted
    assert profiles[1].gap_to_msrp == 50
    assert profiles[1].color == "guards red"
    assert listings[1].vin_id is None


def test_without_a_vin_the_model_gives_the_generation(upserted):
    assert upserted[0][2].model_number == "968"


def test_reposts_stored_together_share_a_profile(upserted):
    listings = upserted[1]
    assert len(listings) == 5
    assert listings[3].pcf_id == listings[4].pcf_id
    assert len({listings[k].pcf_id for k in (1, 2, 3, 5)}) == 4


def test_posting_times_do_not_depend_on_the_time_zone_of_the_session(spark):
    body = ('<div id="sortable-results"><ul class="rows"><li class="result-row"><time class="result-date" datetime="2024-03-10 02:30"></time>'
            '<a href="https://x.example/1.html" class="result-title hdrlnk">1999 911</a></li></ul></div>')
    page = {"page_id": 1, "run_id": 1, "source": "craigslist", "kind": "search", "page_no": 1, "status": 200, "body": body}
    pages = _table(spark, "captured_pages", [page])
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        cards = cards_craigslist(pages, _table(spark, "metro_gazetteer", [])).select(F.col("posted_at").cast("string")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r[0] for r in cards] == ["2024-03-10 02:30:00"]

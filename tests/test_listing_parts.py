"""Listing extraction reads each search page once and works out a page's parts no more often than it needs them."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from data_folders import data_root
from lotwise.plans.observations import source_observations
from lotwise.sources.tables import SCHEMAS, Tables


@pytest.fixture(scope="module")
def tables(spark):
    return Tables(spark, os.path.join(data_root(), "sf0.001"))


def observed(tables, source, pages=None):
    return source_observations(pages or tables.captured_pages, source, tables.state_codes, tables.metro_gazetteer)


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_classifieds_cards_are_read_once(tables):
    reads = [line for line in plan(observed(tables, "craigslist")).splitlines() if "Generate posexplode" in line and "result-row" in line]
    assert len(reads) == 1


@pytest.mark.parametrize("source,part", [("rennlist", "post_message_"), ("carmax", "vehicleInfo")])
def test_filters_do_not_repeat_the_extraction(tables, source, part):
    # A test and a result each name the pattern: once to choose pages, once to read the chosen ones.
    assert plan(observed(tables, source)).count(part) <= 4


def captured(spark, source, bodies):
    """Made-up detail pages of one run."""
    return spark.createDataFrame([(i, 1, source, "detail", "a", 1, f"http://{source}/{i}", 200, dt.datetime(2024, 1, 1), body)
                                  for i, body in enumerate(bodies)], SCHEMAS["captured_pages"])


def test_forum_posts_without_year_or_make_give_no_listing(spark, tables):
    post = lambda text: f'<h1>Car</h1><div id="post_message_1"><p>{text}</p>text</div></html>'
    bodies = [post("<b>Year:</b> 1999<br><b>Make:</b> Porsche<br><b>VIN:</b> abc1"), post("<b>Year:</b> 1999"), post("<b>Make:</b> Porsche"), post(""),
              post("<b>Year:</b><br><b>Make:</b>"), "<h1>Car</h1>", None, " ", post("<b>Year:</b> 1<br><b>Year:</b> 2<br><b>Make:</b> &amp;")]
    found = observed(tables, "rennlist", captured(spark, "rennlist", bodies)).select("page_id", "listing_year", "make", "vin").collect()
    assert {tuple(r) for r in found} == {(0, 1999, "Porsche", "ABC1"), (4, None, "", ""), (8, 2, "&", "")}


def test_carmax_pages_without_a_car_for_sale_give_no_listing(spark, tables):
    span = lambda text: f'<span data-prop="vehicleInfo">{text}</span></html>'
    bodies = [span(json.dumps({"Vin": "a1", "Description": "Car"})), span(json.dumps({"Vin": "a2", "Description": "SOLD car"})), span(json.dumps({"Vin": "a3", "Description": None})),
              span("{}"), span('{"Vin": "a5'), span("[]"), span(""), "no car", None]
    found = observed(tables, "carmax", captured(spark, "carmax", bodies)).select("page_id", "vin").collect()
    assert {tuple(r) for r in found} == {(0, "A1"), (2, "A3"), (3, "")}

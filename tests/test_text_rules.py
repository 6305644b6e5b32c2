"""Hand-written cases of the title, entity and number rules, and of matching adverts without a VIN."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lotwise.functions.profile import price_to_msrp
from lotwise.functions.text import html_unescape
from lotwise.functions.titles import listing_title_parts, sheet_title_parts
from lotwise.operators.upsert import listing_match
from lotwise.sources.listings import OBSERVATION_SCHEMA
from lotwise.sources.tables import SCHEMAS


def _values(spark, text, parts):
    return tuple(spark.createDataFrame([(text,)], "t string").select(*[c.alias(k) for k, c in parts("t").items()]).first())


@pytest.mark.parametrize("title, expected", [
    ("1999", (1999, "", "", "")),
    ("  2015 Porsche", (2015, "Porsche", "", "")),
    ("2015\tPorsche 911", (2015, "Porsche", "911", "")),
    ("2015 Porsche 911  Carrera 4S, low miles", (2015, "Porsche", "911", "Carrera 4S, low miles")),
    ("20155 Porsche 911", (None, "", "", "")),
    ("Porsche 911", (None, "", "", "")),
    ("", (None, "", "", "")),
    (None, (None, "", "", "")),
])
def test_listing_titles(spark, title, expected):
    assert _values(spark, title, listing_title_parts) == expected


@pytest.mark.parametrize("title, expected", [
    ("2013 Cayenne GTS", (2013, "Cayenne GTS")),
    ("2013 Cayenne", (0, "")),
    ("2013  Cayenne", (0, "")),
    ("New 2013 Cayenne GTS\nwith\nlines", (2013, "Cayenne GTS\nwith\nlines")),
    (None, (0, "")),
])
def test_sheet_titles(spark, title, expected):
    assert _values(spark, title, sheet_title_parts) == expected


def test_entities(spark):
    text = "caf&eacute; &ndash; it&rsquo;s &lt;b&gt; &#233;&#xE9; &amp;lt; &unknown; R&D &"
    row = spark.createDataFrame([(text,), (None,)], "t string").select(html_unescape("t")).collect()
    assert [r[0] for r in row] == ["café – it’s <b> éé &lt; &unknown; R&D &", None]


def test_a_tiny_factory_price_gives_no_error(spark):
    assert spark.range(1).select(price_to_msrp(F.lit(1e12), F.lit(0.0001))).first()[0] == 0


def test_an_advert_without_vin_is_matched_by_its_url(spark):
    stored = spark.createDataFrame([(7, 2, "VIN7", "u7"), (8, 2, "", "u8")], "listing_id long, site_id int, vin_code string, listing_url string")
    for name, kind in (f.split(" ", 1) for f in SCHEMAS["listing_snapshot"].split(", ")):
        if name not in stored.columns:
            stored = stored.withColumn(name, F.lit(None).cast(kind.lower()))
    names = ["page_id", "fetched_at", "site_id", "url", "vin"]
    seen = [(1, "u7", ""), (2, "u8", ""), (3, "u9", ""), (4, "u5", "VIN5"), (5, "u5", "")]
    rows = spark.createDataFrame([(p, dt.datetime(2024, 1, p), 2, u, v) for p, u, v in seen],
                                 "page_id long, fetched_at timestamp_ntz, site_id int, url string, vin string")
    for name, kind in (f.split(" ", 1) for f in OBSERVATION_SCHEMA.split(", ")):
        if name not in names:
            rows = rows.withColumn(name, F.lit(None).cast(kind.lower()))
    found = {(r.url, r._vin): (r.match, r.match_listing_id) for r in listing_match(rows, stored).collect()}
    assert found == {("u7", "VIN7"): ("known", 7), ("u8", ""): ("known", 8), ("u9", ""): ("new", None), ("u5", "VIN5"): ("new", None)}

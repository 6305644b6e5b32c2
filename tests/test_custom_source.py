"""The specification-driven extractor: agreement with the dedicated dealer extractor and a render-and-read trip."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lotwise.jobs import pages
from lotwise.sources.custom import DEALER_INVENTORY_SPEC, FieldSpec, SourceSpec, custom_source_extract
from lotwise.sources.tables import SCHEMAS


def test_dealer_spec_equals_dealer_cards(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        generic = pages.custom_source_extract(spark, folder).select("page_id", "pos", "url", "title")
        dedicated = pages.cards_dealer(spark, folder).select("page_id", "pos", "url", "title")
        assert generic.exceptAll(dedicated).count() == 0
        assert dedicated.exceptAll(generic).count() == 0


def _page(page_id, body, status=200, source="shop", kind="search"):
    return (page_id, 1, source, kind, "term", 1, f"https://shop.example/{page_id}", status,
            dt.datetime(2024, 1, 1), body)


def test_rendered_rows_read_back(spark):
    # Listing rows invented for the test, rendered into pages with one odd row each.
    rows = [("/car/1", "1999 911 Carrera", "$41,000"), ("https://x.example/car/2", "2004 Boxster &amp; hardtop", ""),
            ("/car/3", "Cayenne", "$12,500")]
    body = "".join(f'<li class="r"><a href="{u}">{t}</a><b>{p}</b></li>' for u, t, p in rows)
    data = [
        _page(1, body),
        _page(2, body, status=500),            # failed fetch: no rows
        _page(3, "   "),                       # empty body: no rows
        _page(4, body, source="other"),        # another source: no rows
        _page(5, '<li class="r"><a href="/car/9">1970 914</a>'),  # truncated before the row ends: no row
    ]
    df = spark.createDataFrame(data, SCHEMAS["captured_pages"])
    spec = SourceSpec(
        source="shop", kind="search", row_pattern=r'<li class="r">(.*?)</li>',
        fields={
            "url": FieldSpec(r'href="([^"]*)"'),
            "title": FieldSpec(r"<a[^>]*>(.*?)</a>", lambda c: F.regexp_replace(c, "&amp;", "&")),
            "price": FieldSpec(r"<b>\$?([0-9,]*)</b>", lambda c: F.regexp_replace(c, ",", "").try_cast("int"),
                               missing=None),
            "year": FieldSpec(r"<a[^>]*>([0-9]{4}) ", lambda c: c.try_cast("int"), missing=None),
        })
    got = [tuple(r) for r in custom_source_extract(df, spec)
           .select("page_id", "pos", "url", "title", "price", "year").orderBy("page_id", "pos").collect()]
    assert got == [
        (1, 1, "/car/1", "1999 911 Carrera", 41000, 1999),
        (1, 2, "https://x.example/car/2", "2004 Boxster & hardtop", None, 2004),
        (1, 3, "/car/3", "Cayenne", 12500, None),
    ]


def test_dealer_spec_makes_links_absolute(spark):
    body = ('<div class="vehicle-listing-ymm"><a href="/used/1.htm">2015 Porsche 911</a></div>'
            '<div class="x vehicle-listing-ymm"><a href="https://other.example/2.htm">Cayman</a></div>')
    row = list(_page(7, body, source="dealer"))
    row[4] = "dealer.example"
    df = spark.createDataFrame([tuple(row)], SCHEMAS["captured_pages"])
    got = [tuple(r) for r in custom_source_extract(df, DEALER_INVENTORY_SPEC)
           .select("pos", "url", "title", "year").collect()]
    assert got == [(1, "https://dealer.example/used/1.htm", "2015 Porsche 911", 2015),
                   (2, "https://other.example/2.htm", "Cayman", None)]

"""Result cards: one row per listing link found on a source's search pages.

Each extractor reads the usable search pages of its source and returns one row per card with its one-based
position on the page. Pages that do not parse give no cards. Everything is built from Spark expressions
(``from_json``, ``regexp_extract_all``, ``posexplode``), so extraction runs inside whole-stage code generation on
each partition of pages, with no shuffle except the small lookup join of the classifieds source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.html import (after, blocks_after, class_attr, cut_at, element_inner, field, has,
                                    link_pattern)
from lotwise.functions.text import element_text, host_of, int_or_zero, split_last_comma, strip_ws
from lotwise.operators.joins import broadcast_if_small
from lotwise.sources.pages import page_scan

CARMAX_SEARCH_SCHEMA = "ResultCount INT, Results ARRAY<STRUCT<StockNumber: BIGINT>>"
AUTOTRADER_SEARCH_SCHEMA = (
    "matchListingCount STRING, pagination STRUCT<totalPages: INT>, listings ARRAY<STRUCT<title: STRING, "
    "vin: STRING, derivedPrice: STRING, listingType: STRING, trim: STRING, modelCode: STRING, "
    "description: STRING, colorExteriorSimple: STRING, vdpSeoUrl: STRING>>"
)

# A forum search reports the cards of its first five result pages.
FORUM_MAX_PAGES = 5

# The forum's dealer badge: a span with the classes badge and blue; group 1 is its text.
BLUE_BADGE = r'<span\b[^>]*class="(?=[^"]*\bbadge\b)(?=[^"]*\bblue\b)[^"]*"[^>]*>(.*?)</span>'
# The forum's sold marker: a span with the classes highlight and alert.
SOLD_MARK = r'<span\b[^>]*class="(?=[^"]*\bhighlight\b)(?=[^"]*\balert\b)[^"]*"'


def parses_as_json(c: Column) -> Column:
    """True when the text is a complete JSON object (a truncated capture is not)."""
    return F.json_object_keys(c).isNotNull()


def _search_pages(pages: DataFrame, source: str) -> DataFrame:
    return page_scan(pages, source, "search")


def cards_carmax(pages: DataFrame) -> DataFrame:
    """One card per element of the JSON ``Results`` list; elements without a stock number keep their position."""
    p = _search_pages(pages, "carmax").where(parses_as_json(F.col("body")))
    j = p.select("page_id", "run_id", "search_term", "page_no", "url",
                 F.from_json("body", CARMAX_SEARCH_SCHEMA).alias("j"))
    return (
        j.select("page_id", "run_id", "search_term", "page_no", "url", F.col("j.ResultCount").alias("total"),
                 F.posexplode("j.Results").alias("p", "r"))
        .where(F.col("r.StockNumber").isNotNull())
        .select(
            "page_id", "run_id", "search_term", "page_no",
            (F.col("p") + 1).cast("int").alias("pos"),
            F.col("r.StockNumber").alias("stock_number"),
            F.concat(F.lit("https://"), host_of("url"), F.lit("/car/"), F.col("r.StockNumber").cast("string"))
            .alias("url"),
            "total",
        )
    )


def cut_before_last(c: Column, marker: str) -> Column:
    """``c`` cut before the last occurrence of ``marker``; unchanged when it does not occur."""
    return F.regexp_replace(c, rf"(?s)^(.*){marker}.*$", "$1")


def autotrader_price(c: Column) -> Column:
    """Price text without '$' and ',' as an integer; 0 unless the rest is all digits."""
    return int_or_zero(F.regexp_replace(c, r"[$,]", ""))


def autotrader_search_listings(pages: DataFrame) -> DataFrame:
    """Every JSON listing element of autotrader search pages, with its 1-based position and page fields."""
    p = _search_pages(pages, "autotrader").where(parses_as_json(F.col("body")))
    j = p.select("page_id", "run_id", "search_term", "page_no", "url",
                 F.from_json("body", AUTOTRADER_SEARCH_SCHEMA).alias("j"))
    return j.select("page_id", "run_id", "search_term", "page_no", "url",
                    F.col("j.matchListingCount").alias("match_count"),
                    F.posexplode("j.listings").alias("p", "l"))


def new_stock_filter(listing_type: Column) -> Column:
    """Keeps cards whose listing type does not contain 'new' in any case (a missing type is kept)."""
    return ~F.coalesce(F.lower(listing_type).contains("new"), F.lit(False))


def cards_autotrader(pages: DataFrame) -> DataFrame:
    """One used-stock card per listing element; new stock is dropped, positions count all elements."""
    e = autotrader_search_listings(pages)
    return e.where(new_stock_filter(F.col("l.listingType"))).select(
        "page_id", "run_id", "search_term",
        (F.col("p") + 1).cast("int").alias("pos"),
        F.concat(F.lit("https://"), host_of("url"), cut_before_last(F.col("l.vdpSeoUrl"), "&zip")).alias("url"),
        F.coalesce(F.upper(F.col("l.vin")), F.lit("")).alias("vin"),
        autotrader_price(F.col("l.derivedPrice")).alias("price"),
        F.col("l.title").alias("title"),
        F.col("l.trim").alias("trim"),
        F.col("l.modelCode").alias("model_code"),
        F.col("l.colorExteriorSimple").alias("color"),
        F.col("l.description").alias("description"),
        "page_no",
    )


def dollar_price(c: Column) -> Column:
    """The integer directly after '$'; a comma in the number or no '$' gives 0."""
    digits = F.regexp_extract(c, r"\$([0-9]+)", 1)
    comma = F.coalesce(c.rlike(r"\$[0-9]+,"), F.lit(False))
    return F.when(comma | (F.coalesce(digits, F.lit("")) == ""), F.lit(0)) \
        .otherwise(F.coalesce(digits.try_cast("int"), F.lit(0)))


def metro_states(gazetteer: DataFrame) -> DataFrame:
    """State of each metro shortcode (one row per shortcode)."""
    return gazetteer.groupBy(F.col("shortcode").alias("search_term")).agg(F.min("state").alias("metro_state"))


def cards_craigslist(pages: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """One card per result row of the results list; a truncated row counts only if its link is complete."""
    p = _search_pages(pages, "craigslist")
    section = after("body", r'<div\b[^>]*\bid="sortable-results"')
    rows = blocks_after(section, r"<li\b[^>]*\b" + class_attr("result-row") + r"[^>]*>")
    exploded = p.select("page_id", "run_id", "search_term", "page_no", F.posexplode(rows).alias("p", "row"))
    row = cut_at(F.col("row"), r"</li>")
    link = link_pattern()
    cards = exploded.where(has(row, link)).select(
        "page_id", "run_id", "search_term", "page_no",
        (F.col("p") + 1).cast("int").alias("pos"),
        field(row, link, 1).alias("url"),
        element_text(field(row, link, 2)).alias("title"),
        # Read without a time zone: an hour that the session's zone skips is a valid time of the site.
        field(row, r'<time\b[^>]*\bdatetime="(\d{4}-\d\d-\d\d \d\d:\d\d)"').try_cast("timestamp_ntz").alias("posted_at"),
        dollar_price(F.coalesce(element_text(field(row, element_inner("span", "result-price"))), F.lit("")))
        .alias("price"),
        F.coalesce(strip_ws(F.translate(element_text(field(row, element_inner("span", "result-hood"))), "()", "")),
                   F.lit("")).alias("hood"),
    )
    return (
        cards.join(broadcast_if_small(metro_states(gazetteer)), "search_term", "left")
        .select("page_id", "run_id", "search_term", "pos", "url", "title", "posted_at", "price", "hood",
                F.coalesce("metro_state", F.lit("")).alias("metro_state"), "page_no")
    )


def cards_rennlist(pages: DataFrame, max_pages: int | None = FORUM_MAX_PAGES) -> DataFrame:
    """One card per thread row with a title link, on the first ``max_pages`` result pages (None: on all)."""
    p = _search_pages(pages, "rennlist")
    if max_pages is not None:
        p = p.where(F.col("page_no") <= max_pages)
    section = after("body", r'<div\b[^>]*\bid="threadslist"')
    rows = blocks_after(section, r"<div\b[^>]*\b" + class_attr("trow") + r"[^>]*>")
    link = link_pattern("title")
    with_link = F.filter(rows, lambda r: r.rlike("(?s)" + link))
    exploded = p.select("page_id", "run_id", "search_term", "page_no", F.posexplode(with_link).alias("p", "row"))
    row = F.col("row")
    return exploded.select(
        "page_id", "run_id", "search_term",
        (F.col("p") + 1).cast("int").alias("pos"),
        field(row, link, 1).alias("url"),
        element_text(field(row, link, 2)).alias("title"),
        F.coalesce(element_text(field(row, BLUE_BADGE)), F.lit("")).alias("badge"),
        F.when(has(row, SOLD_MARK), F.lit(1))
        .otherwise(F.lit(0)).alias("sold"),
        "page_no",
    )


def cards_dealer(pages: DataFrame) -> DataFrame:
    """One card per complete link inside the inventory blocks, made absolute with the dealer's domain."""
    p = _search_pages(pages, "dealer")
    divs = blocks_after("body", r"<div\b[^>]*\b" + class_attr("vehicle-listing-ymm") + r"[^>]*>")
    link = "(?s)" + link_pattern()
    links = F.flatten(F.transform(divs, lambda d: F.zip_with(
        F.regexp_extract_all(cut_at(d, r"</div>"), F.lit(link), 1),
        F.regexp_extract_all(cut_at(d, r"</div>"), F.lit(link), 2),
        lambda h, t: F.struct(h.alias("href"), t.alias("text")))))
    total = field("body", r"[0-9]+\s+to\s+[0-9]+\s+of\s+([0-9]+)").try_cast("int")
    exploded = p.select("page_id", "run_id", "search_term", "page_no", total.alias("total"),
                        F.posexplode(links).alias("p", "a"))
    href = F.col("a.href")
    return exploded.select(
        "page_id", "run_id", "search_term",
        (F.col("p") + 1).cast("int").alias("pos"),
        F.when(href.startswith("/"), F.concat(F.lit("https://"), F.col("search_term"), href)).otherwise(href)
        .alias("url"),
        element_text(F.col("a.text")).alias("title"),
        "total",
        "page_no",
    )


def hemmings_price(text: Column) -> Column:
    """Digits and dots of the price text; a dot or no digits gives 0, else the integer."""
    kept = F.regexp_replace(F.coalesce(text, F.lit("")), r"[^0-9.]", "")
    return F.when(kept.contains(".") | (kept == ""), F.lit(0)).otherwise(F.coalesce(kept.try_cast("int"), F.lit(0)))


def hemmings_seller(label: Column, price_text: Column) -> Column:
    lab = F.coalesce(strip_ws(label), F.lit(""))
    return (
        F.when(lab == "Private Seller", F.lit("Private Party"))
        .when((lab == "") & (F.coalesce(strip_ws(price_text), F.lit("")) == "Auction"), F.lit("Auction"))
        .otherwise(F.lit("Dealership"))
    )


def cards_hemmings(pages: DataFrame) -> DataFrame:
    """One card per complete result element: link, headline, place, price and seller type."""
    p = _search_pages(pages, "hemmings")
    results = F.regexp_extract_all("body", F.lit(r"(?s)<web-result\b[^>]*>(.*?)</web-result>"), 1)
    exploded = p.select("page_id", "run_id", "search_term", "page_no", F.posexplode(results).alias("p", "r"))
    r = F.col("r")
    location = element_text(field(r, element_inner("div", "location")))
    city, state = split_last_comma(F.coalesce(location, F.lit("")))
    price_text = element_text(field(r, element_inner("div", "price")))
    return exploded.select(
        "page_id", "run_id", "search_term",
        (F.col("p") + 1).cast("int").alias("pos"),
        field(r, r'<a\b[^>]*\bhref="([^"]*)"').alias("url"),
        element_text(field(r, element_inner("h3", "headline"))).alias("title"),
        city.alias("city"), state.alias("state"),
        hemmings_price(price_text).alias("price"),
        hemmings_seller(element_text(field(r, element_inner("div", "seller"))), price_text).alias("seller_type"),
        "page_no",
    )


CARD_COLUMNS = {
    "carmax": ["page_id", "run_id", "search_term", "page_no", "pos", "stock_number", "url", "total"],
    "autotrader": ["page_id", "run_id", "search_term", "pos", "url", "vin", "price", "title", "trim", "model_code",
                   "color", "description"],
    "craigslist": ["page_id", "run_id", "search_term", "pos", "url", "title", "posted_at", "price", "hood",
                   "metro_state"],
    "rennlist": ["page_id", "run_id", "search_term", "pos", "url", "title", "badge", "sold"],
    "dealer": ["page_id", "run_id", "search_term", "pos", "url", "title", "total"],
    "hemmings": ["page_id", "run_id", "search_term", "pos", "url", "title", "city", "state", "price",
                 "seller_type"],
}


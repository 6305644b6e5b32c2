"""Conformed listings from detail pages, one extractor per source.

Each extractor reads the usable detail pages of its source, pulls the fields out of the page (embedded JSON or
labelled HTML), and normalises them to the common listing columns. Where the source's search card carries fields
the detail page lacks, the latest card of the url as of the page's run is joined in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.html import element_inner, field
from lotwise.functions.text import (clean_text, contains_any, digits_only, element_text, html_unescape, int_or_zero, let,
                                    split_first_comma, strip_tags, strip_ws)
from lotwise.functions.titles import listing_title_parts
from lotwise.operators.geo import neighborhood_validate
from lotwise.operators.joins import broadcast_if_small
from lotwise.operators.repairs import WANTED_WORDS
from lotwise.sources import cards as cardlib
from lotwise.sources.cards import parses_as_json
from lotwise.sources.lookups import gazetteer_leaf_names
from lotwise.sources.pages import page_scan

CARMAX_VEHICLE_SCHEMA = (
    "Vin STRING, Year INT, Make STRING, Model STRING, Trim STRING, Mileage INT, Price DOUBLE, IsSold BOOLEAN, "
    "ExteriorColor STRING, InteriorColor STRING, Transmission STRING, DriveTrain STRING, Description STRING, "
    "Size STRING, StockNumber BIGINT, Features ARRAY<STRUCT<DisplayText: STRING>>"
)
CARMAX_VEHICLE_SPAN = r'<span\b[^>]*\bdata-prop="vehicleInfo"[^>]*>(.*?)</span>'
# Carmax also drops adverts whose description says they are sold.
CARMAX_DROP_WORDS = ["sold"] + WANTED_WORDS
FEATURE_SEPARATOR = "\r\n "


def contains_any_lower(c: Column, words: list[str]) -> Column:
    return contains_any(F.lower(c), words)


def listings_carmax(pages: DataFrame) -> DataFrame:
    """One listing per carmax detail page whose embedded vehicle JSON parses."""
    p = page_scan(pages, "carmax", "detail").select(
        "page_id", "run_id", "url", "fetched_at", "body", field("body", CARMAX_VEHICLE_SPAN).alias("_json"))
    wanted = let("_json", lambda j: parses_as_json(j) & ~contains_any_lower(
        F.from_json(j, "Description STRING")["Description"], CARMAX_DROP_WORDS))
    v = p.where(wanted).withColumn("v", F.from_json("_json", CARMAX_VEHICLE_SCHEMA))
    bubble = clean_text(element_text(field("body", element_inner("div", "info-bubble"))))
    city, state = split_first_comma(F.coalesce(bubble, F.lit("")))
    features = F.coalesce(F.col("v.Features"), F.array())
    description = F.array_join(
        F.transform(features, lambda f: F.concat(F.coalesce(f["DisplayText"], F.lit("")), F.lit(FEATURE_SEPARATOR))),
        "")
    return (
        v.select(
            "page_id", "url",
            F.coalesce(F.upper("v.Vin"), F.lit("")).alias("vin"),
            F.col("v.Year").alias("listing_year"),
            F.col("v.Model").alias("model"),
            F.col("v.Trim").alias("trim"),
            F.col("v.Mileage").alias("mileage"),
            F.col("v.Price").alias("price"),
            F.col("v.Description").alias("title"),
            description.alias("description"),
            F.when(F.col("v.Transmission") == "Automatic", F.lit("Auto")).otherwise(F.lit("Manual"))
            .alias("transmission"),
            F.col("v.DriveTrain").alias("drivetrain"),
            F.col("v.Size").alias("engine_size"),
            city.alias("city"), state.alias("state"),
            F.when(F.col("v.IsSold") == F.lit(True), F.lit(1)).otherwise(F.lit(0)).alias("sold_state"),
            F.lit(1).alias("active"),
            F.lit("Dealership").alias("seller_type"),
            F.lit("Used").alias("cond"),
            "run_id", "fetched_at",
            F.col("v.Make").alias("make"),
            F.col("v.ExteriorColor").alias("exterior_color"),
            F.col("v.InteriorColor").alias("interior_color"),
        )
    )


# Site ids of the stored listings, by source name (the site registry holds the same pairs).
SITE_IDS = {"carmax": 1, "rennlist": 2, "craigslist": 3, "dealer": 4, "autotrader": 5, "hemmings": 6}
SCAM_WORDS = ["scam"]
SOLD_WORDS = ["sold"]

# The conformed observation every extractor returns: one row per usable detail page.
OBSERVATION_SCHEMA = (
    "page_id BIGINT, run_id BIGINT, fetched_at TIMESTAMP_NTZ, site_id INT, url STRING, vin STRING, "
    "listing_year INT, make STRING, model STRING, trim STRING, model_detail STRING, mileage INT, "
    "price DECIMAL(12,2), title STRING, description STRING, transmission STRING, transmission_detail STRING, "
    "drivetrain STRING, engine_size STRING, exterior_color STRING, interior_color STRING, city STRING, "
    "state STRING, sold_state INT, active INT, seller_type STRING, cond STRING, vhr_link STRING, "
    "listing_date DATE"
)
OBSERVATION_COLUMNS = [f.split(" ")[0] for f in OBSERVATION_SCHEMA.split(", ")]
_OBSERVATION_TYPES = dict(f.split(" ", 1) for f in OBSERVATION_SCHEMA.split(", "))


def conform(rows: DataFrame, source: str, **constants) -> DataFrame:
    """Project extracted rows onto the observation columns: missing text is '', VINs upper-case and alphanumeric.

    Columns absent from ``rows`` are filled from ``constants`` or left NULL (numbers) / '' (text).
    """
    out = []
    for name in OBSERVATION_COLUMNS:
        dtype = _OBSERVATION_TYPES[name]
        if name in constants:
            c = F.lit(constants[name])
        elif name == "site_id":
            c = F.lit(SITE_IDS[source])
        elif name in rows.columns:
            c = F.col(name)
        else:
            c = F.lit(None)
        if dtype == "STRING":
            c = F.coalesce(c.cast("string"), F.lit(""))
        if name == "vin":
            v = F.upper(strip_ws(c))
            c = F.when(v.rlike("^[A-Z0-9]+$"), v).otherwise(F.lit(""))
        out.append(c.cast(dtype.lower()).alias(name))
    return rows.select(*out)


def run_starts(pages: DataFrame) -> DataFrame:
    """(run_id, run_started): each run's earliest capture. One row per run, so it is cheap to broadcast."""
    return pages.groupBy("run_id").agg(F.min("fetched_at").alias("run_started"))


def with_run_date(rows: DataFrame, pages: DataFrame) -> DataFrame:
    starts = broadcast_if_small(run_starts(pages))
    return rows.join(starts, "run_id", "left").withColumn("run_date", F.to_date("run_started")).drop("run_started")


def with_latest_card(details: DataFrame, cards: DataFrame, pages: DataFrame, key: str = "url", how: str = "left") -> DataFrame:
    """Detail rows with the search card of their ``key``: that of their own run, else the latest one of an earlier run.

    A car can show up in several searches of a run: the first card by (page_id, pos) counts. Each card holds from its
    run until the next run that has one, so a detail row meets one card at most. The card's columns get the prefix
    ``card_``; they are NULL where no card was captured yet.
    """
    values = [c for c in cards.columns if c not in ("run_id", key)]
    first = cards.groupBy("run_id", key).agg(F.min_by(F.struct(*values), F.struct("page_id", "pos")).alias("_card"))
    starts = broadcast_if_small(run_starts(pages))
    in_time = F.struct("run_started", "run_id")
    until = F.lead(in_time).over(Window.partitionBy(key).orderBy(in_time))
    held = first.join(starts, "run_id").select(F.col(key).alias("_key"), in_time.alias("_from"), until.alias("_until"), "_card")
    rows = details.join(starts, "run_id").withColumn("_at", in_time).drop("run_started")
    holds = (F.col(key) == F.col("_key")) & (F.col("_at") >= F.col("_from")) & (F.col("_until").isNull() | (F.col("_at") < F.col("_until")))
    return rows.join(held, holds, how).select(*details.columns, *[F.col(f"_card.{c}").alias(f"card_{c}") for c in values])


def state_codes_lookup(states: DataFrame) -> DataFrame:
    """(state_key, state_code): lower-cased state name to its two-letter code, blank codes left out."""
    return (
        states.where(strip_ws("value") != "")
        .groupBy(F.lower(strip_ws("label")).alias("state_key")).agg(F.min("value").alias("state_code"))
    )


def with_state_code(rows: DataFrame, states: DataFrame, name_col: str = "state") -> DataFrame:
    """Replace a state name by its code, ignoring case; names the table does not know pass through."""
    keyed = rows.withColumn("state_key", F.lower(strip_ws(name_col)))
    joined = keyed.join(broadcast_if_small(state_codes_lookup(states)), "state_key", "left")
    return joined.withColumn(name_col, F.coalesce("state_code", F.col(name_col))).drop("state_key", "state_code")


def _unwanted(title: Column, scam: bool) -> Column:
    words = WANTED_WORDS + (SCAM_WORDS if scam else [])
    return contains_any(F.lower(F.coalesce(title, F.lit(""))), words)


def _sold_by_title(title: Column) -> Column:
    return contains_any(F.lower(F.coalesce(title, F.lit(""))), SOLD_WORDS)


def digits_and_dots(c: Column) -> Column:
    return F.regexp_replace(F.coalesce(c, F.lit("")), r"[^0-9.]", "")


def mileage_number(c: Column, missing: int | None = 0) -> Column:
    """Mileage text without ' mi' and thousands commas as an int; text that is still not a number gives ``missing``."""
    t = F.regexp_replace(F.regexp_replace(strip_ws(F.coalesce(c, F.lit(""))), " mi$", ""), ",", "")
    return F.when(t.rlike("^[0-9]+$"), t.try_cast("int")).otherwise(F.lit(missing).cast("int"))


def auto_or_manual(c: Column) -> Column:
    """'Auto' when the gearbox text mentions tiptronic, pdk or auto; else 'Manual'."""
    low = F.lower(F.coalesce(c, F.lit("")))
    return F.when(contains_any(low, ["tiptronic", "pdk", "auto"]), F.lit("Auto")).otherwise(F.lit("Manual"))


def _pairs(text: Column, pattern: str) -> Column:
    """Array of (label, value) structs from a two-group pattern; values cleaned of tags and entities."""
    return let(text, lambda t: F.zip_with(
        F.regexp_extract_all(t, F.lit("(?s)" + pattern), 1), F.regexp_extract_all(t, F.lit("(?s)" + pattern), 2),
        lambda k, v: F.struct(strip_ws(element_text(k)).alias("label"), clean_text(element_text(v)).alias("value"))))


def _value(pairs: Column, label: str) -> Column:
    """The value of the last pair with this label (later duplicates win), else NULL."""
    return F.try_element_at(F.filter(pairs, lambda p: p["label"] == label), F.lit(-1))["value"]


def with_parts(pages: DataFrame, **parts: Column) -> DataFrame:
    """Pages with parts of their body as columns of their own, each read once per page however many fields come from it.

    Later parts may use earlier ones.
    """
    for name, part in parts.items():
        pages = pages.withColumn(name, part)
    return pages


# Autotrader: the embedded page JSON lives HTML-escaped in a data-birf-extra attribute.
AUTOTRADER_PAGE_SCHEMA = (
    "page STRUCT<vehicle: STRUCT<car_year: STRING, odometer: STRING>, owner: STRUCT<seller_type: STRING>>"
)


def _qaid(tag: str, name: str) -> Column:
    return clean_text(element_text(field("body", rf'<{tag}\b[^>]*\bdata-qaid="{name}"[^>]*>(.*?)</{tag}>')))


def listings_autotrader(pages: DataFrame) -> DataFrame:
    """Listings from autotrader detail pages joined to their latest search card by url without the ZIP part.

    Year, odometer and seller come from the page JSON; trim, drive, gearbox, interior, place and text from tagged
    elements; title, VIN, price, model and colour from the card. Pages of cars that no run had a card of yet give no
    row, because nothing says which car they are about.
    """
    p = with_parts(
        page_scan(pages, "autotrader", "detail"),
        _data=F.from_json(html_unescape(field("body", r'\bdata-birf-extra="([^"]*)"')), AUTOTRADER_PAGE_SCHEMA),
        _drive=_qaid("span", "cntnt-drive"), _gearbox=_qaid("span", "cntnt-transmission"))
    data, drive, gearbox = F.col("_data"), F.col("_drive"), F.col("_gearbox")
    localities = F.regexp_extract_all("body", F.lit(r'(?s)itemprop="addressLocality"[^>]*>(.*?)</span>'), 1)
    regions = F.regexp_extract_all("body", F.lit(r'(?s)itemprop="addressRegion"[^>]*>(.*?)</span>'), 1)
    drive_low = F.lower(drive)
    detail = p.select(
        "page_id", "run_id", "fetched_at", "url",
        F.regexp_replace("url", r"&zip.*$", "").alias("card_url"),
        data["page"]["vehicle"]["car_year"].try_cast("int").alias("listing_year"),
        mileage_number(data["page"]["vehicle"]["odometer"]).alias("mileage"),
        F.when(data["page"]["owner"]["seller_type"] == "p", F.lit("Private Party")).otherwise(F.lit("Dealership"))
        .alias("seller_type"),
        _qaid("span", "cntnt-trim").alias("trim"),
        F.when(contains_any(drive_low, ["2", "front", "rear"]), F.lit("2WD"))
        .when(contains_any(drive_low, ["4", "all"]), F.lit("4WD")).otherwise(drive).alias("drivetrain"),
        F.when(F.coalesce(gearbox, F.lit("")) == "", F.lit("")).otherwise(auto_or_manual(gearbox)).alias("transmission"),
        _qaid("span", "cntnt-interior").alias("interior_color"),
        _qaid("div", "cntnt-description").alias("description"),
        clean_text(element_text(F.try_element_at(localities, F.lit(2)))).alias("city"),
        clean_text(element_text(F.try_element_at(regions, F.lit(2)))).alias("state"),
    )
    cards = cardlib.cards_autotrader(pages).withColumnRenamed("url", "card_url")
    rows = with_run_date(with_latest_card(detail, cards, pages, "card_url", "inner"), pages)
    model = F.coalesce(F.col("card_model_code"), F.lit(""))
    return conform(
        rows.select(
            "*",
            F.col("card_vin").alias("vin"), F.lit("Porsche").alias("make"), model.alias("model"),
            strip_ws(F.concat_ws(" ", model, F.coalesce(F.col("card_trim"), F.lit("")))).alias("model_detail"),
            F.col("card_price").alias("price"), F.col("card_title").alias("title"),
            F.col("card_color").alias("exterior_color"), F.lit("Used").alias("cond"),
            F.lit(0).alias("sold_state"), F.lit(1).alias("active"), F.col("run_date").alias("listing_date"),
        ),
        "autotrader",
    )


def listings_craigslist(pages: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Listings from classifieds postings: title, model line, labelled attributes and body, plus the card.

    The card gives the price, the posting time (the listing date) and the validated neighbourhood as city; the
    state is that of the searched metro. A posting whose card was never captured keeps the price on its own page and
    has no date or city. Wanted and scam posts give no row; a title with "sold" marks it sold.
    """
    groups = F.col("_groups")
    p = with_parts(
        page_scan(pages, "craigslist", "detail"),
        _groups=F.regexp_extract_all("body", F.lit(r'(?s)<p\b[^>]*class="attrgroup"[^>]*>(.*?)</p>'), 1),
        _model_line=clean_text(element_text(field(F.try_element_at(groups, F.lit(1)), r"<b>(.*?)</b>"))),
        _attrs=_pairs(F.coalesce(F.try_element_at(groups, F.lit(2)), F.lit("")), r"<span>([^<]*?):\s*<b>(.*?)</b>"))
    attrs = F.col("_attrs")
    parts = listing_title_parts(F.col("_model_line"))
    body_text = F.regexp_replace(
        F.coalesce(field("body", r'<section\b[^>]*id="postingbody"[^>]*>(.*?)</section>'), F.lit("")),
        r'(?s)<div class="print-information print-qrcode-container">.*?</div>', "")
    gearbox = F.lower(F.substring(F.coalesce(_value(attrs, "transmission"), F.lit("")), 1, 4))
    drive = F.coalesce(_value(attrs, "drive"), F.lit(""))
    condition = _value(attrs, "condition")
    title = clean_text(element_text(field("body", r'<span\b[^>]*id="titletextonly"[^>]*>(.*?)</span>')))
    detail = p.select(
        "page_id", "run_id", "fetched_at", "url", "search_term",
        title.alias("title"),
        parts["year"].alias("listing_year"), parts["make"].alias("make"), parts["model"].alias("model"),
        parts["trim"].alias("trim"),
        strip_ws(F.concat_ws(" ", parts["model"], parts["trim"])).alias("model_detail"),
        clean_text(element_text(body_text)).alias("description"),
        int_or_zero(digits_only(field("body", r'<span\b[^>]*class="price"[^>]*>(.*?)</span>'))).alias("page_price"),
        _value(attrs, "VIN").alias("vin"),
        F.when(condition.isNull(), F.lit("")).when(condition == "New", F.lit("New")).otherwise(F.lit("Used"))
        .alias("cond"),
        _value(attrs, "odometer").try_cast("int").alias("mileage"),
        _value(attrs, "paint color").alias("exterior_color"),
        F.when(gearbox == "auto", F.lit("Auto")).when(gearbox == "manu", F.lit("Manual")).otherwise(F.lit(""))
        .alias("transmission"),
        F.when(drive.isin("fwd", "rwd"), F.lit("2WD")).when(F.lower(drive) == "4wd", F.lit("4WD"))
        .otherwise(F.lit("")).alias("drivetrain"),
        F.when(F.col("url").contains("/ctd/"), F.lit("Dealership"))
        .when(F.col("url").contains("/cto/"), F.lit("Private Party")).otherwise(F.lit("")).alias("seller_type"),
    ).where(~_unwanted(F.col("title"), scam=True))
    cards = neighborhood_validate(cardlib.cards_craigslist(pages, gazetteer), gazetteer_leaf_names(gazetteer),
                                  "run_id", "url", "price", "posted_at")
    rows = (with_latest_card(detail, cards, pages)
            .join(broadcast_if_small(cardlib.metro_states(gazetteer)), "search_term", "left"))
    sold = _sold_by_title(F.col("title"))
    return conform(
        rows.select(
            "*", F.coalesce("card_price", "page_price").alias("price"), F.col("card_city").alias("city"),
            F.col("metro_state").alias("state"), F.to_date("card_posted_at").alias("listing_date"),
            F.when(sold, 1).otherwise(0).alias("sold_state"), F.when(sold, 0).otherwise(1).alias("active"),
        ),
        "craigslist",
    )


def rennlist_price(c: Column) -> Column:
    """Price text without '$' as an int; anything else (a thousands comma included) gives 0."""
    t = strip_ws(F.replace(F.coalesce(c, F.lit("")), F.lit("$"), F.lit("")))
    return F.when(t.rlike("^[0-9]+$"), F.coalesce(t.try_cast("int"), F.lit(0))).otherwise(F.lit(0))


def forum_post_date(text: Column, fetched_at: Column) -> Column:
    """The date part of a forum post stamp: MM-dd-yyyy, or 'Today' / 'Yesterday' relative to the capture."""
    d = strip_ws(F.split(F.coalesce(text, F.lit("")), ",").getItem(0))
    return (
        F.when(d == "Today", F.to_date(fetched_at))
        .when(d == "Yesterday", F.date_sub(F.to_date(fetched_at), 1))
        .otherwise(F.try_to_date(d, "MM-dd-yyyy"))
    )


def listings_rennlist(pages: DataFrame, states: DataFrame) -> DataFrame:
    """Listings from the first post of forum for-sale threads, joined to the thread's card for its badges.

    The post's labelled fields give year, make, model, trim, mileage, price, gearbox, drive, colours and VIN; a
    post without Year or Make gives no row. The poster's location gives city and state (state names become
    codes); the post stamp is the listing date. Sold comes from the card's sold mark, a title with "sold" or a
    closed thread; a dealer badge makes the seller a dealership, and a dealer car under 100 miles is New. Of a thread
    whose card was never captured, the seller is unknown, and so is whether it is sold unless its page says so.
    """
    post, attrs, location = F.col("_post"), F.col("_attrs"), F.col("_location")
    p = with_parts(
        page_scan(pages, "rennlist", "detail"),
        _post=field("body", r'<div\b[^>]*id="post_message_[^"]*"[^>]*>(.*?)</div>'),
        _first=let(post, lambda text: field(text, r"<p\b[^>]*>(.*?)</p>")),
        _attrs=_pairs(F.coalesce("_first", F.lit("")), r"<b>([^<]*?):</b>(.*?)(?=<br|$)"),
        _location=clean_text(element_text(field("body", r"<div>Location:\s*(.*?)</div>"))))
    p = p.where(let(attrs, lambda a: _value(a, "Year").isNotNull() & _value(a, "Make").isNotNull()))
    loc_parts = F.split(F.coalesce(location, F.lit("")), ",")
    city0 = strip_ws(F.get(loc_parts, 0))
    state0 = F.regexp_replace(F.coalesce(strip_ws(F.get(loc_parts, 1)), F.lit("")), "[0-9]", "")
    two_letter_city = F.length(city0) == 2
    gearbox = strip_ws(F.coalesce(_value(attrs, "Transmission"), F.lit("")))
    drive = strip_ws(F.coalesce(_value(attrs, "Drivetrain"), F.lit("")))
    model = F.coalesce(_value(attrs, "Model"), F.lit(""))
    trim = F.coalesce(_value(attrs, "Trim"), F.lit(""))
    year_text = _value(attrs, "Year")
    make_text = _value(attrs, "Make")
    detail = p.select(
        "page_id", "run_id", "fetched_at", "url",
        clean_text(element_text(field("body", r"<h1\b[^>]*>(.*?)</h1>"))).alias("title"),
        year_text.try_cast("int").alias("listing_year"), make_text.alias("make"), model.alias("model"),
        strip_ws(F.concat_ws(" ", model, trim)).alias("model_detail"),
        F.regexp_replace(F.coalesce(_value(attrs, "Mileage"), F.lit("")), ",", "").alias("_miles"),
        rennlist_price(_value(attrs, "Price")).alias("price"),
        F.when(_value(attrs, "Transmission").isNull(), F.lit(""))
        .when(gearbox.isin("Tiptronic", "PDK"), F.lit("Auto")).otherwise(F.lit("Manual")).alias("transmission"),
        F.when(drive == "2 Wheel Drive", F.lit("2WD")).when(drive == "4 Wheel Drive", F.lit("4WD"))
        .otherwise(drive).alias("drivetrain"),
        _value(attrs, "Exterior Color").alias("exterior_color"),
        _value(attrs, "Interior Color").alias("interior_color"),
        _value(attrs, "VIN").alias("vin"),
        F.when(two_letter_city, F.lit("")).otherwise(city0).alias("city"),
        strip_ws(F.when(two_letter_city, city0).otherwise(state0)).alias("state"),
        clean_text(element_text(F.regexp_extract(F.coalesce(post, F.lit("")), r"(?s)</p>(.*)$", 1)))
        .alias("description"),
        forum_post_date(element_text(field("body", r'<div\b[^>]*class="postdate"[^>]*>(.*?)</div>')),
                        F.col("fetched_at")).alias("listing_date"),
        F.coalesce(F.col("body").contains("Closed Thread"), F.lit(False)).alias("_closed"),
    ).where(~_unwanted(F.col("title"), scam=True))
    cards = cardlib.cards_rennlist(pages, max_pages=None).select("run_id", "url", "page_id", "pos", "badge", "sold")
    rows = with_state_code(with_latest_card(detail, cards, pages), states)
    no_card = F.col("card_page_id").isNull()
    badge = strip_ws(F.coalesce(F.col("card_badge"), F.lit("")))
    seller = (F.when(no_card, F.lit("")).when(badge == "Dealer Inventory", F.lit("Dealership"))
              .when(badge == "", F.lit("Private Party")).otherwise(badge))
    miles = F.when(F.col("_miles").rlike("^[0-9]+$"), F.col("_miles").try_cast("int"))
    sold = F.coalesce(F.col("card_sold") == 1, F.lit(False)) | _sold_by_title(F.col("title")) | F.col("_closed")
    few_miles = F.coalesce(miles < 100, F.lit(False))
    return conform(
        rows.select(
            "*", miles.alias("mileage"), seller.alias("seller_type"),
            F.when(no_card & few_miles, F.lit("")).when((seller == "Dealership") & few_miles, F.lit("New"))
            .otherwise(F.lit("Used")).alias("cond"),
            F.when(sold, 1).when(~no_card, 0).alias("sold_state"), F.when(sold, 0).when(~no_card, 1).alias("active"),
        ),
        "rennlist",
    )


def listings_dealer(pages: DataFrame, states: DataFrame) -> DataFrame:
    """Listings from dealer inventory pages: headline, location, definition list and history link.

    The definition list pairs each label with its value cell by position; a Price label that owns two cells
    keeps the second, and later labels shift by one. The title is "year Porsche model" from the headline.
    """
    labels, values = F.col("_labels"), F.col("_values")
    price_at = F.array_position(labels, "Price").cast("int")
    extra = (F.size(values) > F.size(labels)) & (price_at > 0)
    aligned = F.when(extra, F.concat(F.slice(values, 1, F.greatest(price_at - 1, F.lit(0))),
                                     F.slice(values, price_at + 1, F.size(values)))).otherwise(values)
    p = with_parts(
        page_scan(pages, "dealer", "detail"),
        _headline=clean_text(element_text(field("body", r'<div\b[^>]*id="headline"[^>]*>.*?<h1\b[^>]*>(.*?)</h1>'))),
        _labels=F.transform(F.regexp_extract_all("body", F.lit(r"(?s)<dt\b[^>]*>(.*?)</dt>"), 1),
                            lambda x: strip_ws(F.regexp_replace(element_text(x), ":$", ""))),
        _values=F.regexp_extract_all("body", F.lit(r"(?s)<dd\b[^>]*>(.*?)</dd>"), 1),
        _pairs=F.zip_with(labels, aligned, lambda k, v: F.struct(k.alias("label"),
                                                                 clean_text(element_text(v)).alias("value"))),
        _location=clean_text(element_text(field("body", r"Located\s+in\s+([^<]*)<"))),
        _model=clean_text(element_text(field("body", r'<span\b[^>]*itemprop="model"[^>]*>(.*?)</span>'))))
    headline, pairs, location, model = (F.col(c) for c in ("_headline", "_pairs", "_location", "_model"))
    loc = F.regexp_extract(F.coalesce(location, F.lit("")), r"^(.*),\s*(.*)$", 1)
    loc_state = F.regexp_extract(F.coalesce(location, F.lit("")), r"^(.*),\s*(.*)$", 2)
    cond_year = F.regexp_extract(F.coalesce(headline, F.lit("")), r"^(\D+)\s(\d+)", 0)
    year = F.regexp_extract(F.coalesce(headline, F.lit("")), r"^(\D+)\s(\d+)", 2).try_cast("int")
    after_make = strip_ws(F.regexp_extract(F.coalesce(headline, F.lit("")), r"^\D+\s\d+\s+\S+\s*(.*)$", 1))
    gearbox = _value(pairs, "Transmission")
    drive = F.lower(F.coalesce(_value(pairs, "Drivetrain"), F.lit("")))
    condition = _value(pairs, "Condition")
    price = digits_and_dots(_value(pairs, "Price"))
    detail = p.select(
        "page_id", "run_id", "fetched_at", "url",
        year.alias("listing_year"), F.lit("Porsche").alias("make"), model.alias("model"),
        F.when(after_make != "", after_make).otherwise(model).alias("model_detail"),
        strip_ws(F.concat_ws(" ", F.regexp_replace(cond_year, r"^\D+\s", ""), F.lit("Porsche"), model))
        .alias("title"),
        loc.alias("city"), loc_state.alias("state"),
        F.when(price.rlike(r"^[0-9]*\.?[0-9]+$"), price.try_cast("decimal(12,2)")).otherwise(F.lit(0))
        .alias("price"),
        mileage_number(_value(pairs, "Mileage")).alias("mileage"),
        _value(pairs, "Exterior").alias("exterior_color"),
        _value(pairs, "Interior").alias("interior_color"),
        F.coalesce(gearbox, F.lit("")).alias("transmission_detail"),
        F.when(gearbox.isNull(), F.lit("")).otherwise(auto_or_manual(gearbox)).alias("transmission"),
        F.when(drive == "", F.lit("")).when(contains_any(drive, ["all", "4wd"]), F.lit("4WD"))
        .otherwise(F.lit("2WD")).alias("drivetrain"),
        _value(pairs, "VIN").alias("vin"),
        F.when(condition.isNull(), F.lit("")).when(F.lower(condition).contains("new"), condition)
        .otherwise(F.lit("Used")).alias("cond"),
        field("body", r'<a\b[^>]*class="history"[^>]*href="([^"]*)"').alias("vhr_link"),
    ).where(F.col("listing_year").isNotNull())
    rows = with_run_date(with_state_code(detail, states), pages)
    return conform(
        rows.withColumn("listing_date", F.col("run_date")),
        "dealer", seller_type="Dealership", sold_state=0, active=1,
    )


# Marketing phrases removed from the classic-car marketplace's model text, in this order, ignoring case. Each
# phrase's last character is optional and the phrase must be followed by whitespace or the end of the text.
MODEL_NOISE_PHRASES = [
    "Sunroof", "Coupe", "Manual", "Convertible", "converti", "Conver", "Sedan", "Classic Car", "True", "Barn",
    "Find!", "5 Speed Manual Transmission", "Sport Utility Vehicle 4 Door", "SUV 4 Door", "2dr Car", "2 door",
    "4 speed", "autmotic", "manual transmission", "6 speed", "not specified", "Sport Utility Vehicl", "2-dr",
    "Hatchback", "Conv", "6-S", "2DR Turbo",
]


def _quoted(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in text)


def model_noise_strip(model_text: Column, phrases: list[str] = MODEL_NOISE_PHRASES) -> Column:
    """Remove each phrase in turn (case-insensitive, last character optional, then whitespace or the end),
    cleaning the text after each removal.

    The phrases are folded over with ``aggregate``, so the expression stays one regex call per phrase at run
    time instead of a plan that nests every phrase inside the next.
    """
    patterns = F.array(*[F.lit("(?i)" + _quoted(ph[:-1]) + _quoted(ph[-1]) + "?(\\s|$)") for ph in phrases])
    return F.aggregate(patterns, model_text, lambda acc, pattern: clean_text(F.regexp_replace(acc, pattern, F.lit(""))))


def hemmings_details(pages: DataFrame) -> DataFrame:
    """Detail pages of the classic-car marketplace joined to their card, with the title split and model text."""
    block, attrs = F.col("_block"), F.col("_attrs")
    p = with_parts(
        page_scan(pages, "hemmings", "detail"),
        _block=F.coalesce(field("body", r'<div\b[^>]*id="listing-description-details"[^>]*>(.*?)</div>'), F.lit("")),
        _attrs=_pairs(block, r"(?:<p>|<br\s*/?>)\s*([A-Za-z #]+?):\s*(.*?)(?=<br|</p>)"))
    detail = p.select(
        "page_id", "run_id", "fetched_at", "url",
        F.regexp_replace(F.coalesce(_value(attrs, "Mileage"), F.lit("")), r"[^0-9.]", "").alias("_miles"),
        F.coalesce(_value(attrs, "Transmission"), F.lit("")).alias("transmission"),
        _value(attrs, "Exterior Color").alias("exterior_color"),
        _value(attrs, "Interior Color").alias("interior_color"),
        _value(attrs, "VIN").alias("vin"),
        clean_text(element_text(field(block, r'<p\b[^>]*class="description"[^>]*>(.*?)</p>'))).alias("description"),
    )
    cards = cardlib.cards_hemmings(pages).select("run_id", "url", "page_id", "pos", "title", "city", "state", "price", "seller_type")
    rows = with_latest_card(detail, cards, pages)
    parts = listing_title_parts(F.col("card_title"))
    return rows.select(
        "*", parts["year"].alias("listing_year"), parts["make"].alias("make"), parts["model"].alias("model"),
        strip_ws(F.concat_ws(" ", parts["model"], parts["trim"])).alias("model_text"),
    )


def listings_hemmings(pages: DataFrame) -> DataFrame:
    """Listings of the classic-car marketplace: labelled mileage, gearbox, colours, VIN and text from the page;
    year, make and model from the card title (marketing phrases stripped); price, place and seller from the card.
    An advert whose card was never captured has only what its page gives. Wanted and scam adverts give no row; a title
    with "sold" marks the listing sold."""
    rows = hemmings_details(pages).where(~_unwanted(F.col("card_title"), scam=True))
    rows = with_run_date(rows, pages)
    sold = _sold_by_title(F.col("card_title"))
    miles = F.when(F.col("_miles") == "", F.lit(0)).otherwise(F.col("_miles").try_cast("double").try_cast("int"))
    return conform(
        rows.select(
            "*", F.col("card_title").alias("title"), model_noise_strip(F.col("model_text")).alias("model_detail"),
            miles.alias("mileage"), F.col("card_price").alias("price"), F.col("card_city").alias("city"),
            F.col("card_state").alias("state"), F.col("card_seller_type").alias("seller_type"),
            F.when(sold, 1).when(F.col("card_page_id").isNotNull(), 0).alias("sold_state"),
            F.when(sold, 0).when(F.col("card_page_id").isNotNull(), 1).alias("active"),
            F.col("run_date").alias("listing_date"),
        ),
        "hemmings", cond="Used", drivetrain="",
    )


def listings_carmax_observations(pages: DataFrame) -> DataFrame:
    """Carmax listings in the observation layout, dated by their run."""
    rows = with_run_date(listings_carmax(pages), pages)
    return conform(
        rows.select("*", strip_ws(F.concat_ws(" ", F.col("model"), F.coalesce(F.col("trim"), F.lit(""))))
                    .alias("model_detail"), F.col("run_date").alias("listing_date")),
        "carmax",
    )

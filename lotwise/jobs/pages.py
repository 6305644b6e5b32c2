"""Jobs over captured pages: selection, cards, listings, build sheets, coverage and sweeps."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.operators import coverage, geo, sheets as sheet_ops, sweep
from lotwise.plans.refresh import import_page_sheets
from lotwise.sources import cards, listings, page_store, pages as pagelib, sheet_pages, store
from lotwise.sources.lookups import gazetteer_leaf_names
from lotwise.sources.tables import Tables

log = logging.getLogger(__name__)


def page_scan(spark: SparkSession, data_dir: str, source: str = "carmax", kind: str = "detail",
              urls: list[str] | None = None) -> DataFrame:
    """Usable captured pages of one source and kind, optionally limited to a URL list."""
    return pagelib.page_scan(Tables(spark, data_dir).captured_pages, source, kind, urls)


def capture_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first usable capture of each page in each run."""
    return pagelib.capture_dedup(Tables(spark, data_dir).captured_pages)


def page_reject_log(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write unusable pages to a quarantine table, with the reason, and return them."""
    rejects = pagelib.page_reject_log(Tables(spark, data_dir).captured_pages)
    return store.write_snapshot(rejects, store.new_snapshot_path(spark, "page_rejects", root))


def cards_carmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result cards of carmax search pages."""
    return cards.cards_carmax(Tables(spark, data_dir).captured_pages).select(*cards.CARD_COLUMNS["carmax"])


def cards_autotrader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Used-stock result cards of autotrader search pages."""
    return cards.cards_autotrader(Tables(spark, data_dir).captured_pages).select(*cards.CARD_COLUMNS["autotrader"])


def cards_craigslist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result cards of classifieds search pages, with the state of the searched metro."""
    t = Tables(spark, data_dir)
    return cards.cards_craigslist(t.captured_pages, t.metro_gazetteer).select(*cards.CARD_COLUMNS["craigslist"])


def cards_rennlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thread cards of the forum's for-sale listing pages."""
    return cards.cards_rennlist(Tables(spark, data_dir).captured_pages).select(*cards.CARD_COLUMNS["rennlist"])


def cards_dealer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory cards of dealer search pages."""
    return cards.cards_dealer(Tables(spark, data_dir).captured_pages).select(*cards.CARD_COLUMNS["dealer"])


def cards_hemmings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result cards of the classic-car marketplace's search pages."""
    return cards.cards_hemmings(Tables(spark, data_dir).captured_pages).select(*cards.CARD_COLUMNS["hemmings"])


def neighborhood_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each classifieds card's neighbourhood kept as its city only when the gazetteer knows it in that state."""
    t = Tables(spark, data_dir)
    c = cards.cards_craigslist(t.captured_pages, t.metro_gazetteer)
    return geo.neighborhood_validate(c, gazetteer_leaf_names(t.metro_gazetteer))


def listings_carmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed listings of carmax detail pages."""
    return listings.listings_carmax(Tables(spark, data_dir).captured_pages).select(
        "page_id", "url", "vin", "listing_year", "model", "trim", "mileage", "price", "title", "description",
        "transmission", "drivetrain", "engine_size", "city", "state", "sold_state", "active", "seller_type",
        "cond")


def listings_autotrader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed listings of autotrader detail pages, each joined to its search card."""
    return listings.listings_autotrader(Tables(spark, data_dir).captured_pages)


def listings_craigslist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed listings of classifieds postings, with the card's price, posting date and checked city."""
    t = Tables(spark, data_dir)
    return listings.listings_craigslist(t.captured_pages, t.metro_gazetteer)


def listings_rennlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed listings from the first post of each forum for-sale thread."""
    t = Tables(spark, data_dir)
    return listings.listings_rennlist(t.captured_pages, t.state_codes)


def listings_dealer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed listings of dealer inventory pages."""
    t = Tables(spark, data_dir)
    return listings.listings_dealer(t.captured_pages, t.state_codes)


def listings_hemmings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed listings of the classic-car marketplace's detail pages, each combined with its search card."""
    return listings.listings_hemmings(Tables(spark, data_dir).captured_pages)


def model_noise_strip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classic-car marketplace's model text before and after its marketing phrases are removed."""
    rows = listings.hemmings_details(Tables(spark, data_dir).captured_pages)
    return rows.select("page_id", "url", F.col("model_text"),
                       listings.model_noise_strip(F.col("model_text")).alias("model_detail"))


def build_sheet_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header rows of usable build-sheet pages."""
    return sheet_pages.build_sheet_headers(Tables(spark, data_dir).captured_pages).select(
        "page_id", "vin", "year", "model_detail", "msrp", "color", "interior", "warranty_start",
        "production_month_text")


def build_sheet_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factory option rows of usable build-sheet pages."""
    return sheet_pages.build_sheet_options(Tables(spark, data_dir).captured_pages)


def failed_vin_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """VINs whose build-sheet lookups returned only pages without a heading."""
    return sheet_pages.failed_vin_log(Tables(spark, data_dir).captured_pages)


def sheet_page_import(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Import sheets from pages for VINs not yet stored: write sheets, options and failed VINs; return the sheets."""
    from lotwise.operators.keys import next_ids

    t = Tables(spark, data_dir)
    pages = t.captured_pages
    new = sheet_pages.sheet_page_import(pages, t.sheet_snapshot)
    numbered = next_ids(new, t.sheet_snapshot, "sheet_id", ["vin"], "sheet_id")
    written = store.write_snapshot(numbered, store.new_snapshot_path(spark, "page_sheets", root))
    option_rows = (
        sheet_pages.build_sheet_options(pages)
        .join(written.select("page_id", "sheet_id"), "page_id")
        .select("sheet_id", "pos", "code", "value")
    )
    store.write_snapshot(option_rows, store.new_snapshot_path(spark, "page_sheet_options", root))
    store.write_snapshot(sheet_pages.failed_vin_log(pages), store.new_snapshot_path(spark, "failed_vins", root))
    return written.select("vin", "model_year", "model_detail", "msrp", "color", "interior", "warranty_start",
                          "production_month_text", "option_count")


def build_sheet_insert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the sheet and option tables with page sheets added for new VINs; return (vin, source, option_rows)."""
    t = Tables(spark, data_dir)
    sheets, options = import_page_sheets(t.captured_pages, t.sheet_snapshot, t.sheet_option_snapshot)
    sheets = store.write_snapshot(sheets, store.new_snapshot_path(spark, "sheets", root))
    options = store.write_snapshot(options, store.new_snapshot_path(spark, "sheet_options", root))
    return sheet_pages.sheet_sources(sheets, options, t.sheet_snapshot)


def build_sheet_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible VINs that still need a build-sheet lookup."""
    t = Tables(spark, data_dir)
    failed = sheet_pages.failed_vin_log(t.captured_pages)
    return sheet_ops.build_sheet_backlog(t.listing_snapshot, t.sheet_snapshot, failed)


def search_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each result card within its search."""
    t = Tables(spark, data_dir)
    return coverage.search_rank(t.captured_pages, t.metro_gazetteer)


def search_limit(spark: SparkSession, data_dir: str, k: int = 50) -> DataFrame:
    """The first k cards of each search (forum searches: at most five pages)."""
    t = Tables(spark, data_dir)
    return coverage.search_limit(coverage.search_rank(t.captured_pages, t.metro_gazetteer), k)


def result_page_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search in a run: advertised total, cards found and result pages expected and captured."""
    t = Tables(spark, data_dir)
    return coverage.result_page_coverage(t.captured_pages, t.metro_gazetteer)


def run_completeness_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source run, whether every search the targets call for was captured."""
    t = Tables(spark, data_dir)
    return coverage.run_completeness_gate(t.search_targets, t.captured_pages)


def search_target_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected searches of every run, marked captured or not."""
    t = Tables(spark, data_dir)
    return coverage.search_target_coverage(t.search_targets, t.captured_pages)


def sold_sweep(spark: SparkSession, data_dir: str, site: int = 1, run_id: int | None = None,
               root: str | None = None) -> DataFrame:
    """Mark a swept site's listings the run did not see as sold; only after a complete run.

    The default run is the latest run of the site's source. The new listing snapshot (all sites) is written and
    the site's rows are returned. When the run is incomplete nothing is swept and the stored rows are returned.
    """
    if site not in sweep.SWEPT_SITES:
        raise ValueError(f"site {site} is not swept after runs")
    t = Tables(spark, data_dir)
    pages = t.captured_pages
    source = t.site_registry.where(F.col("site_id") == site).collect()[0]["site_name"]
    if run_id is None:
        run_id = pages.where(F.col("source") == source).agg(F.max("run_id")).collect()[0][0]
    gate = coverage.run_completeness_gate(t.search_targets, pages).where(
        (F.col("source") == source) & (F.col("run_id") == run_id)).collect()
    listings_df = t.listing_snapshot
    cols = ["listing_id", "sold_state", "active", "sold_date"]
    if not gate or not gate[0]["complete"]:
        log.warning("run %s of %s is incomplete; no sold sweep", run_id, source)
        return listings_df.where(F.col("site_id") == site).select(*cols)
    swept = sweep.sold_sweep(listings_df, pages, site, source, run_id)
    others = listings_df.where(F.col("site_id") != site)
    written = store.write_snapshot(others.unionByName(swept), store.new_snapshot_path(spark, "listings", root))
    return written.where(F.col("site_id") == site).select(*cols)


def custom_source_extract(spark: SparkSession, data_dir: str, spec=None) -> DataFrame:
    """Rows of a source described only by a specification (row pattern, field patterns and converters).

    Without a specification, the dealer inventory search pages are read through the generic extractor, which
    shows a new source needs no extractor code of its own.
    """
    from lotwise.sources.custom import DEALER_INVENTORY_SPEC
    from lotwise.sources.custom import custom_source_extract as extract

    return extract(Tables(spark, data_dir).captured_pages, spec or DEALER_INVENTORY_SPEC)


def page_store_load(spark: SparkSession, data_dir: str, cut_off: dt.datetime = dt.datetime(2024, 2, 15), root: str | None = None) -> DataFrame:
    """Land the captured pages in a page store in two deliveries, before and from ``cut_off``; return the store's parts."""
    pages = Tables(spark, data_dir).captured_pages
    path = store.new_snapshot_path(spark, "page_store", root)
    early = F.col("fetched_at") < F.lit(cut_off)
    page_store.deliver_pages(pages.where(early), path)
    page_store.deliver_pages(pages.where(~early), path)
    return page_store.page_store_parts(page_store.read_page_store(spark, path), cut_off)

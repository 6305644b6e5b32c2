"""Search coverage: card ranks and limits, result-page coverage, and whether a run captured every target.

These jobs replace the crawler's paging loop with table operations: they say which searches and pages a run
should have, which it captured, and so whether the run was complete enough to treat absence as "sold".
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from lotwise.functions.html import element_inner, field
from lotwise.functions.text import element_text, strip_ws
from lotwise.operators.joins import broadcast_if_small
from lotwise.sources import cards as cardlib, store
from lotwise.sources.pages import usable

# Result-page sizes of the sources that advertise a total.
PAGE_SIZES = {"carmax": 20, "autotrader": 25, "craigslist": 120, "dealer": 10, "hemmings": 60}
SEARCH_SOURCES = ["carmax", "autotrader", "craigslist", "rennlist", "dealer", "hemmings"]
ZIP_WIDTH = 5


def all_cards(pages: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Cards of every source as (source, page_id, run_id, search_term, page_no, pos, url)."""
    cols = ["page_id", "run_id", "search_term", "page_no", "pos", "url"]
    parts = [
        cardlib.cards_carmax(pages).select(F.lit("carmax").alias("source"), *cols),
        cardlib.cards_autotrader(pages).select(F.lit("autotrader").alias("source"), *cols),
        cardlib.cards_craigslist(pages, gazetteer).select(F.lit("craigslist").alias("source"), *cols),
        cardlib.cards_rennlist(pages).select(F.lit("rennlist").alias("source"), *cols),
        cardlib.cards_dealer(pages).select(F.lit("dealer").alias("source"), *cols),
        cardlib.cards_hemmings(pages).select(F.lit("hemmings").alias("source"), *cols),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def first_fetches(pages: DataFrame) -> DataFrame:
    """Page ids of the first status-200 fetch of each search result page in each run, by (fetched_at, page_id)."""
    return (
        pages.where((F.col("kind") == "search") & (F.col("status") == 200))
        .groupBy("run_id", "source", "search_term", "page_no")
        .agg(F.min(F.struct("fetched_at", "page_id")).alias("_f"))
        .select(F.col("_f.page_id").alias("page_id"))
    )


def search_rank(pages: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Rank of each card within its search (run, source, term), by (page_no, pos), from 1 with no gaps.

    A search term can be hot (one term may hold a large share of all pages), so cards are never windowed per
    search. Each result page's card count is summed over the earlier pages of its search (a window over one row
    per page), and a card's rank is that offset plus its position among the cards of its own page (a window over
    at most one page of cards). The cards are stored first, since both steps read them and the pages are far larger.
    """
    page_key = ["run_id", "source", "search_term", "page_no"]
    cards = all_cards(pages, gazetteer).join(first_fetches(pages), "page_id", "left_semi").select(*page_key, "pos", "url")
    cards = store.write_snapshot(cards, store.new_snapshot_path(pages.sparkSession, "search_cards"))
    per_page = cards.groupBy(*page_key).agg(F.count(F.lit(1)).alias("_n"))
    earlier = (Window.partitionBy("run_id", "source", "search_term").orderBy("page_no")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = per_page.select(*page_key, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    within = Window.partitionBy(*page_key).orderBy("pos")
    return cards.join(offsets, page_key).select(
        "run_id", "source", "search_term", "page_no", "pos", "url",
        (F.col("_off") + F.row_number().over(within)).cast("int").alias("rank"))


def search_limit(ranked: DataFrame, k: int = 50, forum_max_pages: int = cardlib.FORUM_MAX_PAGES) -> DataFrame:
    """The first ``k`` cards of each search; forum searches also stop after ``forum_max_pages`` pages."""
    return ranked.where(
        (F.col("rank") <= k) & ((F.col("source") != "rennlist") | (F.col("page_no") <= forum_max_pages)))


def _leading_int(c: Column) -> Column:
    return F.regexp_extract(c, r"([0-9]+)", 1).try_cast("int")


def advertised_total() -> Column:
    """The result count a search page advertises, by source; NULL when it shows none."""
    src = F.col("source")
    body = F.col("body")
    json_ok = cardlib.parses_as_json(body)
    return (
        F.when((src == "carmax") & json_ok, F.get_json_object(body, "$.ResultCount").try_cast("int"))
        .when((src == "autotrader") & json_ok,
              strip_ws(F.get_json_object(body, "$.matchListingCount")).try_cast("int"))
        .when(src == "craigslist", _leading_int(element_text(field(body, element_inner("span", "totalcount")))))
        .when(src == "dealer", field(body, r"[0-9]+\s+to\s+[0-9]+\s+of\s+([0-9]+)").try_cast("int"))
        .when(src == "hemmings", _leading_int(element_text(field(body, element_inner("div", "results-count")))))
    )


def page_size() -> Column:
    expr = None
    for source, size in PAGE_SIZES.items():
        expr = F.when(F.col("source") == source, F.lit(size)) if expr is None else \
            expr.when(F.col("source") == source, F.lit(size))
    return expr


def result_page_coverage(pages: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Per (run, source, term): advertised total, cards found, pages expected and captured, and empty pages."""
    search = pages.where((F.col("kind") == "search") & (F.col("status") == 200)
                         & F.col("source").isin(list(PAGE_SIZES)))
    first = first_fetches(search).withColumn("_first", F.lit(True))
    card_counts = all_cards(search, gazetteer).groupBy("page_id").agg(F.count(F.lit(1)).alias("_cards"))
    per_page = (
        search.select("page_id", "run_id", "source", "search_term", "page_no", advertised_total().alias("_total"))
        .join(first, "page_id", "left")
        .join(card_counts, "page_id", "left")
        .withColumn("_cards", F.when(F.col("_first"), F.coalesce("_cards", F.lit(0))))
    )
    agg = per_page.groupBy("run_id", "source", "search_term").agg(
        F.max("_total").alias("total"),
        F.sum("_cards").cast("bigint").alias("cards"),
        F.countDistinct("page_no").alias("pages_captured"),
        F.count(F.when(F.col("_first") & (F.col("_total") > 0) & (F.col("_cards") == 0), 1)).alias("empty_pages"),
    )
    return agg.select(
        "run_id", "source", "search_term", "total",
        F.coalesce("cards", F.lit(0)).cast("bigint").alias("cards"),
        (F.floor(F.col("total") / page_size()) + 1).cast("int").alias("pages_expected"),
        F.col("pages_captured").cast("bigint").alias("pages_captured"),
        F.col("empty_pages").cast("bigint").alias("empty_pages"),
    )


def expected_terms(targets: DataFrame) -> DataFrame:
    """The distinct (source, term) searches the targets call for.

    Autotrader ZIP ranges expand to every ZIP from the lower bound up to but excluding the upper one, zero-padded
    to five digits (equal bounds give none); classifieds metros and dealer domains are taken as they are; the other
    sources' comma-separated term lists are split and trimmed, empty pieces dropped.
    """
    src = F.col("source")
    lo = F.col("value_from").try_cast("int")
    hi = F.col("value_to").try_cast("int")
    zips = F.when(
        lo.isNotNull() & hi.isNotNull() & (hi > lo),
        F.transform(F.sequence(lo, hi - 1), lambda z: F.lpad(z.cast("string"), ZIP_WIDTH, "0")),
    ).otherwise(F.array().cast("array<string>"))
    split_terms = F.filter(F.transform(F.split(F.col("value_from"), ","), lambda t: strip_ws(t)), lambda t: t != "")
    terms = (
        F.when(src == "autotrader", zips)
        .when(src.isin("craigslist", "dealer"), F.array(F.col("value_from")))
        .when(src.isin("carmax", "hemmings", "rennlist"), split_terms)
        .otherwise(F.array().cast("array<string>"))
    )
    return targets.select("source", F.explode(terms).alias("term")).distinct()


def captured_terms(pages: DataFrame) -> DataFrame:
    """(source, run_id, term, pages): usable search pages per search term and run."""
    return (
        pages.where((F.col("kind") == "search") & usable())
        .groupBy("source", "run_id", F.col("search_term").alias("term"))
        .agg(F.count(F.lit(1)).alias("pages"))
    )


def search_runs(pages: DataFrame) -> DataFrame:
    return (pages.where((F.col("kind") == "search") & F.col("source").isin(SEARCH_SOURCES))
            .select("source", "run_id").distinct())


def run_completeness_gate(targets: DataFrame, pages: DataFrame) -> DataFrame:
    """Per source run: expected searches, how many were captured, extra searches, and completeness."""
    expected = expected_terms(targets).withColumn("_expected", F.lit(True))
    n_expected = expected.groupBy("source").agg(F.count(F.lit(1)).alias("expected"))
    got = captured_terms(pages).join(broadcast_if_small(expected), ["source", "term"], "left")
    per_run = got.groupBy("source", "run_id").agg(
        F.count(F.when(F.col("_expected"), 1)).alias("captured"),
        F.count(F.when(F.col("_expected").isNull(), 1)).alias("extra"),
    )
    return (
        search_runs(pages)
        .join(per_run, ["source", "run_id"], "left")
        .join(broadcast_if_small(n_expected), "source", "left")
        .select(
            "source", "run_id",
            F.coalesce("expected", F.lit(0)).cast("int").alias("expected"),
            F.coalesce("captured", F.lit(0)).cast("int").alias("captured"),
            F.coalesce("extra", F.lit(0)).cast("int").alias("extra"),
        )
        .withColumn("complete", F.col("captured") == F.col("expected"))
    )


def search_target_coverage(targets: DataFrame, pages: DataFrame) -> DataFrame:
    """Every expected search of every run of its source, with whether and how often it was captured."""
    expected = expected_terms(targets)
    runs = search_runs(pages)
    grid = runs.join(broadcast_if_small(expected), "source")
    return (
        grid.join(captured_terms(pages), ["source", "run_id", "term"], "left")
        .select("source", "term", "run_id",
                F.coalesce(F.col("pages") > 0, F.lit(False)).alias("captured"),
                F.coalesce("pages", F.lit(0)).cast("bigint").alias("pages"))
    )

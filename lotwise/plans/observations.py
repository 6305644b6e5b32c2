"""One conformed observation table for every source, and one run's extraction with its quarantine.

Each source's extractor reads only its own pages, so the union below is six independent scans of the page table
that Spark runs side by side; a filter on ``run_id`` or ``source`` given by the caller reaches every scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.sources import listings
from lotwise.sources.pages import page_reject_log, usable

SOURCES = ["carmax", "autotrader", "craigslist", "rennlist", "dealer", "hemmings"]


def source_observations(pages: DataFrame, source: str, states: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Conformed observations of one source's detail pages."""
    if source == "carmax":
        return listings.listings_carmax_observations(pages)
    if source == "autotrader":
        return listings.listings_autotrader(pages)
    if source == "craigslist":
        return listings.listings_craigslist(pages, gazetteer)
    if source == "rennlist":
        return listings.listings_rennlist(pages, states)
    if source == "dealer":
        return listings.listings_dealer(pages, states)
    if source == "hemmings":
        return listings.listings_hemmings(pages)
    raise ValueError(f"unknown source {source!r}")


def all_observations(pages: DataFrame, states: DataFrame, gazetteer: DataFrame,
                     sources: list[str] | None = None) -> DataFrame:
    """Observations of every listed source (all six by default), in one table."""
    out = None
    for source in sources or SOURCES:
        obs = source_observations(pages, source, states, gazetteer)
        out = obs if out is None else out.unionByName(obs)
    return out


def chosen_sources(registry: DataFrame, source: str | None = None) -> list[str]:
    """Built-in sources named in the site registry (a lookup of a handful of rows), optionally only ``source``."""
    registered = [r["site_name"] for r in registry.select("site_name").collect()]
    return [s for s in SOURCES if s in registered and (source is None or s == source)]


def run_rejects(pages: DataFrame, sources: list[str], obs: DataFrame) -> DataFrame:
    """Quarantined pages of ``sources``: unusable fetches (reason ``status`` or ``empty``) and usable detail pages
    that gave no observation in ``obs`` (reason ``no_listing``). Pass stored observations to avoid extracting
    twice."""
    bad_fetch = page_reject_log(pages.where(F.col("source").isin(sources)))
    details = pages.where(F.col("source").isin(sources) & (F.col("kind") == "detail") & usable())
    unparsed = (details.join(obs.select("page_id"), "page_id", "left_anti")
                .select("page_id", "source", "kind", "status", F.lit("no_listing").alias("reason")))
    return bad_fetch.select("page_id", "source", "kind", "status", "reason").unionByName(unparsed)


def source_run_extract(pages: DataFrame, registry: DataFrame, states: DataFrame, gazetteer: DataFrame,
                       source: str | None = None, run_id: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Observations of the chosen source and run (all of them when not given), and the quarantined pages.

    Only sources named in the site registry are extracted. A page is quarantined when its fetch is unusable
    (reason ``status`` or ``empty``) or when it is a usable detail page that gave no observation (reason
    ``no_listing``: truncated or missing fields, no matching search card, or an advert that is not a sale).
    """
    p = pages
    if run_id is not None:  # search pages of earlier runs may hold the latest card of a listing
        p = p.where((F.col("run_id") == run_id) | (F.col("kind") == "search"))
    if source is not None:
        p = p.where(F.col("source") == source)
    chosen = chosen_sources(registry, source)
    obs = all_observations(p, states, gazetteer, chosen)
    return obs, run_rejects(p if run_id is None else p.where(F.col("run_id") == run_id), chosen, obs)

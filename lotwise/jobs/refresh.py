"""Jobs that apply captured pages to the stored tables: matching, upserts, run extraction and full refreshes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.operators import history, upsert
from lotwise.operators.coverage import run_completeness_gate
from lotwise.plans import observations as obs_plan
from lotwise.plans import refresh as refresh_plan
from lotwise.sources import store
from lotwise.sources.tables import Tables


def _all_observations(t: Tables, *columns: str) -> DataFrame:
    """Every source's observations, extracted once and stored, since matching and upserting read them several
    times. With ``columns``, only what these need is read from the pages."""
    obs = obs_plan.all_observations(t.captured_pages, t.state_codes, t.metro_gazetteer).select(*columns or "*")
    return store.write_snapshot(obs, store.new_snapshot_path(t.spark, "observations"))


def _snapshot_day(listings: DataFrame) -> dt.date:
    """The day the stored listing table was taken: the date of its latest created row."""
    value = listings.agg(F.to_date(F.max("created")).alias("d")).collect()[0]["d"]
    return value or dt.date.today()


def _latest_capture_day(pages: DataFrame) -> dt.date:
    value = pages.agg(F.to_date(F.max("fetched_at")).alias("d")).collect()[0]["d"]
    return value or dt.date.today()


def source_run_extract(spark: SparkSession, data_dir: str, source: str | None = None,
                       run_id: int | None = None) -> DataFrame:
    """Conformed observations of the chosen source run (every run of every registered source by default).

    The quarantined pages are written as a snapshot of their own beside the other stored tables.
    """
    t = Tables(spark, data_dir)
    obs, _ = obs_plan.source_run_extract(t.captured_pages, t.site_registry, t.state_codes, t.metro_gazetteer,
                                         source, run_id)
    obs = store.write_snapshot(obs, store.new_snapshot_path(spark, "run_observations"))
    pages = t.captured_pages
    if run_id is not None:
        pages = pages.where(F.col("run_id") == run_id)
    rejects = obs_plan.run_rejects(pages, obs_plan.chosen_sources(t.site_registry, source), obs)
    store.write_snapshot(rejects, store.new_snapshot_path(spark, "run_rejects"))
    return obs


def listing_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every observation labelled new, new_url or known against the stored listings."""
    t = Tables(spark, data_dir)
    return upsert.listing_match(_all_observations(t), t.listing_snapshot).select(
        "page_id", "run_id", "site_id", "url", F.col("_vin").alias("vin"), "match", "match_listing_id",
        "inherit_pcf_id", "inherit_vin_id")


def listing_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored listings after applying all observations as one batch, dated by the latest capture."""
    t = Tables(spark, data_dir)
    pages = t.captured_pages
    table, _ = upsert.listing_upsert(t.listing_snapshot, _all_observations(t), t.sheet_snapshot,
                                     _latest_capture_day(pages))
    return table


def profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile table recomputed from each profile's latest stored listing, with new profiles added for
    listings that have none."""
    t = Tables(spark, data_dir)
    listings = t.listing_snapshot
    profiles, _ = upsert.profile_upsert(listings, t.profile_snapshot, t.sheet_snapshot, t.sheet_option_snapshot,
                                        _snapshot_day(listings))
    return profiles


def listing_store_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Apply all captured runs in time order to the stored tables; returns the final listing table."""
    t = Tables(spark, data_dir)
    initial = refresh_plan.StoreState(t.listing_snapshot, t.profile_snapshot, t.sheet_snapshot,
                                      t.sheet_option_snapshot)
    state, _ = refresh_plan.listing_store_refresh(spark, t.captured_pages, initial, t.site_registry, t.state_codes,
                                                  t.metro_gazetteer, t.search_targets, root)
    return state.listings


def page_stream_ingest(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Read the captured pages as a stream and apply them run by run to the stored tables; returns the listings.

    Restarting with the same ``root`` resumes the stream and never applies a run twice.
    """
    from lotwise.streaming.ingest import page_stream_ingest as ingest

    t = Tables(spark, data_dir)
    initial = refresh_plan.StoreState(t.listing_snapshot, t.profile_snapshot, t.sheet_snapshot,
                                      t.sheet_option_snapshot)
    lookups = {name: getattr(t, name) for name in ("site_registry", "state_codes", "metro_gazetteer",
                                                   "search_targets")}
    target = root or store.new_snapshot_path(spark, "page_stream")
    state = ingest(spark, f"{data_dir.rstrip('/')}/captured_pages*.parquet", initial, lookups, target)
    return state.listings


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every price and status change that the captured runs saw of each listing."""
    t = Tables(spark, data_dir)
    pages = t.captured_pages
    gate = run_completeness_gate(t.search_targets, pages)
    return history.listing_history(pages, _all_observations(t, *history.OBSERVED), t.site_registry, gate)


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week and pair of sources, how many vehicles each lists, both list and only one lists."""
    t = Tables(spark, data_dir)
    return history.source_overlap(t.captured_pages, _all_observations(t, *history.OBSERVED), t.site_registry)

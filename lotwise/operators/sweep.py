"""Sold sweeps: a complete run's absent listings become sold."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.dates import date_text

# Sites whose stored listings are swept after a run.
SWEPT_SITES = [1, 3, 4, 5]


def seen_urls(pages: DataFrame, source: str, run_id: int) -> DataFrame:
    """URLs of the run's status-200 detail pages."""
    return (
        pages.where((F.col("source") == source) & (F.col("run_id") == run_id) & (F.col("kind") == "detail")
                    & (F.col("status") == 200))
        .select(F.col("url").alias("listing_url")).distinct()
    )


def run_start_date(pages: DataFrame, source: str, run_id: int):
    """The date of the run's earliest capture (a single value), or None for an unknown run."""
    row = (pages.where((F.col("source") == source) & (F.col("run_id") == run_id))
           .agg(F.to_date(F.min("fetched_at")).alias("d")).collect()[0])
    return row["d"]


def sold_sweep(listings: DataFrame, pages: DataFrame, site_id: int, source: str, run_id: int,
               run_date=None) -> DataFrame:
    """The site's stored listings after the run: those the run did not see become sold and inactive.

    A listing sold here for the first time gets the run's date as its sold date; one already sold keeps its date.
    Listings of other sites are not returned. ``run_date`` is the run's start date when the caller knows it;
    otherwise it is read from the pages.
    """
    seen = seen_urls(pages, source, run_id).withColumn("_seen", F.lit(True))
    site_rows = listings.where(F.col("site_id") == site_id)
    if run_date is None:
        run_date = run_start_date(pages, source, run_id)
    run_date = F.lit(run_date).cast("date")
    marked = site_rows.join(seen, "listing_url", "left")
    gone = F.col("_seen").isNull()
    first_sale = gone & F.coalesce(F.col("sold_state") == 0, F.lit(False))
    return marked.withColumns({
        "sold_date": F.when(first_sale, date_text(run_date)).otherwise(F.col("sold_date")),
        "sold_state": F.when(gone, F.lit(1)).otherwise(F.col("sold_state")),
        "active": F.when(gone, F.lit(0)).otherwise(F.col("active")),
    }).drop("_seen")


def sold_sweeps(listings: DataFrame, pages: DataFrame, runs: dict[int, list[int]], day: dt.date) -> DataFrame:
    """All stored listings after several complete runs of one ``day``, given as the run ids of each swept site.

    A listing that any of its site's runs did not see becomes sold and inactive, as after :func:`sold_sweep`; the table
    is read and joined once for all of them.
    """
    if not runs:
        return listings
    site_of = F.create_map(*(F.lit(x) for site, ids in runs.items() for run in ids for x in (run, site)))
    seen = (pages.where(F.col("run_id").isin([run for ids in runs.values() for run in ids]) & (F.col("kind") == "detail") & (F.col("status") == 200))
            .groupBy(site_of[F.col("run_id")].alias("site_id"), F.col("url").alias("listing_url")).agg(F.count_distinct("run_id").alias("_seen")))
    due = F.create_map(*(F.lit(x) for site, ids in runs.items() for x in (site, len(ids))))[F.col("site_id")]
    gone = F.coalesce(F.coalesce("_seen", F.lit(0)) < due, F.lit(False))
    first_sale = gone & F.coalesce(F.col("sold_state") == 0, F.lit(False))
    return listings.join(seen, ["site_id", "listing_url"], "left").withColumns({
        "sold_date": F.when(first_sale, F.lit(day.isoformat())).otherwise(F.col("sold_date")),
        "sold_state": F.when(gone, F.lit(1)).otherwise(F.col("sold_state")),
        "active": F.when(gone, F.lit(0)).otherwise(F.col("active")),
    }).select(*listings.columns)

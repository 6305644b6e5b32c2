"""What captured runs say of each listing over time: price and status changes, and which sources list the same vehicles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotwise.functions.text import norm_vin
from lotwise.operators.joins import broadcast_if_small, fetch_if_small
from lotwise.operators.sweep import SWEPT_SITES
from lotwise.sources.listings import SITE_IDS
from lotwise.sources.pages import OK_STATUS

SWEPT_SOURCES = [source for source, site in SITE_IDS.items() if site in SWEPT_SITES]

OBSERVED = ["page_id", "vin", "price", "sold_state"]  # the columns read from observations


def listing_requests(pages: DataFrame, observations: DataFrame, registry: DataFrame) -> DataFrame:
    """Each registered source's listings in each run that asked for their page, with what the run read there.

    A listing is a source's url; autotrader adds the searched ZIP at its end, which is cut off. The first page of the run
    that was fetched whole counts. ``read`` is false if there was none, or if its advert gives no listing.
    """
    url = F.when(F.col("source") == "autotrader", F.regexp_replace("url", "^(.*)&zip.*$", "$1")).otherwise(F.col("url"))
    whole = (F.col("status") == OK_STATUS) & F.coalesce(F.lower("body").contains("</html>"), F.lit(False))
    sites = broadcast_if_small(registry.select("site_id", F.col("site_name").alias("source")))
    asked = (pages.where("kind = 'detail'").join(sites, "source")
             .groupBy("site_id", "source", url.alias("url"), "run_id")
             .agg(F.min(F.when(whole, F.struct("fetched_at", "page_id")))["page_id"].alias("page_id")))
    found = observations.select("page_id", norm_vin("vin").alias("vin"), "price", F.coalesce("sold_state", F.lit(0)).alias("sold"), F.lit(True).alias("read"))
    return asked.join(found, "page_id", "left").withColumn("read", F.coalesce("read", F.lit(False)))


def _runs(pages: DataFrame, gate: DataFrame) -> DataFrame:
    """One row per run: when it started, and the next complete run of its source, which would notice missing listings."""
    runs = pages.groupBy("source", "run_id").agg(F.min("fetched_at").alias("started_at"))
    sweeps = gate.where(F.col("source").isin(SWEPT_SOURCES) & F.col("complete")).select("source", "run_id", F.lit(True).alias("sweeps"))
    this = F.struct("started_at", "run_id")
    later = Window.partitionBy("source").orderBy("started_at", "run_id").rowsBetween(1, Window.unboundedFollowing)
    return runs.join(sweeps, ["source", "run_id"], "left").select("source", "run_id", this.alias("at"), F.min(F.when(F.col("sweeps"), this)).over(later).alias("next_sweep"))


def listing_history(pages: DataFrame, observations: DataFrame, registry: DataFrame, gate: DataFrame) -> DataFrame:
    """The first run that read each listing, and every later run in which its price or its sold mark changed.

    A price of 0 is unknown and leaves the previous one. A complete run of a swept source that didn't ask for a known
    listing marks it sold. ``vehicle`` is the listing's latest VIN, else its url; ``days_on_market`` counts from the first
    run of any source that read the vehicle.
    """
    listing = ["site_id", "url"]
    in_time = Window.partitionBy(*listing).orderBy("at")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ever = in_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    requests = (listing_requests(pages, observations, registry).join(fetch_if_small(_runs(pages, gate)), ["source", "run_id"])
                .withColumns({"known": F.max("read").over(so_far), "next_request": F.lead("at").over(in_time),
                              "latest_vin": F.last(F.when(F.col("read") & (F.col("vin") != ""), F.col("vin")), ignorenulls=True).over(ever)}))
    missed = F.col("next_sweep").isNotNull() & (F.col("next_request").isNull() | (F.col("next_sweep") < F.col("next_request")))
    event = lambda at, price, sold: F.struct(at.alias("at"), price.cast("decimal(12,2)").alias("price"), sold.cast("int").alias("sold"))
    events = F.array_compact(F.array(F.when(F.col("read"), event(F.col("at"), F.when(F.col("price") > 0, F.col("price")), F.col("sold"))),
                                     F.when(missed, event(F.col("next_sweep"), F.lit(None), F.lit(1)))))
    rows = requests.where("known").select(*listing, F.coalesce("latest_vin", "url").alias("vehicle"), F.inline(events))
    rows = rows.withColumn("price", F.last("price", ignorenulls=True).over(so_far))
    rows = rows.withColumns({"before": F.lag(F.struct("price", "sold")).over(in_time)})
    changed = F.col("before").isNull() | ~F.col("price").eqNullSafe(F.col("before.price")) | (F.col("sold") != F.col("before.sold"))
    first_day = F.min(F.to_date("at.started_at")).over(Window.partitionBy("vehicle"))
    return rows.where(changed).select(
        *listing, F.col("at.run_id").alias("run_id"), F.col("at.started_at").alias("started_at"), "vehicle", "price", "sold",
        (F.col("price") - F.col("before.price")).cast("decimal(12,2)").alias("price_change"),
        F.date_diff(F.to_date("at.started_at"), first_day).alias("days_on_market"))


def source_overlap(pages: DataFrame, observations: DataFrame, registry: DataFrame) -> DataFrame:
    """For each week and pair of sources, how many vehicles (by VIN) each lists, both list, and no other source lists.

    Every vehicle and week is reduced to the set of its sources. There are few different sets, and all counts follow from
    how many vehicles have each.
    """
    started = fetch_if_small(pages.groupBy("source", "run_id").agg(F.to_date(F.date_trunc("week", F.min("fetched_at"))).alias("week_start")))
    listed = listing_requests(pages, observations, registry).where("read AND vin <> ''").join(started, ["source", "run_id"])
    sets = (listed.groupBy("week_start", "vin").agg(F.array_sort(F.collect_set("source")).alias("sources"))
            .groupBy("week_start", "sources").agg(F.count("*").alias("n")))
    week = sets.groupBy("week_start").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("sources")))).alias("all"), F.collect_list(F.struct("sources", "n")).alias("sets"))
    a, b = F.col("source_a"), F.col("source_b")
    pairs = week.select("*", F.explode("all").alias("source_a")).select("*", F.explode("all").alias("source_b")).where(a < b)
    has = lambda source: lambda s: F.array_contains(s["sources"], source)
    count = lambda test: F.aggregate(F.filter("sets", test), F.lit(0).cast("bigint"), lambda n, s: n + s["n"])
    only = lambda source: count(lambda s: has(source)(s) & (F.size(s["sources"]) == 1))
    return pairs.select("week_start", "source_a", "source_b", count(has(a)).alias("vehicles_a"), count(has(b)).alias("vehicles_b"),
                        count(lambda s: has(a)(s) & has(b)(s)).alias("vehicles_both"), only(a).alias("only_a"), only(b).alias("only_b"))

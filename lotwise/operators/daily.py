"""Several days of captured runs applied to the stored listings at once.

The result is that of applying one day after another with :func:`lotwise.operators.upsert.listing_upsert`,
:func:`lotwise.operators.sweep.sold_sweeps` and :func:`lotwise.operators.repairs.age_expiry`, but the tables are read and
joined once, however many days there are. That works because a stored listing never changes its site, VIN, URL, profile
or sheet: which day stores a listing follows from the first days of its VIN and of its URL, its values are the latest ones
observed, and only its sale has to be followed from day to day.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.dates import listing_date
from lotwise.functions.text import norm_vin
from lotwise.operators import upsert
from lotwise.operators.identity import first_order
from lotwise.operators.keys import next_ids
from lotwise.operators.repairs import FORUM_SITE_ID
from lotwise.operators.sheets import SHEET_FIRST_YEAR, sheet_by_vin

LISTING = ["site_id", "_vin", "url"]
_DAYS = "array<struct<day: int, date: string, sweeps: map<string, int>, expires: boolean>>"
_FOLLOWED = ["sold_state", "active"]
_OBSERVED = {c: source for c, source in upsert._OBSERVATION_TO_LISTING.items()
             if c not in [*upsert._KEPT_ON_UPDATE, *_FOLLOWED, "site_id", "listing_url"]}


@dataclass
class Day:
    """One day's runs: all run ids, and those of complete runs by the site that they sweep."""

    date: str
    runs: list[int]
    sweeps: dict[int, list[int]]
    expires: bool  # whether old forum listings expire


def daily_observations(observations: DataFrame, days: list[Day]) -> DataFrame:
    """One observation per day and (site, VIN, URL), with the number of its day."""
    runs = observations.sparkSession.createDataFrame([(run, k) for k, day in enumerate(days) for run in set(day.runs)], "run_id long, day int")
    return upsert.latest_per_listing(observations.join(F.broadcast(runs), "run_id"), ["day"])


def matched_observations(daily: DataFrame, stored: DataFrame, sheets: DataFrame, first_sheet_year: int = SHEET_FIRST_YEAR) -> DataFrame:
    """Daily observations with the VIN of their listing, and the profile and sheet that it gets if it is new.

    ``lost`` ones can't be stored: their VIN is not stored yet and needs a build sheet that is not there. Pass stored
    observations, which are read several times.
    """
    keys = upsert._stored_keys(stored)
    in_time = F.struct("day", "fetched_at", "page_id")
    owners = keys.where("_vin <> ''").groupBy("_vin").agg(F.min_by(F.struct("pcf_id", "vin_id"), first_order()).alias("_owner"))
    sheet = sheet_by_vin(sheets).select("_vin", F.col("sheet_id").alias("_sheet_id"))
    needs_sheet = F.coalesce(F.col("listing_year") >= first_sheet_year, F.lit(False))
    no_sheet = needs_sheet & F.col("_sheet_id").isNull()
    own_sheet = F.when(needs_sheet, F.col("_sheet_id"))
    with_vin = daily.where("_vin <> ''").join(sheet, "_vin", "left")
    # The first listing of a new VIN gives its sheet to those of later days.
    first = with_vin.where(~no_sheet).groupBy("_vin").agg(F.min_by(F.struct("day", own_sheet.alias("vin_id")), in_time).alias("_start"))
    owner, start = F.col("_owner"), F.col("_start")
    known = owner.isNotNull() | F.coalesce(F.col("day") > start["day"], F.lit(False))
    with_vin = (with_vin.join(owners, "_vin", "left").join(first, "_vin", "left")
                .select(*daily.columns, owner["pcf_id"].alias("pcf_id"),
                        F.when(owner.isNotNull(), owner["vin_id"]).when(known, start["vin_id"]).otherwise(own_sheet).alias("vin_id"),
                        (~known & no_sheet).alias("lost")))
    # Without a VIN the URL alone decides: its first listing, in the store or else in the observations.
    without = daily.where("_vin = ''")
    places = ["site_id", "url"]
    at = keys.groupBy("site_id", F.col("listing_url").alias("url")).agg(F.min_by("_vin", "listing_id").alias("_at"))
    began = (with_vin.where("NOT lost").select(*LISTING, "day", "fetched_at", "page_id").unionByName(without.select(*LISTING, "day", "fetched_at", "page_id"))
             .groupBy(*places).agg(F.min_by("_vin", in_time).alias("_began")))
    without = (without.join(at, places, "left").join(began, places, "left")
               .withColumns({"_vin": F.coalesce("_at", "_began"), "pcf_id": F.lit(None).cast("bigint"),
                             "vin_id": F.lit(None).cast("bigint"), "lost": F.lit(False)}).drop("_at", "_began"))
    return with_vin.unionByName(without)


def observed_listings(matched: DataFrame) -> DataFrame:
    """Per listing: its first observation, the latest value observed of each column, and what each day says of its sale."""
    rows = matched.where("NOT lost").select("*", *[F.col(source).alias("_n_" + c) for c, source in _OBSERVED.items()])
    values = {c: upsert._observed(c) for c in _OBSERVED}
    values["vin_code"] = F.when(F.col("_vin") != "", F.col("_vin"))
    latest = [F.max_by(value, F.when(value.isNotNull(), F.col("day"))).alias("_n_" + c) for c, value in values.items()]
    said = F.map_from_entries(F.collect_list(F.struct("day", F.struct(*_FOLLOWED))))
    kept = [c for c in matched.columns if c not in (*LISTING, "lost")]
    return rows.groupBy(*LISTING).agg(F.min_by(F.struct(*kept), "day").alias("_first"), said.alias("_said"), *latest)


def _sale(days: Column) -> Column:
    """Sale state, sold date and active mark after all days: what a day observed, then its sweep, then expiry."""

    def after(was: Column, day: Column) -> Column:
        said = F.try_element_at("_said", day["day"])
        sold = F.coalesce(said["sold_state"], was["sold_state"])
        date = (F.when(said["sold_state"] == 0, F.lit(None).cast("string"))
                .when((said["sold_state"] == 1) & (F.coalesce(was["sold_state"], F.lit(0)) != 1), day["date"]).otherwise(was["sold_date"]))
        there = day["day"] >= F.col("_since")
        due = F.try_element_at(day["sweeps"], F.col("site_id").cast("string"))
        gone = there & F.coalesce(F.coalesce(F.try_element_at("_seen", day["day"]), F.lit(0)) < due, F.lit(False))
        old = there & day["expires"] & F.coalesce(F.col("_dated") <= F.add_months(day["date"].cast("date"), -6), F.lit(False))
        sells = (gone & F.coalesce(sold == 0, F.lit(False))) | (old & ~gone & F.coalesce(sold != 1, F.lit(True)))
        return F.struct(F.when(gone | old, F.lit(1)).otherwise(sold).alias("sold_state"),
                        F.when(sells, day["date"]).otherwise(date).alias("sold_date"),
                        F.when(gone | old, F.lit(0)).otherwise(F.coalesce(said["active"], was["active"])).alias("active"))

    return F.aggregate(days, F.struct("sold_state", "sold_date", "active"), after)


def seen_on_days(pages: DataFrame, days: list[Day]) -> DataFrame:
    """For each listing page of a swept site, how many of a day's complete runs fetched it."""
    swept = [(run, site, k) for k, day in enumerate(days) for site, runs in day.sweeps.items() for run in set(runs)]
    runs = pages.sparkSession.createDataFrame(swept, "run_id long, site_id int, day int")
    return (pages.where("kind = 'detail' AND status = 200").select("run_id", F.col("url").alias("listing_url")).distinct()
            .join(F.broadcast(runs), "run_id").groupBy("site_id", "listing_url", "day").agg(F.count("*").cast("int").alias("n"))
            .groupBy("site_id", "listing_url").agg(F.map_from_entries(F.collect_list(F.struct("day", "n"))).alias("_seen")))


def listings_after(stored: DataFrame, observed: DataFrame, pages: DataFrame, days: list[Day]) -> DataFrame:
    """The listing table after all days. ``observed`` (of :func:`observed_listings`) is read several times."""
    keyed = stored.withColumns({"_vin": norm_vin("vin_code"), "url": F.col("listing_url")})
    hit = F.col("_said").isNotNull()
    kept = keyed.join(observed.drop("_first"), LISTING, "left").select(
        *[F.coalesce("_n_" + c, c).alias(c) if c in _OBSERVED else F.when(hit, F.lit("1")).otherwise(F.col(c)).alias(c) if c == "updated" else F.col(c)
          for c in upsert.LISTING_COLUMNS], "_said", F.lit(-1).alias("_since"))
    new = observed.join(keyed.select(*LISTING).distinct(), LISTING, "left_anti").select("*", "_first.day", "_first.fetched_at", "_first.page_id")
    first = F.col("_first")
    given = {"site_id": F.col("site_id"), "listing_url": F.col("url"), "sold_state": F.lit(0), "active": F.lit(1), "sold_date": F.lit(None).cast("string"),
             "listing_date": F.date_format(first["listing_date"], "yyyy-MM-dd"), "listing_body_type": F.lit(""), "created": first["fetched_at"],
             "updated": F.lit("1"), "pcf_id": first["pcf_id"], "vin_id": first["vin_id"], "vin_code": F.col("_vin"), "listing_id": F.col("listing_id")}
    new = next_ids(new, stored, "listing_id", ["day", "fetched_at", "page_id"], "listing_id").select(
        *[(given[c] if c in given else F.coalesce("_n_" + c, first[_OBSERVED[c]])).alias(c) for c in upsert.LISTING_COLUMNS], "_said", F.col("day").alias("_since"))
    plan = [{"day": k, "date": day.date, "sweeps": {site: len(set(runs)) for site, runs in day.sweeps.items()}, "expires": day.expires} for k, day in enumerate(days)]
    dated = F.when(F.col("site_id") == FORUM_SITE_ID, listing_date("listing_date"))
    rows = kept.unionByName(new).join(seen_on_days(pages, days), ["site_id", "listing_url"], "left").withColumn("_dated", dated)
    rows = rows.withColumn("_sale", _sale(F.from_json(F.lit(json.dumps(plan)), _DAYS)))
    return rows.select(*[F.col(f"_sale.{c}").alias(c) if c in ("sold_state", "sold_date", "active") else F.col(c) for c in upsert.LISTING_COLUMNS])

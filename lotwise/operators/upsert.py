"""Applying observations to the stored tables: matching, listing upserts and profile upserts.

Parquet tables are not updated in place. Each function here takes the current table and a batch and returns the
complete next table as a DataFrame; the caller writes it as a new snapshot. All matching is done with joins on
pre-aggregated keys (one row per VIN, per URL, per listing key), so a key shared by many stored rows is combined
map-side before the shuffle. Blank VINs never become a join key: they would all land in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.profile import body_type, price_to_msrp, profile_flag_columns
from lotwise.functions.text import blank, norm_vin, strip_ws
from lotwise.functions.vehicle import vin_generation
from lotwise.operators.identity import first_order, listing_age, text_key, vehicle_key
from lotwise.operators.joins import left_join_known
from lotwise.operators.keys import assign_public_ids, next_ids
from lotwise.operators.profiles import TITLE_SITE_ID, profile_inputs, with_sheet_and_options
from lotwise.operators.sheets import SHEET_FIRST_YEAR, sheet_by_vin
from lotwise.sources.tables import SCHEMAS

LISTING_COLUMNS = [f.split(" ")[0] for f in SCHEMAS["listing_snapshot"].split(", ")]
PROFILE_COLUMNS = [f.split(" ")[0] for f in SCHEMAS["profile_snapshot"].split(", ")]

# Match labels of an observation against the stored listings.
NEW = "new"              # no stored listing has its VIN (or, VIN-less, its URL)
NEW_URL = "new_url"      # its VIN is stored, but not at this URL: a new listing of a known vehicle
KNOWN = "known"          # the stored listing itself: same site, VIN and URL (or a VIN-less row at the URL)

_OBSERVATION_TO_LISTING = {
    "vin_code": "_vin", "listing_make": "make", "listing_model": "model", "listing_trim": "trim",
    "listing_model_detail": "model_detail", "listing_year": "listing_year", "mileage": "mileage", "city": "city",
    "state": "state", "price": "price", "cond": "cond", "seller_type": "seller_type", "vhr_link": "vhr_link",
    "listing_exterior_color": "exterior_color", "listing_interior_color": "interior_color",
    "listing_transmission": "transmission", "listing_transmission_detail": "transmission_detail",
    "listing_title": "title", "listing_url": "url", "listing_engine_size": "engine_size",
    "listing_description": "description", "listing_drivetrain": "drivetrain", "sold_state": "sold_state",
    "active": "active", "site_id": "site_id",
}
# A new listing is on sale unless its observation says otherwise.
_UNLESS_SAID = {"sold_state": 0, "active": 1}
# Columns an update never changes.
_KEPT_ON_UPDATE = ["listing_id", "listing_date", "created", "pcf_id", "vin_id", "listing_body_type"]


def latest_per_listing(observations: DataFrame, within: list[str] | None = None) -> DataFrame:
    """One observation per (site, VIN, URL): the latest capture, since a later page supersedes an earlier one.

    A capture without a VIN takes the one that another capture of its URL shows. With ``within``, each value of those
    columns is a batch of its own.
    """
    place = [*(within or []), "site_id", "url"]
    keyed = observations.withColumn("_vin", norm_vin("vin"))
    shown = (keyed.where(F.col("_vin") != "").groupBy(*place)
             .agg(F.max_by("_vin", F.struct("fetched_at", "page_id")).alias("_shown")))
    keyed = keyed.join(shown, place, "left").withColumn(
        "_vin", F.when(F.col("_vin") == "", F.coalesce("_shown", F.lit(""))).otherwise(F.col("_vin"))).drop("_shown")
    cols = [c for c in keyed.columns if c not in (*place, "_vin")]
    latest = F.max_by(F.struct(*cols), F.struct("fetched_at", "page_id"))
    return (keyed.groupBy(*place, "_vin").agg(latest.alias("_o"))
            .select(*place, "_vin", *[F.col(f"_o.{c}").alias(c) for c in cols]))


def _stored_keys(stored: DataFrame) -> DataFrame:
    return stored.select("listing_id", "site_id", norm_vin("vin_code").alias("_vin"), "listing_url", "pcf_id",
                         "vin_id", "created")


def listing_match(observations: DataFrame, stored: DataFrame) -> DataFrame:
    """Each observation (one per site, VIN and URL) labelled new, new_url or known against ``stored``.

    ``known`` rows carry the stored ``listing_id`` (the lowest, if the store holds the listing twice);
    ``new_url`` rows carry the profile and sheet of the vehicle's first stored listing.
    """
    obs = latest_per_listing(observations)
    keys = _stored_keys(stored)
    exact = (keys.groupBy("site_id", "_vin", F.col("listing_url").alias("url"))
             .agg(F.min("listing_id").alias("match_listing_id")))
    by_vin = (keys.where(F.col("_vin") != "").groupBy("_vin")
              .agg(F.min_by(F.struct("pcf_id", "vin_id"), first_order()).alias("_first")))
    vin_obs = obs.where(F.col("_vin") != "")
    blank_obs = obs.where(F.col("_vin") == "")
    vin_side = (
        vin_obs.join(exact, ["site_id", "_vin", "url"], "left").join(by_vin, "_vin", "left")
        .withColumn("match", F.when(F.col("match_listing_id").isNotNull(), F.lit(KNOWN))
                    .when(F.col("_first").isNotNull(), F.lit(NEW_URL)).otherwise(F.lit(NEW)))
        .withColumn("inherit_pcf_id", F.when(F.col("match") == NEW_URL, F.col("_first.pcf_id")))
        .withColumn("inherit_vin_id", F.when(F.col("match") == NEW_URL, F.col("_first.vin_id")))
        .drop("_first")
    )
    # Without a VIN the URL alone decides, and the stored VIN stays.
    by_url = (keys.groupBy("site_id", F.col("listing_url").alias("url"))
              .agg(F.min_by(F.struct("listing_id", "_vin"), "listing_id").alias("_at")))
    blank_side = (
        blank_obs.join(by_url, ["site_id", "url"], "left")
        .withColumn("match_listing_id", F.col("_at.listing_id"))
        .withColumn("_vin", F.coalesce("_at._vin", F.lit(""))).drop("_at")
        .withColumn("match", F.when(F.col("match_listing_id").isNotNull(), F.lit(KNOWN)).otherwise(F.lit(NEW)))
        .withColumn("inherit_pcf_id", F.lit(None).cast("bigint"))
        .withColumn("inherit_vin_id", F.lit(None).cast("bigint"))
    )
    return vin_side.unionByName(blank_side)


def _as_listing(obs: DataFrame, as_of: dt.date) -> list[Column]:
    """Stored-listing columns from an observation row (ids and dates left to the caller)."""
    cols = []
    for name in LISTING_COLUMNS:
        if name in _UNLESS_SAID:
            cols.append(F.coalesce(name, F.lit(_UNLESS_SAID[name])).alias(name))
        elif name in _OBSERVATION_TO_LISTING:
            cols.append(F.col(_OBSERVATION_TO_LISTING[name]).alias(name))
    cols += [
        F.when(F.col("sold_state") == 1, F.lit(as_of.isoformat())).alias("sold_date"),
        F.date_format("listing_date", "yyyy-MM-dd").alias("listing_date"),
        F.lit("").alias("listing_body_type"),
        F.col("fetched_at").alias("created"),
        F.lit("1").alias("updated"),
    ]
    return cols


def _observed(column: str) -> Column:
    """The observed value for a listing column, NULL if the observation says nothing about it."""
    value = F.col("_n_" + column)
    if column in ("price", "mileage"):
        return F.when(value > 0, value)
    return value if column in ("listing_year", "sold_state", "active") else F.when(strip_ws(value) != "", value)


def listing_upsert(stored: DataFrame, observations: DataFrame, sheets: DataFrame, as_of: dt.date,
                   first_sheet_year: int = SHEET_FIRST_YEAR) -> tuple[DataFrame, DataFrame]:
    """Apply one batch of observations to the stored listings; returns (next listing table, rejected rows).

    * known: the stored row (every stored row with that site, VIN and URL) takes the observed values, except
      its id, listing date, creation time, profile and sheet. What the observation lacks (no or blank text, no
      number, a price or mileage of 0) leaves the stored value alone. A row that turns sold gets ``sold_date`` =
      ``as_of``; a row observed unsold has none; a swept listing that is seen again becomes active.
    * new_url: inserted with the profile and sheet of the vehicle's first stored listing.
    * new: a listing with a VIN and a year from ``first_sheet_year`` on is inserted only with a stored build
      sheet for its VIN (else it is rejected with reason ``no_sheet``); other new listings are inserted without
      a sheet. New rows get no profile here; :func:`profile_upsert` gives them one.
    """
    matched = listing_match(observations, stored)

    updates = matched.where(F.col("match") == KNOWN)
    upd_cols = [c for c in LISTING_COLUMNS if c not in _KEPT_ON_UPDATE + ["sold_date", "updated"]]
    upd = updates.select("site_id", F.col("_vin").alias("_k_vin"), F.col("url").alias("_k_url"),
                         F.lit(True).alias("_hit"),
                         *[F.col(src).alias("_n_" + dst) for dst, src in _OBSERVATION_TO_LISTING.items()
                           if dst in upd_cols and dst != "site_id"])
    keyed = stored.withColumn("_k_vin", norm_vin("vin_code")).withColumnRenamed("listing_url", "_k_url")
    joined = keyed.join(upd, ["site_id", "_k_vin", "_k_url"], "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    out_cols = []
    for c in LISTING_COLUMNS:
        if c == "listing_url":
            out_cols.append(F.col("_k_url").alias(c))
        elif c in upd_cols and c != "site_id":
            out_cols.append(F.coalesce(F.when(hit, _observed(c)), F.col(c)).alias(c))
        elif c == "sold_date":
            turned_sold = hit & (F.col("_n_sold_state") == 1) & (F.coalesce(F.col("sold_state"), F.lit(0)) != 1)
            out_cols.append(
                F.when(hit & (F.col("_n_sold_state") == 0), F.lit(None).cast("string"))
                .when(turned_sold, F.lit(as_of.isoformat()))
                .otherwise(F.col("sold_date")).alias(c))
        elif c == "updated":
            out_cols.append(F.when(hit, F.lit("1")).otherwise(F.col("updated")).alias(c))
        else:
            out_cols.append(F.col(c))
    kept = joined.select(*out_cols)

    inserts = matched.where(F.col("match") != KNOWN)
    sheet = sheet_by_vin(sheets).select(F.col("_vin"), F.col("sheet_id").alias("_sheet_id"))
    ins = inserts.join(sheet, "_vin", "left")
    eligible = (F.col("_vin") != "") & F.coalesce(F.col("listing_year") >= first_sheet_year, F.lit(False))
    lost = (F.col("match") == NEW) & eligible & F.col("_sheet_id").isNull()
    rejects = ins.where(lost).select("page_id", "run_id", "site_id", "url", F.col("_vin").alias("vin"),
                                     F.lit("no_sheet").alias("reason"))
    ins = ins.where(~lost).select(
        "*",
        F.when(F.col("match") == NEW_URL, F.col("inherit_pcf_id")).alias("_pcf"),
        F.when(F.col("match") == NEW_URL, F.col("inherit_vin_id"))
        .when(eligible, F.col("_sheet_id")).alias("_vid"),
    )
    numbered = next_ids(ins, stored, "listing_id", ["fetched_at", "page_id"], "listing_id")
    new_rows = numbered.select(
        "listing_id", *_as_listing(numbered, as_of),
        F.col("_pcf").cast("bigint").alias("pcf_id"), F.col("_vid").cast("bigint").alias("vin_id"),
    ).select(*LISTING_COLUMNS)
    return kept.select(*LISTING_COLUMNS).unionByName(new_rows), rejects


def profile_values(listings: DataFrame, sheets: DataFrame, options: DataFrame,
                   option_texts: DataFrame | None = None) -> DataFrame:
    """Profile columns computed from each listing and its sheet: generation, body type, gearbox, colour, flags
    and price as a percent of MSRP, keyed by ``listing_id``.

    Without a VIN the generation follows from the model, and at the site with real titles from model and trim."""
    model = F.when(F.col("site_id") == TITLE_SITE_ID, F.col("listing_model_detail")).otherwise(F.col("listing_model"))
    enriched = with_sheet_and_options(listings, sheets, options, option_texts).withColumn(
        "generation", vin_generation("vin_code", "listing_year", model))
    flags = profile_flag_columns(profile_inputs())
    return enriched.select(
        "listing_id",
        F.col("generation").alias("model_number"),
        body_type("sheet_detail", "listing_model_detail").alias("body_type"),
        flags["auto_trans"].alias("auto_trans"),
        F.lower(F.coalesce("listing_exterior_color", F.lit(""))).alias("color"),
        *[flags[k].alias(k) for k in ("longhood", "widebody", "pts", "pccb", "air_cooled", "lwb_seats")],
        price_to_msrp("price", "sheet_msrp").alias("gap_to_msrp"),
    )


def assign_profiles(listings: DataFrame, profiles: DataFrame, min_vin_year: int = 2001) -> DataFrame:
    """Give every listing without a profile one: a repost's profile, else a new profile per vehicle.

    A VIN-less or pre-``min_vin_year`` listing whose title and description equal those of a stored listing that
    has a profile reuses the earliest such profile. Other profile-less listings are grouped by vehicle (VIN, or
    URL when VIN-less) and each group gets one new profile id after the largest stored one; a repost among them joins
    the group of the earliest listing with its text. Returns the listing table with ``pcf_id`` filled and a
    ``_new_profile`` flag.
    """
    with_text = ~blank("listing_description")
    donors = (listings.where(F.col("pcf_id").isNotNull() & with_text)
              .groupBy(text_key("listing_title", "listing_description").alias("_tk"))
              .agg(F.min_by("pcf_id", first_order()).alias("_reuse")))
    needs = F.col("pcf_id").isNull()
    repostable = needs & with_text & (blank("vin_code") | F.coalesce(F.col("listing_year") < min_vin_year,
                                                                     F.lit(False)))
    # Only rows that need a profile take part in the joins: the others would all carry a NULL key, and NULL keys
    # of an outer join all hash to one task.
    settled = listings.where(~needs).withColumn("_new_profile", F.lit(False))
    open_rows = listings.where(needs)
    reposts = (open_rows.where(repostable).withColumn("_tk", text_key("listing_title", "listing_description"))
               .join(donors, "_tk", "left").withColumn("pcf_id", F.col("_reuse")).drop("_tk", "_reuse"))
    linked = reposts.unionByName(open_rows.where(~repostable))
    fresh = linked.where(F.col("pcf_id").isNull()).withColumn("_vkey", vehicle_key())
    leads = (fresh.where(with_text).groupBy(text_key("listing_title", "listing_description").alias("_tk"))
             .agg(F.min_by("_vkey", first_order()).alias("_lead")))
    again = (fresh.where(repostable).withColumn("_tk", text_key("listing_title", "listing_description"))
             .join(leads, "_tk", "left").withColumn("_vkey", F.coalesce("_lead", "_vkey")).drop("_tk", "_lead"))
    fresh = fresh.where(~repostable).unionByName(again)
    groups = fresh.groupBy("_vkey").agg(F.min("listing_id").alias("_first_id"))
    numbered = next_ids(groups, profiles, "profile_id", ["_first_id"], "_new_pcf").select("_vkey", "_new_pcf")
    created = (fresh.join(numbered, "_vkey").withColumn("pcf_id", F.col("_new_pcf"))
               .withColumn("_new_profile", F.lit(True)).drop("_vkey", "_new_pcf"))
    reused = linked.where(F.col("pcf_id").isNotNull()).withColumn("_new_profile", F.lit(False))
    return settled.unionByName(reused).unionByName(created)


def with_current_sheet(listings: DataFrame, sheets: DataFrame) -> DataFrame:
    """Listings with ``vin_id`` set to the sheet now stored for their VIN, which may be newer than the listing.

    Listings of new profiles (``_new_profile``) keep the sheet that they were stored with.
    """
    keyed = listings.withColumn("_vin", F.when(~F.col("_new_profile") & (norm_vin("vin_code") != ""), norm_vin("vin_code")))
    current = sheet_by_vin(sheets).select("_vin", F.col("sheet_id").alias("_sheet_id"))
    return (left_join_known(keyed, current, "_vin")
            .withColumn("vin_id", F.when(F.col("_new_profile"), F.col("vin_id")).otherwise(F.col("_sheet_id")))
            .drop("_vin", "_sheet_id"))


def recompute_profiles(assigned: DataFrame, profiles: DataFrame, sheets: DataFrame, options: DataFrame,
                       as_of: dt.date, touched: DataFrame | None = None,
                       option_texts: DataFrame | None = None) -> DataFrame:
    """The next profile table from listings that all have a profile (``assigned``, with a ``_new_profile`` flag).

    Each profile in scope is recomputed from its latest listing (latest created, then highest id). A new
    profile's age is 0 and, when its listing has no sheet, its price ratio is 0; a known profile's age is the
    days since its vehicle's first stored listing. Public ids are kept where valid and unique and new ones are
    drawn for the rest. In scope are all profiles that have listings, or, when ``touched`` (site_id,
    listing_url) is given, only the new profiles and those with a listing at a touched key: a batch then costs
    work in proportion to what it observed, not to the size of the store. Profiles out of scope are kept.

    ``assigned`` is read several times, so it should be a stored table.
    """
    scoped = assigned
    if touched is not None:
        hit = (assigned.join(touched.select("site_id", "listing_url").distinct(), ["site_id", "listing_url"],
                             "left_semi")
               .select("pcf_id").unionByName(assigned.where("_new_profile").select("pcf_id")).distinct())
        scoped = assigned.join(hit, "pcf_id", "left_semi")
    latest = (scoped.groupBy("pcf_id")
              .agg(F.max_by(F.struct("listing_id", "_new_profile"), first_order()).alias("_l"))
              .select(F.col("pcf_id").alias("profile_id"), F.col("_l.listing_id").alias("listing_id"),
                      F.col("_l._new_profile").alias("_new")))
    listings = assigned.drop("_new_profile")
    chosen = with_current_sheet(assigned.join(latest.select("listing_id"), "listing_id", "left_semi"), sheets)
    values = profile_values(chosen, sheets, options, option_texts)
    # The age of a vehicle depends on all its stored listings, not only the latest one.
    vehicles = listings.withColumn("_vkey", vehicle_key())
    chosen_keys = vehicles.join(latest.select("listing_id"), "listing_id", "left_semi").select("_vkey").distinct()
    ages = listing_age(vehicles.join(chosen_keys, "_vkey", "left_semi").drop("_vkey"), as_of)
    computed = (latest.join(values, "listing_id").join(ages, "listing_id", "left")
                .withColumn("listing_age", F.when(F.col("_new"), F.lit(0))
                            .otherwise(F.coalesce("age_days", F.lit(0))).cast("int")))
    recomputed = computed.join(profiles.select("profile_id", "vid"), "profile_id", "left")
    untouched = profiles.join(latest.select("profile_id"), "profile_id", "left_anti")
    table = recomputed.select(*PROFILE_COLUMNS).unionByName(untouched.select(*PROFILE_COLUMNS))
    return assign_public_ids(table, "profile_id", "vid", "vid").select(*PROFILE_COLUMNS)


def profile_upsert(listings: DataFrame, profiles: DataFrame, sheets: DataFrame, options: DataFrame,
                   as_of: dt.date, touched: DataFrame | None = None,
                   option_texts: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Insert new profiles and overwrite known ones from their latest listing; returns (profiles, listings).

    Every listing first gets a profile (:func:`assign_profiles`); the profiles are then recomputed
    (:func:`recompute_profiles`).
    """
    assigned = assign_profiles(listings, profiles)
    table = recompute_profiles(assigned, profiles, sheets, options, as_of, touched, option_texts)
    return table, assigned.drop("_new_profile").select(*LISTING_COLUMNS)

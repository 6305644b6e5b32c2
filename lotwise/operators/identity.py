"""Vehicle identity across listings: first sightings, repost groups and cross-site matches.

Groups are formed with a partial (map-side) aggregation to one row per key and joined back, never with a window
over the raw rows, so that a hot key (blank VIN, a boiler-plate description) is combined before the shuffle
instead of landing whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.dates import listing_date
from lotwise.functions.text import blank, norm_vin


def text_key(*cols: str) -> Column:
    """Exact, NULL-aware group key of several text columns, as a SHA-256 digest.

    Each value is length-prefixed, so no two different tuples share an encoding; joining on the digest instead
    of the text keeps long descriptions out of the shuffle.
    """
    parts = []
    for c in cols:
        parts += [F.coalesce(F.length(c).cast("string"), F.lit("-1")), F.lit(":"), F.coalesce(F.col(c), F.lit(""))]
    return F.sha2(F.concat(*parts), 256)


def first_order() -> Column:
    """The order that decides which stored listing came first: earliest created, then lowest id."""
    return F.struct(F.col("created"), F.col("listing_id"))


def vehicle_key() -> Column:
    """A listing's vehicle: its VIN, or its URL when the VIN is blank (namespaced so the two never collide)."""
    vin = norm_vin("vin_code")
    return F.when(vin != "", F.concat(F.lit("vin:"), vin)).otherwise(F.concat(F.lit("url:"), F.col("listing_url")))


def listing_age(listings: DataFrame, as_of: dt.date) -> DataFrame:
    """Days from the listing date of the vehicle's first stored listing to ``as_of``."""
    keyed = listings.select("listing_id", "listing_date", "created", vehicle_key().alias("_vkey"))
    first = keyed.groupBy("_vkey").agg(F.min_by("listing_date", first_order()).alias("_first_date"))
    return keyed.join(first, "_vkey").select(
        "listing_id",
        F.datediff(F.lit(as_of).cast("date"), listing_date("_first_date")).alias("age_days"),
    )


def _group_firsts(listings: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
    keyed = listings.withColumn("_gkey", key)
    firsts = keyed.groupBy("_gkey").agg(
        F.min(F.struct(F.col("created"), F.col("listing_id"), F.col("pcf_id"))).alias("_first"),
        F.max(blank("vin_code")).alias("_any_blank_vin"),
    )
    return keyed, firsts


def repost_link(listings: DataFrame, min_vin_year: int = 2001) -> DataFrame:
    """VIN-less or pre-``min_vin_year`` listings with a description, and the profile of their group's first row.

    A group is every stored listing with exactly the same title and description.
    """
    rows = listings.where(~blank("listing_description"))
    keyed, firsts = _group_firsts(rows, text_key("listing_title", "listing_description"))
    wanted = keyed.where(blank("vin_code") | F.coalesce(F.col("listing_year") < min_vin_year, F.lit(False)))
    return wanted.join(firsts, "_gkey").select(
        "listing_id",
        F.col("_first.pcf_id").alias("reused_pcf_id"),
        (F.col("_first.listing_id") == F.col("listing_id")).alias("is_first"),
    )


def repost_cluster(listings: DataFrame) -> DataFrame:
    """Members of title-and-description groups with a VIN-less member, each given the first member's profile."""
    rows = listings.where(~blank("listing_description"))
    keyed, firsts = _group_firsts(rows, text_key("listing_title", "listing_description"))
    return (
        keyed.join(firsts.where(F.col("_any_blank_vin")), "_gkey")
        .select("listing_id", F.col("_first.pcf_id").alias("pcf_id"))
    )


def cross_site_vin_matches(listings: DataFrame) -> DataFrame:
    """VINs listed on two or more sites, with the sorted site list, listing count and distinct profiles."""
    return (
        listings.select(norm_vin("vin_code").alias("vin"), "site_id", "pcf_id")
        .where(F.col("vin") != "")
        .groupBy("vin")
        .agg(
            F.sort_array(F.collect_set("site_id")).alias("sites"),
            F.count(F.lit(1)).alias("listings"),
            F.countDistinct("pcf_id").alias("profiles"),
        )
        .where(F.size("sites") >= 2)
    )

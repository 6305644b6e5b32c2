"""What buyers look up: vehicles on sale with their best offer, and what cars of a kind ask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.functions.profile import price_to_msrp
from lotwise.operators.identity import vehicle_key
from lotwise.operators.joins import broadcast_if_small
from lotwise.operators.profiles import vin_decode
from lotwise.operators.sheets import option_text


def on_sale() -> Column:
    return (F.col("active") == 1) & (F.col("sold_state") == 0)


def vehicle_catalog(listings: DataFrame, profiles: DataFrame, sheets: DataFrame, options: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per profile with listings on sale: its cheapest priced offer, the profile, and the factory build.

    Without a price the offer with the lowest id stands, its price unknown. A listing that is stored twice is one offer.
    """
    offers = listings.where(on_sale() & F.col("pcf_id").isNotNull()).withColumn("price", F.when(F.col("price") > 0, F.col("price")))
    shown = ["listing_id", "listing_title", "listing_url", "site_id", "listing_year", "mileage", "price"]
    sheet = sheets.select(F.col("sheet_id").alias("vin_id"), F.col("sheet_id").alias("known_sheet"))
    best = offers.join(sheet, "vin_id", "left").groupBy(F.col("pcf_id").alias("profile_id")).agg(
        F.min_by(F.struct(*shown), F.struct(F.col("price").isNull(), "price", "listing_id")).alias("best"),
        F.count_distinct("site_id", "listing_url").alias("offers"), F.min("known_sheet").alias("sheet_id"))
    builds = sheets.select("sheet_id", F.when(F.col("msrp") != 0, F.col("msrp")).alias("msrp")).join(option_text(options), "sheet_id", "left")
    sites = broadcast_if_small(registry.select("site_id", "site_name"))
    return (best.select("profile_id", "best.*", "offers", "sheet_id").join(profiles.select("profile_id", "vid", "model_number", "body_type"), "profile_id")
            .join(builds, "sheet_id", "left").join(sites, "site_id", "left")
            .select("profile_id", "vid", "model_number", "body_type", "listing_id", "listing_title", "listing_url", "site_name", "listing_year", "mileage",
                    "price", "offers", "msrp", F.coalesce("options", F.lit("")).alias("options")))


def _quantiles(rows: DataFrame, keys: list[str], value: str, shares: list[float]) -> DataFrame:
    """Exact quantiles of a column in each group, interpolated linearly.

    Equal values are counted before they meet, so a group's task gets its different values, not its rows.
    """
    counts = rows.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).cast("double").alias("value")).agg(F.count("*").alias("n"))
    return counts.groupBy(*keys).agg(F.percentile("value", shares, F.col("n")).alias(value))


def price_guide(listings: DataFrame, sheets: DataFrame) -> DataFrame:
    """What vehicles on sale ask, by generation and model year: price quartiles, and the median mileage and share of MSRP.

    A vehicle that is listed several times counts once, by its cheapest listing. Vehicles of no known generation are left
    out; those without a year form a group of their own.
    """
    priced = listings.where(on_sale() & (F.col("price") > 0))
    cheapest = priced.groupBy(vehicle_key().alias("vehicle")).agg(F.min(F.struct("price", "listing_id"))["listing_id"].alias("listing_id"))
    rows = (priced.join(cheapest, "listing_id", "left_semi").join(vin_decode(priced).select("listing_id", "generation"), "listing_id")
            .where("generation <> ''").join(sheets.select(F.col("sheet_id").alias("vin_id"), "msrp"), "vin_id", "left"))
    percent = price_to_msrp("price", "msrp")
    rows = rows.select("generation", F.coalesce("listing_year", F.lit(-1)).alias("year"), "price", "mileage", F.when(percent > 0, percent).alias("percent"))
    keys = ["generation", "year"]
    found = rows.groupBy(*keys).agg(F.count("*").alias("vehicles"))
    for value, shares in (("price", [0.25, 0.5, 0.75]), ("mileage", [0.5]), ("percent", [0.5])):
        found = found.join(_quantiles(rows, keys, value, shares), keys, "left")
    return found.select("generation", F.when(F.col("year") >= 0, F.col("year")).alias("listing_year"), "vehicles", F.col("price")[0].alias("low_price"),
                        F.col("price")[1].alias("median_price"), F.col("price")[2].alias("high_price"), F.col("mileage")[0].alias("median_mileage"),
                        F.col("percent")[0].alias("median_msrp_percent"))

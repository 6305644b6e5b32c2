"""Vehicle profiles: generation, flags, body type and price against MSRP for stored listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.profile import ProfileInputs, body_type, price_to_msrp, profile_flag_columns
from lotwise.functions.vehicle import generation_from_text, vin_generation, vin_model_year
from lotwise.operators.joins import left_join_known
from lotwise.operators.keys import assign_public_ids
from lotwise.operators.sheets import option_text

# The site whose listings carry a real title; the others pass their description to the profile rules instead.
TITLE_SITE_ID = 1


def vin_decode(listings: DataFrame) -> DataFrame:
    """Generation and model year of each listing's VIN, with the text rules for blank VINs."""
    return listings.select(
        "listing_id",
        vin_generation("vin_code", "listing_year", "listing_model_detail").alias("generation"),
        vin_model_year("vin_code").alias("model_year"),
    )


def generation_from_text_job(listings: DataFrame) -> DataFrame:
    """Generation from listing year and model detail by the year-range and keyword rules."""
    return listings.select(
        "listing_id", generation_from_text("listing_year", "listing_model_detail").alias("generation"))


def with_sheet_and_options(listings: DataFrame, sheets: DataFrame, options: DataFrame | None = None,
                           option_texts: DataFrame | None = None) -> DataFrame:
    """Listings with their sheet (by ``vin_id``) as ``sheet_*`` columns and, if given, the sheet's option text.

    ``option_texts`` (sheet_id, options) may be passed precomputed, so that a caller joining many batches to the
    same options aggregates them once.
    """
    s = sheets.select(
        F.col("sheet_id").alias("vin_id"),
        F.col("msrp").alias("sheet_msrp"),
        F.col("model_year").alias("sheet_year"),
        F.col("model_detail").alias("sheet_detail"),
    )
    out = left_join_known(listings, s, "vin_id")
    if option_texts is None and options is not None:
        option_texts = option_text(options)
    if option_texts is not None:
        out = left_join_known(out, option_texts.withColumnRenamed("sheet_id", "vin_id"), "vin_id")
    return out


def profile_inputs(title_site_id: int = TITLE_SITE_ID) -> ProfileInputs:
    return ProfileInputs(
        generation=F.col("generation"),
        sheet_year=F.col("sheet_year"),
        listing_year=F.col("listing_year"),
        sheet_detail=F.col("sheet_detail"),
        listing_detail=F.col("listing_model_detail"),
        title=F.when(F.col("site_id") == title_site_id, F.col("listing_title"))
        .otherwise(F.col("listing_description")),
        description=F.col("listing_description"),
        options=F.col("options"),
        vin=F.col("vin_code"),
        transmission=F.col("listing_transmission"),
    )


def profile_flags(listings: DataFrame, sheets: DataFrame, options: DataFrame) -> DataFrame:
    """Collector flags and automatic-gearbox class of every stored listing."""
    enriched = with_sheet_and_options(listings, sheets, options).withColumn(
        "generation", vin_generation("vin_code", "listing_year", "listing_model_detail"))
    flags = profile_flag_columns(profile_inputs())
    return enriched.select("listing_id", *[flags[k].alias(k) for k in
                                           ("longhood", "widebody", "pts", "pccb", "air_cooled", "lwb_seats",
                                            "auto_trans")])


def body_type_class(listings: DataFrame, sheets: DataFrame) -> DataFrame:
    """Body type of every stored listing from its own and its sheet's model detail."""
    return with_sheet_and_options(listings, sheets).select(
        "listing_id", body_type("sheet_detail", "listing_model_detail").alias("body_type"))


def price_to_msrp_job(listings: DataFrame, sheets: DataFrame) -> DataFrame:
    """Asking price as a whole percent of the sheet's MSRP; 0 without a sheet or MSRP."""
    return with_sheet_and_options(listings, sheets).select(
        "listing_id", price_to_msrp("price", "sheet_msrp").alias("gap_to_msrp"))


def on_sale_profile_slice(listings: DataFrame, sheets: DataFrame, options: DataFrame) -> DataFrame:
    """For each listing on sale: generation, ceramic brakes and asking price as a percent of MSRP."""
    on_sale = listings.where((F.col("active") == 1) & (F.col("sold_state") == 0))
    enriched = with_sheet_and_options(on_sale, sheets, options)
    opts = F.lower(F.coalesce("options", F.lit("")))
    text_pccb = (F.coalesce(F.lower("listing_title").contains("pccb"), F.lit(False))
                 | F.coalesce(F.lower("listing_description").contains("pccb"), F.lit(False)))
    pccb = opts.contains("ceramic") | opts.contains("pccb") | text_pccb
    return enriched.select(
        "listing_id",
        vin_generation("vin_code", "listing_year", "listing_model_detail").alias("generation"),
        F.when(pccb, F.lit(1)).otherwise(F.lit(0)).alias("pccb"),
        price_to_msrp("price", "sheet_msrp").alias("gap_to_msrp"),
    )


def profile_public_id(profiles: DataFrame) -> DataFrame:
    """Every profile with a unique, lasting six-digit upper-case hexadecimal ``vid``."""
    return assign_public_ids(profiles.select("profile_id", "vid"), "profile_id", "vid", "vid").select(
        "profile_id", "vid")

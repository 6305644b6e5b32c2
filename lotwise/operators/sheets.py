"""Build sheets: option text, attaching sheets to listings, and the lookup backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.text import norm_vin
from lotwise.operators.joins import left_join_known

# Labels of the sheet export that are header fields or filler, not factory options.
HEADER_LABELS = [
    "Division:", "Commission #:", "&nbsp;", "VIN:", "Price:", "Prod Month:", "Warranty Start:", "Exterior:",
    "Interior:",
]

# Listings from this model year on are looked up by VIN for a build sheet.
SHEET_FIRST_YEAR = 2001


def option_text(options: DataFrame, order_col: str = "option_row_id") -> DataFrame:
    """Per sheet: its option values in ``order_col`` order, each followed by a comma (NULL values give ',').

    One sheet holds at most a few hundred factory options, so the ordered list of one sheet fits one task.
    """
    return (
        options.groupBy("sheet_id")
        .agg(F.sort_array(F.collect_list(F.struct(F.col(order_col), F.coalesce("value", F.lit(""))
                                                  .alias("v")))).alias("_opts"))
        .select("sheet_id", F.array_join(F.transform("_opts", lambda o: F.concat(o["v"], F.lit(","))), "")
                .alias("options"))
    )


def sheet_by_vin(sheets: DataFrame) -> DataFrame:
    """One sheet per VIN key (the lowest sheet id when several share it), keyed by ``_vin``."""
    return (
        sheets.select(norm_vin("vin").alias("_vin"), "sheet_id", "msrp", "model_year", "model_detail")
        .where(F.col("_vin") != "")
        .groupBy("_vin")
        .agg(F.min(F.struct("sheet_id", "msrp", "model_year", "model_detail")).alias("_s"))
        .select("_vin", "_s.*")
    )


def build_sheet_enrich(listings: DataFrame, sheets: DataFrame) -> DataFrame:
    """Each listing with the id, MSRP, factory year and factory model of the sheet for its VIN."""
    # Blank VINs match nothing, so they count as having no key.
    keyed = listings.withColumn("_vin", F.when(norm_vin("vin_code") != "", norm_vin("vin_code")))
    return left_join_known(keyed, sheet_by_vin(sheets), "_vin").select(
        "listing_id", "sheet_id", "msrp", "model_year", "model_detail")


def build_sheet_backlog(listings: DataFrame, sheets: DataFrame, failed: DataFrame,
                        first_year: int = SHEET_FIRST_YEAR) -> DataFrame:
    """Eligible VINs with no stored sheet and no recorded failure, with their eligible listing count."""
    eligible = (
        listings.select(norm_vin("vin_code").alias("vin_code"), "listing_year")
        .where((F.col("vin_code") != "") & (F.col("listing_year") >= first_year))
        .groupBy("vin_code").agg(F.count(F.lit(1)).alias("listings"))
    )
    stored = sheets.select(norm_vin("vin").alias("vin_code"))
    return eligible.join(stored, "vin_code", "left_anti").join(failed.select("vin_code"), "vin_code", "left_anti")

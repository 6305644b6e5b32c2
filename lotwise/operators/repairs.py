"""Column rewrites and repairs over the stored listing table.

Each function reads whole tables and returns the rewritten rows; none mutates its input. Functions whose job is
to replace a stored table return the new snapshot, which :mod:`lotwise.sources.store` writes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.functions.dates import date_text, listing_date
from lotwise.functions.text import clean_text, first_match, norm_vin, strip_ws
from lotwise.functions.titles import listing_title_parts
from lotwise.functions.vehicle import generation_from_text
from lotwise.operators.joins import broadcast_if_small, left_join_known

# Title words that mark an advert as "wanted" rather than a sale, in reporting order.
WANTED_WORDS = ["wtb", "looking", "want to buy", "searching", "wanted"]
# Sites that drop wanted adverts, sites that also drop scams, and the site that also drops sold adverts.
WANTED_SITES = [1, 2, 3, 6]
SCAM_SITES = [2, 3, 6]
SOLD_WORD_SITES = [1]

# The forum source, whose listings expire by age and whose dealer listings can be repaired to New.
FORUM_SITE_ID = 2


def text_clean(listings: DataFrame) -> DataFrame:
    """Description with CR/LF/tab deleted, trimmed, and placeholder values blanked."""
    return listings.select("listing_id", clean_text("listing_description").alias("clean"))


def title_split(listings: DataFrame) -> DataFrame:
    """Year, make, model and trim split from each listing title."""
    parts = listing_title_parts("listing_title")
    return listings.select("listing_id", *[parts[k].alias(k) for k in ("year", "make", "model", "trim")])


def listing_date_migrate(listings: DataFrame) -> DataFrame:
    """Stored listing-date strings as dates."""
    return listings.select("listing_id", listing_date("listing_date").alias("listing_date"))


def unwanted_ad_filter(listings: DataFrame) -> DataFrame:
    """Stored adverts that are not sales on their site, with the first matching title word as the reason."""
    title = F.lower(F.col("listing_title"))
    site = F.col("site_id")
    reason = (
        F.when(site.isin(WANTED_SITES), first_match(title, WANTED_WORDS))
    )
    reason = F.coalesce(
        reason,
        F.when(site.isin(SCAM_SITES) & title.contains("scam"), F.lit("scam")),
        F.when(site.isin(SOLD_WORD_SITES) & title.contains("sold"), F.lit("sold")),
    )
    return listings.select("listing_id", "site_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def scam_purge(listings: DataFrame) -> DataFrame:
    """The listing table without rows whose title mentions a scam (NULL titles stay)."""
    return listings.where(~F.coalesce(F.lower(F.col("listing_title")).contains("scam"), F.lit(False)))


def condition_repair_new(listings: DataFrame) -> DataFrame:
    """Forum dealer listings that are Used with 1 to 99 miles become New."""
    hit = (
        (F.col("site_id") == FORUM_SITE_ID)
        & (F.col("seller_type") == "Dealership")
        & (F.col("cond") == "Used")
        & F.col("mileage").between(1, 99)
    )
    return listings.withColumn("cond", F.when(F.coalesce(hit, F.lit(False)), F.lit("New")).otherwise(F.col("cond")))


def condition_repair_used(listings: DataFrame) -> DataFrame:
    """Listings with 100 or more miles become Used."""
    hit = F.coalesce(F.col("mileage") >= 100, F.lit(False))
    return listings.withColumn("cond", F.when(hit, F.lit("Used")).otherwise(F.col("cond")))


def age_expiry(listings: DataFrame, as_of: dt.date, site_id: int = FORUM_SITE_ID, months: int = 6) -> DataFrame:
    """Listings of ``site_id`` dated ``months`` or more before ``as_of`` become sold and inactive.

    The sold date is set to ``as_of`` only when the row was not already sold, so replaying a run changes nothing.
    """
    as_of_col = F.lit(as_of).cast("date")
    parsed = listing_date("listing_date")
    expired = F.coalesce((F.col("site_id") == site_id) & (parsed <= F.add_months(as_of_col, -months)), F.lit(False))
    already = F.coalesce(F.col("sold_state") == 1, F.lit(False))
    return listings.withColumns({
        "sold_date": F.when(expired & ~already, date_text(as_of_col)).otherwise(F.col("sold_date")),
        "sold_state": F.when(expired, F.lit(1)).otherwise(F.col("sold_state")),
        "active": F.when(expired, F.lit(0)).otherwise(F.col("active")),
    })


def state_code_lookup(listings: DataFrame, states: DataFrame) -> DataFrame:
    """State names as two-letter codes, ignoring case; unknown names pass through unchanged."""
    codes = (
        states.select(F.lower("label").alias("_key"), F.col("value"))
        .groupBy("_key").agg(F.min("value").alias("_code"))
    )
    keyed = listings.select("listing_id", "state", F.lower(strip_ws("state")).alias("_key"))
    return (
        keyed.join(broadcast_if_small(codes), "_key", "left")
        .select("listing_id", F.when(F.col("_code").isNotNull(), F.col("_code")).otherwise(F.col("state"))
                .alias("state_code"))
    )


def geo_dimensions(listings: DataFrame, site_id: int = 1) -> DataFrame:
    """Distinct non-blank city and state names used by one site's listings, as (kind, name) rows."""
    rows = listings.where(F.col("site_id") == site_id).select(
        strip_ws("city").alias("city"), strip_ws("state").alias("state"))
    cities = rows.select(F.lit("city").alias("kind"), F.col("city").alias("name"))
    states = rows.select(F.lit("state").alias("kind"), F.col("state").alias("name"))
    return cities.unionByName(states).where(F.col("name").isNotNull() & (F.col("name") != "")).distinct()


def generation_backfill(listings: DataFrame, profiles: DataFrame, text_site_id: int = 3) -> DataFrame:
    """Profiles' model number recomputed from the text of their VIN-less listings.

    ``text_site_id`` reads the model field; other sites read the model detail. A non-blank result of the listing
    with the highest id overwrites the profile; otherwise the stored value stays.
    """
    text = F.when(F.col("site_id") == text_site_id, F.col("listing_model")).otherwise(F.col("listing_model_detail"))
    found = (
        listings.where(norm_vin("vin_code") == "")
        .select("pcf_id", "listing_id", generation_from_text("listing_year", text).alias("gen"))
        .where(F.col("gen") != "")
        .groupBy("pcf_id").agg(F.max_by("gen", "listing_id").alias("_gen"))
    )
    return (
        profiles.join(found, profiles["profile_id"] == found["pcf_id"], "left")
        .select("profile_id", F.coalesce("_gen", "model_number").alias("model_number"))
    )


def generation_purge(listings: DataFrame, profiles: DataFrame, code: str = "997.1") -> tuple[DataFrame, DataFrame]:
    """(kept listings, kept profiles) after deleting the profiles of one generation and all their listings."""
    purged = profiles.where(F.col("model_number") == code).select(F.col("profile_id").alias("pcf_id")).distinct()
    kept_listings = listings.join(purged, "pcf_id", "left_anti")
    kept_profiles = profiles.where(~F.coalesce(F.col("model_number") == code, F.lit(False)))
    return kept_listings, kept_profiles


def ceramic_backfill(listings: DataFrame, profiles: DataFrame, options: DataFrame) -> DataFrame:
    """Profiles' ceramic-brake flag set when a listing's text or its sheet's options mention it; never cleared."""
    text_hits = listings.where(
        F.coalesce(F.lower("listing_title").contains("pccb"), F.lit(False))
        | F.coalesce(F.lower("listing_description").contains("pccb"), F.lit(False))
    ).select("pcf_id")
    ceramic_sheets = (
        options.where(F.lower("value").contains("ceramic") | F.lower("value").contains("pccb"))
        .select(F.col("sheet_id").alias("vin_id")).distinct()
    )
    sheet_hits = listings.select("pcf_id", "vin_id").join(ceramic_sheets, "vin_id", "left_semi").select("pcf_id")
    hits = text_hits.unionByName(sheet_hits).where(F.col("pcf_id").isNotNull()).distinct() \
        .withColumn("_hit", F.lit(True))
    return (
        profiles.join(hits, profiles["profile_id"] == hits["pcf_id"], "left")
        .select("profile_id", F.when(F.col("_hit"), F.lit(1)).otherwise(F.col("pccb")).alias("pccb"))
    )


def keyword_audit(listings: DataFrame, sheets: DataFrame, term: str = "718") -> DataFrame:
    """Listings whose text mentions ``term`` ('listing'), or else whose sheet's model does ('sheet')."""
    t = term.lower()

    def has(c: str):
        return F.coalesce(F.lower(F.col(c)).contains(t), F.lit(False))

    sheet_hit = sheets.where(has("model_detail")).select(F.col("sheet_id").alias("vin_id"), F.lit(True).alias("_s"))
    listing_hit = has("listing_title") | has("listing_model_detail") | has("listing_description")
    return (
        left_join_known(listings.select("listing_id", "vin_id", listing_hit.alias("_l")), sheet_hit, "vin_id")
        .select("listing_id", F.when(F.col("_l"), F.lit("listing")).when(F.col("_s"), F.lit("sheet"))
                .alias("matched_on"))
        .where(F.col("matched_on").isNotNull())
    )

"""Jobs over the stored listing, profile and build-sheet tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.operators import catalog, identity, profiles, repairs, sheets
from lotwise.sources import lookups, seeds, store
from lotwise.sources.tables import SCHEMAS, Tables

# Default run date of the date-dependent jobs: the day after the capture window ends.
DEFAULT_AS_OF = dt.date(2024, 4, 1)


def text_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored descriptions cleaned of line breaks, tabs, padding and placeholder values."""
    return repairs.text_clean(Tables(spark, data_dir).listing_snapshot)


def title_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored titles split into year, make, model and trim."""
    return repairs.title_split(Tables(spark, data_dir).listing_snapshot)


def seed_title_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed export titles split into model year and model detail."""
    return seeds.seed_title_split(Tables(spark, data_dir).seed_vins)


def listing_date_migrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored listing-date strings as dates."""
    return repairs.listing_date_migrate(Tables(spark, data_dir).listing_snapshot)


def vin_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generation and model year decoded from each stored VIN."""
    return profiles.vin_decode(Tables(spark, data_dir).listing_snapshot)


def generation_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generation of each stored listing from its year and model detail."""
    return profiles.generation_from_text_job(Tables(spark, data_dir).listing_snapshot)


def price_to_msrp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Asking price as a whole percent of the factory price."""
    t = Tables(spark, data_dir)
    return profiles.price_to_msrp_job(t.listing_snapshot, t.sheet_snapshot)


def listing_age(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Days since the first stored listing of the same vehicle."""
    return identity.listing_age(Tables(spark, data_dir).listing_snapshot, as_of)


def profile_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collector flags and automatic-gearbox class per stored listing."""
    t = Tables(spark, data_dir)
    return profiles.profile_flags(t.listing_snapshot, t.sheet_snapshot, t.sheet_option_snapshot)


def body_type_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Body type per stored listing from model-detail keywords."""
    t = Tables(spark, data_dir)
    return profiles.body_type_class(t.listing_snapshot, t.sheet_snapshot)


def build_sheet_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build-sheet id, MSRP, factory year and model attached to stored listings by VIN."""
    t = Tables(spark, data_dir)
    return sheets.build_sheet_enrich(t.listing_snapshot, t.sheet_snapshot)


def repost_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile a VIN-less or pre-2001 listing reuses from the first listing with its title and text."""
    return identity.repost_link(Tables(spark, data_dir).listing_snapshot)


def repost_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of repost groups with a VIN-less member, each with the first member's profile."""
    return identity.repost_cluster(Tables(spark, data_dir).listing_snapshot)


def cross_site_vin_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles listed on more than one site, matched by VIN."""
    return identity.cross_site_vin_matches(Tables(spark, data_dir).listing_snapshot)


def option_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each build sheet's option values concatenated in order."""
    return sheets.option_text(Tables(spark, data_dir).sheet_option_snapshot)


def geo_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """City and state names used by carmax listings."""
    return repairs.geo_dimensions(Tables(spark, data_dir).listing_snapshot)


def site_last_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each registered source stamped with the time of its latest captured page."""
    t = Tables(spark, data_dir)
    return lookups.site_last_run(t.site_registry, t.captured_pages.select("source", "fetched_at"))


def state_code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored state names as two-letter codes."""
    t = Tables(spark, data_dir)
    return repairs.state_code_lookup(t.listing_snapshot, t.state_codes)


def unwanted_ad_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored adverts that are wanted or scam posts on their site."""
    return repairs.unwanted_ad_filter(Tables(spark, data_dir).listing_snapshot)


def scam_purge(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the listing table without scam adverts as a new snapshot, and return it."""
    kept = repairs.scam_purge(Tables(spark, data_dir).listing_snapshot)
    stored = store.write_snapshot(kept, store.new_snapshot_path(spark, "listings", root))
    return stored.select("listing_id", "site_id", "listing_title", "pcf_id")


def condition_repair_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forum dealer listings with under 100 miles marked New."""
    return repairs.condition_repair_new(Tables(spark, data_dir).listing_snapshot).select("listing_id", "cond")


def condition_repair_used(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with 100 or more miles marked Used."""
    return repairs.condition_repair_used(Tables(spark, data_dir).listing_snapshot).select("listing_id", "cond")


def age_expiry(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Forum listings posted six months or more before ``as_of`` expired."""
    out = repairs.age_expiry(Tables(spark, data_dir).listing_snapshot, as_of)
    return out.select("listing_id", "sold_state", "active", "sold_date")


def generation_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles' model number recomputed from the text of their VIN-less listings."""
    t = Tables(spark, data_dir)
    return repairs.generation_backfill(t.listing_snapshot, t.profile_snapshot)


def generation_purge(spark: SparkSession, data_dir: str, code: str = "997.1", root: str | None = None) -> DataFrame:
    """Delete one generation's profiles and their listings; write both new snapshots; return the kept listings."""
    t = Tables(spark, data_dir)
    kept_listings, kept_profiles = repairs.generation_purge(t.listing_snapshot, t.profile_snapshot, code)
    stored = store.write_snapshot(kept_listings, store.new_snapshot_path(spark, "listings", root))
    store.write_snapshot(kept_profiles, store.new_snapshot_path(spark, "profiles", root))
    return stored.select("listing_id", "pcf_id")


def ceramic_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles' ceramic-brake flag set from listing text and sheet options."""
    t = Tables(spark, data_dir)
    return repairs.ceramic_backfill(t.listing_snapshot, t.profile_snapshot, t.sheet_option_snapshot)


def keyword_audit(spark: SparkSession, data_dir: str, term: str = "718") -> DataFrame:
    """Listings whose text, or else whose sheet model, mentions ``term``."""
    t = Tables(spark, data_dir)
    return repairs.keyword_audit(t.listing_snapshot, t.sheet_snapshot, term)


def gazetteer_leaf_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf place names of the metro gazetteer that are valid per state."""
    return lookups.gazetteer_leaf_names(Tables(spark, data_dir).metro_gazetteer)


def seed_option_rekey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged seed option rows moved to their VIN."""
    t = Tables(spark, data_dir)
    return seeds.seed_option_rekey(t.seed_options, t.seed_vins)


def seed_sheet_import(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Import new build sheets from the seed export: write sheet and option rows; return the new sheets."""
    from lotwise.operators.keys import next_ids

    t = Tables(spark, data_dir)
    stored_sheets = t.sheet_snapshot
    new = seeds.seed_sheet_import(t.seed_vins, t.seed_options, stored_sheets)
    new = next_ids(new, stored_sheets, "sheet_id", ["vin"], "sheet_id")
    new_sheets = store.write_snapshot(new, store.new_snapshot_path(spark, "seed_sheets", root))
    option_rows = seeds.seed_option_rows(t.seed_options, new_sheets)
    store.write_snapshot(option_rows.repartitionByRange("sheet_id", "row_id").sortWithinPartitions(
        "sheet_id", "row_id"), store.new_snapshot_path(spark, "seed_sheet_options", root))
    return new_sheets.select("vin", "model_year", "model_detail", "msrp", "color", "interior", "warranty_start",
                             "production_month", "option_count")


def profile_public_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profile with a unique, lasting six-digit hexadecimal public id."""
    return profiles.profile_public_id(Tables(spark, data_dir).profile_snapshot)


def on_sale_profile_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each listing on sale: generation, ceramic brakes and asking price as a percent of MSRP."""
    t = Tables(spark, data_dir)
    return profiles.on_sale_profile_slice(t.listing_snapshot, t.sheet_snapshot, t.sheet_option_snapshot)


def listing_csv_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Export stored listings as CSV in the 26-column layout and return the exported rows as read back."""
    target = path or store.new_snapshot_path(spark, "listing_export")
    store.listing_csv_export(Tables(spark, data_dir).listing_snapshot, target)
    return store.listing_csv_read(spark, target)


def listing_store_write(spark: SparkSession, data_dir: str, site: int = 1, path: str | None = None) -> DataFrame:
    """Write all listings to the site-partitioned store (replacing it) and read one site back."""
    target = path or f"{store.store_root(spark)}/listing_store"
    store.listing_store_write(Tables(spark, data_dir).listing_snapshot, target)
    back = store.listing_store_read(spark, target, SCHEMAS["listing_snapshot"], site)
    return back.select("listing_id", "site_id", "vin_code", "listing_url", "listing_title", "price", "listing_date",
                       "sold_state", "active", "pcf_id", "vin_id")


def vehicle_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vehicle search table: each profile on sale with its best offer and factory build."""
    t = Tables(spark, data_dir)
    return catalog.vehicle_catalog(t.listing_snapshot, t.profile_snapshot, t.sheet_snapshot, t.sheet_option_snapshot, t.site_registry)


def price_guide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price quartiles of the vehicles on sale, by generation and model year."""
    t = Tables(spark, data_dir)
    return catalog.price_guide(t.listing_snapshot, t.sheet_snapshot)

"""The listing store: table snapshots, the site-partitioned listing store and the CSV export.

Parquet tables cannot be updated in place, so every job that changes a stored table writes a complete new
snapshot to a fresh folder and reads it back; the folder name is the snapshot's identity. All folders live under
the shared checkpoint folder of the cluster unless the caller names another root.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.session import checkpoint_dir

# Columns of the listing CSV export, as (header, stored column), in file order.
EXPORT_COLUMNS = [
    ("VIN", "vin_code"), ("Listing_Make", "listing_make"), ("Listing_Model", "listing_model"),
    ("Listing_Trim", "listing_trim"), ("Listing_Model_Detail", "listing_model_detail"),
    ("Listing_Year", "listing_year"), ("Mileage", "mileage"), ("City", "city"), ("State", "state"),
    ("Listing_Date", "listing_date"), ("Price", "price"), ("Condition", "cond"), ("Seller_Type", "seller_type"),
    ("VHR_Link", "vhr_link"), ("Listing_Exterior_Color", "listing_exterior_color"),
    ("Listing_Interior_Color", "listing_interior_color"), ("Listing_Transmission", "listing_transmission"),
    ("Listing_Transmission_Detail", "listing_transmission_detail"), ("Listing_Title", "listing_title"),
    ("Listing_URL", "listing_url"), ("Listing_Engine_Size", "listing_engine_size"),
    ("Listing_Description", "listing_description"), ("Sold_Status", "sold_state"), ("Sold_Date", "sold_date"),
    ("Listing_Body_Type", "listing_body_type"), ("Listing_Drivetrain", "listing_drivetrain"),
]


def store_root(spark: SparkSession) -> str:
    """Default root of lotwise's stored tables: a folder inside the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/lotwise-store"


def new_snapshot_path(spark: SparkSession, table: str, root: str | None = None) -> str:
    """A fresh, never-used folder for the next snapshot of ``table``."""
    return f"{(root or store_root(spark)).rstrip('/')}/{table}/snapshot-{uuid.uuid4().hex}"


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the complete table at ``path`` (replacing what is there) and return the stored rows."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    reader = df.sparkSession.read
    if partition_by:
        reader = reader.schema(df.schema).option("basePath", path)
    return reader.parquet(path).select(*df.columns)


def listing_store_write(listings: DataFrame, path: str) -> None:
    """Write the whole listing table to ``path`` partitioned by site; a rerun replaces the store."""
    listings.write.mode("overwrite").partitionBy("site_id").parquet(path)


def listing_store_read(spark: SparkSession, path: str, schema, site_id: int | None = None) -> DataFrame:
    """Read the listing store, whole or one site (the site filter prunes to that site's folder)."""
    df = spark.read.schema(schema).option("basePath", path).parquet(path)
    return df if site_id is None else df.where(F.col("site_id") == site_id)


def listing_csv_rows(listings: DataFrame) -> DataFrame:
    """Listings in the 26-column export layout: all text, NULL as ''."""
    return listings.select(
        *[F.coalesce(F.col(src).cast("string"), F.lit("")).alias(name) for name, src in EXPORT_COLUMNS])


CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "quoteAll": "true", "encoding": "UTF-8",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def listing_csv_export(listings: DataFrame, path: str) -> None:
    """Write the export as CSV files with one header line each; every field is double-quoted, quotes doubled."""
    listing_csv_rows(listings).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def listing_csv_read(spark: SparkSession, path: str) -> DataFrame:
    """Read an export written by :func:`listing_csv_export` (fields may hold commas and line breaks)."""
    schema = ", ".join(f"{name} STRING" for name, _ in EXPORT_COLUMNS)
    return (spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", "true")
            .option("emptyValue", "").csv(path).fillna(""))

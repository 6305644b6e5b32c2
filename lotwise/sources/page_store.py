"""A store of captured pages, split by source, kind and run, to which deliveries of pages are added.

A job that needs one source or run reads only that part. Files are only ever added: a delivery writes to the parts it
brings new pages for, and late pages land beside the earlier ones of their run. A page that is stored already is not
written again, so a delivery may be repeated, or cut off and started anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.sources.tables import SCHEMAS

PART = ["source", "kind", "run_id"]


def read_page_store(spark: SparkSession, path: str) -> DataFrame:
    """All stored pages; filters on source, kind and run choose the folders that are read."""
    columns = [field.split(" ")[0] for field in SCHEMAS["captured_pages"].split(", ")]
    return spark.read.schema(SCHEMAS["captured_pages"]).parquet(path).select(*columns)


def deliver_pages(pages: DataFrame, path: str) -> None:
    """Add the pages of a delivery (with unique ``page_id``) that the store at ``path`` doesn't have yet.

    Rows are dealt out by part before they are written, large parts to several tasks, so that a part gets few files.
    """
    write = lambda rows: rows.write.mode("append").partitionBy(*PART).parquet(path)
    write(pages.limit(0))  # a store without pages can be read
    stored = read_page_store(pages.sparkSession, path).select(*PART, "page_id")
    write(pages.join(stored, [*PART, "page_id"], "left_anti").select(*pages.columns).hint("rebalance", *PART))


def page_store_parts(stored: DataFrame, late_from: object) -> DataFrame:
    """Each part of the store: its pages, those fetched at or after ``late_from``, and the characters of all bodies."""
    return stored.groupBy(*PART).agg(
        F.count("*").alias("pages"), F.count_if(F.col("fetched_at") >= F.lit(late_from)).alias("late_pages"),
        F.sum(F.coalesce(F.char_length("body"), F.lit(0))).cast("bigint").alias("characters"))

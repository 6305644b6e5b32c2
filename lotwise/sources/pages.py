"""Captured pages: selection of usable fetches, repeat-fetch removal and the reject log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OK_STATUS = 200

PAGE_COLUMNS = ["page_id", "run_id", "search_term", "page_no", "url", "fetched_at", "body"]


# Any character but white space; the search ends at the first one, however long the body is.
_INK = r"(?U)\S"


def usable() -> Column:
    """A fetch that succeeded with a body that is not empty after trimming whitespace."""
    return (F.col("status") == OK_STATUS) & F.col("body").isNotNull() & F.col("body").rlike(_INK)


def page_scan(pages: DataFrame, source: str, kind: str, urls: DataFrame | list[str] | None = None) -> DataFrame:
    """Usable captured pages of one source and kind, optionally only those whose url is in ``urls``.

    ``source`` and ``kind`` are plain equality filters, so they reach the Parquet scan (and prune partitions of a
    store partitioned by source). A URL list that is a DataFrame is applied as a semi-join, so it may be large.
    """
    out = pages.where((F.col("source") == source) & (F.col("kind") == kind) & usable())
    if urls is not None:
        if isinstance(urls, DataFrame):
            out = out.join(urls.select(F.col(urls.columns[0]).alias("url")).distinct(), "url", "left_semi")
        else:
            out = out.where(F.col("url").isin(list(urls)))
    return out.select(*PAGE_COLUMNS)


def capture_dedup(pages: DataFrame) -> DataFrame:
    """One usable capture per (run, source, url): the earliest by (fetched_at, page_id)."""
    return (
        pages.where(usable())
        .groupBy("run_id", "source", "url")
        .agg(F.min(F.struct("fetched_at", "page_id")).alias("_first"))
        .select(F.col("_first.page_id").alias("page_id"), "run_id", "source", "url",
                F.col("_first.fetched_at").alias("fetched_at"))
    )


def first_captures(pages: DataFrame, keys: list[str]) -> DataFrame:
    """The page ids that are the earliest capture of their ``keys`` group, by (fetched_at, page_id)."""
    return (
        pages.groupBy(*keys)
        .agg(F.min(F.struct("fetched_at", "page_id")).alias("_first"))
        .select(F.col("_first.page_id").alias("page_id"))
    )


def page_reject_log(pages: DataFrame) -> DataFrame:
    """Pages that cannot be used: a status other than 200 ('status'), or an empty body ('empty')."""
    reason = (
        F.when(F.col("status") != OK_STATUS, F.lit("status"))
        .when(F.col("body").isNull() | ~F.col("body").rlike(_INK), F.lit("empty"))
    )
    return (
        pages.select("page_id", "source", "kind", "status", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )

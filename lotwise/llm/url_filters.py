"""Check captured URLs against dated list entries, as the lists stood when each page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity(entries: DataFrame) -> DataFrame:
    """Intervals in which each entry holds: ``list``, ``pattern``, ``valid_from``, ``valid_to`` (excluded; null: open).

    ``entries`` has ``list``, ``pattern``, ``action`` (``add`` or ``remove``) and ``dated``. An entry holds from an
    addition to the next removal; of changes at the same moment the removal wins. Repeated additions change nothing.
    Entries with a null in any of these columns, or another action, are left out.
    """
    named = entries.select("list", F.lower(F.trim("pattern")).alias("pattern"), "action", "dated").where(F.col("action").isin("add", "remove"))
    state = named.dropna().groupBy("list", "pattern", "dated").agg(F.min(F.col("action") == "add").alias("on"))
    order = Window.partitionBy("list", "pattern").orderBy("dated")
    changes = state.withColumn("was", F.lag("on").over(order)).where(F.col("on") != F.coalesce("was", F.lit(False)))
    return changes.withColumn("valid_to", F.lead("dated").over(order)).where("on").select(
        "list", "pattern", F.col("dated").alias("valid_from"), "valid_to")


def url_keys(url: Column | str) -> Column:
    """All patterns that cover a URL: its host and each domain above it, and each of these with every leading part of the path."""
    bare = F.regexp_replace(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://|[?#].*$", "")
    host = F.regexp_replace(F.regexp_extract(bare, r"^([^/]*)", 1), r"^.*@|:\d*$|\.$", "")
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    steps = F.filter(F.split(F.regexp_extract(bare, r"^[^/]*/(.*)$", 1), "/"), lambda s: s != "")
    paths = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda k: F.array_join(F.concat(F.array(F.lit("")), F.slice(steps, F.lit(1), k)), "/"))
    return F.array_distinct(F.flatten(F.transform(domains, lambda d: F.transform(paths, lambda p: F.concat(d, p)))))


def listed_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` with ``lists`` (those with an entry for the URL that held at ``fetched_at``) and ``blocked``.

    A pattern is a domain, which covers all hosts below it, or a domain with a leading part of the path. Needs ``url``
    and ``fetched_at``; with either null a capture is on no list. Columns of the added names are replaced; repeated
    rows are each kept. Intervals of a pattern meet its captures in one row, so a busy host does not multiply rows.
    """
    kept = [c for c in captures.columns if c not in ("lists", "blocked")]
    held = validity(entries).groupBy("pattern").agg(F.collect_list(F.struct("list", "valid_from", "valid_to")).alias("held"))
    asked = captures.select("url", "fetched_at").dropna().distinct()
    active = F.filter("held", lambda h: (h["valid_from"] <= F.col("fetched_at")) & (h["valid_to"].isNull() | (h["valid_to"] > F.col("fetched_at"))))
    found = (asked.select("url", "fetched_at", F.explode(url_keys("url")).alias("pattern")).join(held, "pattern")
             .select("url", "fetched_at", F.explode(active).alias("entry"))
             .groupBy("url", "fetched_at").agg(F.sort_array(F.collect_set("entry.list")).alias("lists")))
    return captures.select(*kept).join(found, ["url", "fetched_at"], "left").select(
        *kept, F.coalesce("lists", F.array().cast("array<string>")).alias("lists"), F.col("lists").isNotNull().alias("blocked"))

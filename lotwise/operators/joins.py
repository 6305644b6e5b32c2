"""Join helpers that keep lookups and hot keys cheap at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A lookup is broadcast only when it is proven to have at most this many rows.
BROADCAST_ROW_LIMIT = 100_000

# Size checks already made, by the semantic hash of the lookup's logical plan and the row limit. Stored tables
# are written to fresh folders, so a plan that reads changed data has a different hash.
_CHECKED: dict[tuple[int, int], bool] = {}


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast hint for a lookup, given only after checking that it has at most ``max_rows`` rows.

    Larger inputs are returned unhinted, so the planner falls back to a shuffle join (or its own size-based
    broadcast under adaptive execution). The check runs once per logical plan and is remembered.
    """
    key = (df.semanticHash(), max_rows)
    if key not in _CHECKED:
        _CHECKED[key] = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if _CHECKED[key] else df


def fetch_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Like :func:`broadcast_if_small`, for a lookup that takes a scan of a large table to work out.

    The size check fetches the rows, at most ``max_rows`` and one, and a small lookup is broadcast from these instead of
    being worked out again by the join.
    """
    rows = df.limit(max_rows + 1).toArrow()
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema)) if rows.num_rows <= max_rows else df


def left_join_known(rows: DataFrame, lookup: DataFrame, key: str, spread_by: str = "listing_id") -> DataFrame:
    """``rows`` left-joined with ``lookup`` on ``key``, with the rows that have no key spread over all tasks.

    A NULL key matches nothing, but a shuffle join on it would still send all such rows to one task. Here they get a
    key of their own from ``spread_by`` that no lookup has.
    """
    own = F.coalesce(F.col(key).cast("string"), F.concat(F.lit("none "), F.col(spread_by).cast("string")))
    keyed = lookup.withColumn("_key", F.col(key).cast("string")).drop(key)
    return rows.withColumn("_key", own).join(keyed, "_key", "left").drop("_key")

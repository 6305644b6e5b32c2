"""Left joins whose rows may lack the key."""

from __future__ import annotations

from pyspark.sql import functions as F

from lotwise.operators.joins import fetch_if_small, left_join_known


def test_rows_without_a_key_are_kept_and_match_nothing(spark):
    rows = spark.createDataFrame([(1, 7), (2, None), (3, None), (4, 8), (None, None), (5, 7)], "listing_id int, vin_id bigint")
    lookup = spark.createDataFrame([(7, "a"), (None, "b"), (9, "c")], "vin_id int, name string")
    found = left_join_known(rows, lookup, "vin_id")
    assert found.columns == ["listing_id", "vin_id", "name"]
    assert {tuple(r) for r in found.collect()} == {(1, 7, "a"), (2, None, None), (3, None, None), (4, 8, None), (None, None, None), (5, 7, "a")}
    assert found.count() == 6


def test_small_lookup_is_worked_out_once(spark):
    lookup = spark.range(9).groupBy((F.col("id") % 3).alias("k")).agg(
        F.struct(F.expr("timestamp_ntz'2024-03-31 02:30:00'").alias("at"), F.max("id").alias("most")).alias("last"), F.max(F.expr("nullif(id, 8) * 0 + nullif(id % 3, 2)")).alias("gap"))
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    rows = set(lookup.collect())
    small, large, empty = fetch_if_small(lookup), fetch_if_small(lookup, 2), fetch_if_small(lookup.where("k > 3"))
    assert "Range" not in plan(small) and "Range" in plan(large)
    assert set(small.collect()) == set(large.collect()) == rows and len(rows) == 3
    assert empty.collect() == [] and small.dtypes == empty.dtypes == lookup.dtypes

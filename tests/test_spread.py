"""Scans whose rows lie in a few large row groups are dealt out to all cores."""

from __future__ import annotations

from lotwise.sources.tables import spread
from pyspark.sql import functions as F


def busy_tasks(rows) -> int:
    return rows.select(F.spark_partition_id().alias("task")).distinct().count()


def test_one_row_group_is_read_by_all_cores(spark, scratch_dir):
    cores = spark.sparkContext.defaultParallelism
    path = f"{scratch_dir}/rows"
    spark.range(50_000).withColumn("text", F.sha2(F.col("id").cast("string"), 256)).coalesce(1).write.parquet(path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        scan = spark.read.parquet(path)
        assert scan.rdd.getNumPartitions() > cores and busy_tasks(scan) == 1
        for rows in (spread(scan), spread(scan, "id", "text")):
            assert busy_tasks(rows) >= cores
            assert rows.exceptAll(scan).count() == 0 and rows.count() == 50_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)

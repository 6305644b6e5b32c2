"""Explicit schemas of the stored tables and a reader that applies them.

Reading with a declared schema keeps column types stable whatever the files say, and lets Spark prune columns and
push filters into the Parquet scan without inferring anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS = {
    "captured_pages": (
        "page_id BIGINT, run_id BIGINT, source STRING, kind STRING, search_term STRING, page_no INT, url STRING, "
        "status INT, fetched_at TIMESTAMP_NTZ, body STRING"
    ),
    "listing_snapshot": (
        "listing_id BIGINT, site_id INT, vin_code STRING, listing_make STRING, listing_model STRING, "
        "listing_trim STRING, listing_model_detail STRING, listing_year INT, mileage INT, city STRING, state STRING, "
        "listing_date STRING, price DECIMAL(12,2), cond STRING, seller_type STRING, vhr_link STRING, "
        "listing_exterior_color STRING, listing_interior_color STRING, listing_transmission STRING, "
        "listing_transmission_detail STRING, listing_title STRING, listing_url STRING, listing_engine_size STRING, "
        "listing_description STRING, sold_state INT, sold_date STRING, listing_body_type STRING, "
        "listing_drivetrain STRING, created TIMESTAMP_NTZ, updated STRING, pcf_id BIGINT, vin_id BIGINT, active INT"
    ),
    "profile_snapshot": (
        "profile_id BIGINT, vid STRING, model_number STRING, body_type STRING, auto_trans STRING, color STRING, "
        "longhood INT, widebody INT, pts INT, pccb INT, air_cooled INT, lwb_seats INT, gap_to_msrp INT, "
        "listing_age INT"
    ),
    "sheet_snapshot": (
        "sheet_id BIGINT, vin STRING, msrp DECIMAL(12,2), warranty_start STRING, model_year INT, "
        "model_detail STRING, color STRING, production_month DATE, interior STRING"
    ),
    "sheet_option_snapshot": "option_row_id BIGINT, sheet_id BIGINT, code STRING, value STRING",
    "seed_vins": "old_id BIGINT, vin STRING, title STRING, msrp STRING",
    "seed_options": "row_id BIGINT, old_id BIGINT, code STRING, value STRING, overflow STRING",
    "search_targets": "target_id BIGINT, source STRING, kind STRING, value_from STRING, value_to STRING",
    "metro_gazetteer": (
        "name STRING, shortcode STRING, state STRING, subregions ARRAY<STRUCT<name: STRING, shortcode: STRING, "
        "neighborhoods: ARRAY<STRUCT<name: STRING, id: STRING>>>>"
    ),
    "state_codes": "label STRING, value STRING",
    "site_registry": "site_id INT, site_name STRING, updated TIMESTAMP_NTZ",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Tables whose rows carry heavy per-row work (regular expressions over whole page bodies).
HEAVY_ROW_TABLES = {"captured_pages"}


# Layouts already looked at, by the semantic hash of the scan and the number of cores.
_UNEVEN: dict[tuple[int, int], bool] = {}


def _uneven(df: DataFrame, cores: int) -> bool:
    """Whether one task of the scan reads more than twice a core's share of the rows. Row counts come from file footers."""
    key = (df.semanticHash(), cores)
    if key not in _UNEVEN:
        tasks = df.groupBy(F.spark_partition_id()).count()
        rows = tasks.agg(F.max("count").alias("most"), F.sum("count").alias("all")).first()
        _UNEVEN[key] = (rows["most"] or 0) * cores > 2 * (rows["all"] or 0)
    return _UNEVEN[key]


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` spread over every core of the cluster when its scan would leave some of them idle.

    Parquet files are cut by size, but a row group is read by one task, so a table stored in a few large row groups would
    be parsed by a few tasks, however many the file is cut for. A repartition fixes that for the cost of one shuffle; a
    table whose rows lie evenly in enough splits is left alone. Filters and column pruning still reach the scan through
    the repartition. Rows are dealt in turn, or by ``keys``, which spares sorting them first.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    tasks = df.rdd.getNumPartitions()
    if tasks < cores or _uneven(df, cores):
        return df.repartition(max(tasks, cores), *keys)
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table from ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(data_dir, name))
    return spread(df) if name in HEAVY_ROW_TABLES else df


class Tables:
    """Lazy accessor for the tables of one data folder: ``Tables(spark, path).listing_snapshot``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)

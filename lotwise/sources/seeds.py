"""The bulk build-sheet export: seed VIN rows and their staged label/value option rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.functions.dates import month_year
from lotwise.functions.text import norm_vin, strip_ws
from lotwise.functions.titles import sheet_title_parts
from lotwise.operators.sheets import HEADER_LABELS

# Header labels of the export that become sheet columns.
HEADER_COLUMNS = {
    "color": "Exterior:",
    "interior": "Interior:",
    "warranty_start": "Warranty Start:",
    "production_month_text": "Prod Month:",
}


def _export_lines(spark: SparkSession, path: str, fields: list[str], least: int) -> DataFrame:
    """The lines of an export's CSV files as text ``fields``, with a ``reason`` where a line can't be used.

    Each file has one header line. Fields may be quoted and then hold commas, doubled quotes and line breaks. A line may
    leave out its last fields, down to ``least`` of them. ``line`` is the raw text of lines whose length differs.
    """
    schema = ", ".join(f"{name} STRING" for name in [*fields, "line"])
    rows = (spark.read.schema(schema).option("columnNameOfCorruptRecord", "line").option("columnPruning", False)
            .options(header=True, multiLine=True, quote='"', escape='"', emptyValue="", encoding="UTF-8").csv(path))
    one_field = r'(?s)(?:^|,)("(?:[^"]|"")*"|[^,]*)'
    found = F.when(F.col("line").isNull(), len(fields)).otherwise(F.regexp_count("line", F.lit(one_field)))
    ids = [name for name in fields if name.endswith("_id")]
    bad_id = ~F.forall(F.array(*[F.coalesce(F.col(i), F.lit("")) for i in ids]), lambda i: i.try_cast("bigint").isNotNull())
    return rows.withColumn("reason", F.when(found < least, "too_few_fields").when(found > len(fields), "too_many_fields").when(bad_id, "id_not_a_number"))


def seed_vins_load(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The VIN file of a seed export (old id, VIN, title, MSRP), text unchanged, and the lines set aside."""
    lines = _export_lines(spark, path, ["old_id", "vin", "title", "msrp"], 4)
    text = [F.coalesce(c, F.lit("")).alias(c) for c in ("vin", "title", "msrp")]
    return lines.where("reason IS NULL").select(F.col("old_id").cast("bigint"), *text), lines.where("reason IS NOT NULL").select("old_id", "reason", "line")


def seed_options_load(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The option file of a seed export, and the lines set aside.

    Its lines are ragged: a fifth field, where there is one, is the part of a value after its first comma.
    """
    lines = _export_lines(spark, path, ["row_id", "old_id", "code", "value", "overflow"], 4)
    # A line of five fields has no raw text; its fifth field may still be empty.
    overflow = F.when(F.col("line").isNull(), F.coalesce("overflow", F.lit("")))
    good = lines.where("reason IS NULL").select(
        F.col("row_id").cast("bigint"), F.col("old_id").cast("bigint"), F.coalesce("code", F.lit("")).alias("code"),
        F.coalesce("value", F.lit("")).alias("value"), overflow.alias("overflow"))
    return good, lines.where("reason IS NOT NULL").select("old_id", "reason", "line")


def seed_export_load(spark: SparkSession, vin_path: str, option_path: str) -> tuple[DataFrame, DataFrame]:
    """A raw seed export as one row per VIN line with its option lines in file order, and everything that was set aside.

    The second table has ``file``, ``old_id``, ``reason`` and the raw ``line`` where there is one: lines with too few or
    too many fields or an id that is no number, and option lines without a VIN line (reason ``no_vin_line``).
    """
    vins, bad_vins = seed_vins_load(spark, vin_path)
    options, bad_options = seed_options_load(spark, option_path)
    lists = options.groupBy("old_id").agg(F.array_sort(F.collect_list(F.struct("row_id", "code", option_value().alias("value")))).alias("options"))
    pairs = F.transform("options", lambda o: F.struct(o["code"].alias("code"), o["value"].alias("value")))
    loaded = vins.join(lists, "old_id", "left").select(
        "old_id", "vin", "title", "msrp", F.coalesce(pairs, F.array().cast("array<struct<code:string,value:string>>")).alias("options"))
    alone = options.join(vins, "old_id", "left_anti").select(F.col("old_id").cast("string"), F.lit("no_vin_line").alias("reason"), F.lit(None).cast("string").alias("line"))
    aside = (bad_vins.withColumn("file", F.lit("vins")).unionByName(bad_options.withColumn("file", F.lit("options")))
             .unionByName(alone.withColumn("file", F.lit("options"))))
    return loaded, aside.select("file", "old_id", "reason", "line")


def seed_title_split(seed_vins: DataFrame) -> DataFrame:
    """Model year and model detail of each seed title (0 and '' unless two words follow the year)."""
    parts = sheet_title_parts("title")
    return seed_vins.select("old_id", parts["model_year"].alias("model_year"),
                            parts["model_detail"].alias("model_detail"))


def option_value() -> F.Column:
    """An option's full value: the value, plus ',' and the overflow when the export split it."""
    return F.when(F.col("overflow").isNotNull(), F.concat(F.col("value"), F.lit(","), F.col("overflow"))) \
        .otherwise(F.col("value"))


def seed_option_rekey(seed_options: DataFrame, seed_vins: DataFrame) -> DataFrame:
    """Staged option rows moved from the old export id to their VIN, without header and filler labels."""
    vins = seed_vins.select("old_id", F.upper(strip_ws("vin")).alias("vin"))
    return (
        seed_options.where(~F.col("code").isin(HEADER_LABELS))
        .join(vins, "old_id")
        .select("row_id", "vin", "code", option_value().alias("value"))
    )


def seed_msrp(c: str) -> F.Column:
    cleaned = F.regexp_replace(F.col(c), r"[$,]", "")
    return cleaned.try_cast("decimal(12,2)")


def seed_sheet_import(seed_vins: DataFrame, seed_options: DataFrame, sheets: DataFrame) -> DataFrame:
    """One new build sheet per seed VIN that is not stored yet, with header fields from its option rows."""
    seeds = (
        seed_vins.select(norm_vin("vin").alias("vin"), "old_id", "title", "msrp")
        .where(F.col("vin") != "")
        .groupBy("vin").agg(F.min(F.struct("old_id", "title", "msrp")).alias("_s"))
        .select("vin", "_s.*")
        .join(sheets.select(norm_vin("vin").alias("vin")), "vin", "left_anti")
    )
    header_aggs = [
        F.max(F.when(F.col("code") == label, F.struct(F.col("row_id"), option_value().alias("v"))))["v"].alias(name)
        for name, label in HEADER_COLUMNS.items()
    ]
    attrs = seed_options.groupBy("old_id").agg(
        *header_aggs,
        F.sum(F.when(~F.col("code").isin(HEADER_LABELS), 1).otherwise(0)).cast("int").alias("option_count"),
    )
    parts = sheet_title_parts("title")
    return seeds.join(attrs, "old_id", "left").select(
        "vin",
        parts["model_year"].alias("model_year"),
        parts["model_detail"].alias("model_detail"),
        seed_msrp("msrp").alias("msrp"),
        F.coalesce("color", F.lit("")).alias("color"),
        F.coalesce("interior", F.lit("")).alias("interior"),
        F.coalesce("warranty_start", F.lit("")).alias("warranty_start"),
        month_year("production_month_text").alias("production_month"),
        F.coalesce("option_count", F.lit(0)).alias("option_count"),
        "old_id",
    )


def seed_option_rows(seed_options: DataFrame, new_sheets: DataFrame) -> DataFrame:
    """Option rows of newly imported seed sheets, keyed by their new ``sheet_id``, in export order."""
    return (
        seed_options.where(~F.col("code").isin(HEADER_LABELS))
        .join(new_sheets.select("old_id", "sheet_id"), "old_id")
        .select("sheet_id", "row_id", "code", option_value().alias("value"))
    )

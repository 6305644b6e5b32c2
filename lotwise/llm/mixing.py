"""Mix sources to target weights: exact block quotas, split among output shards by a random tree.

Documents of a source fall into small blocks by a hash. A source's target says how often each of its blocks is taken;
the rest of an epoch is made up of some of its blocks and a part of one more. The numbers of blocks that the shards get
of each source are drawn down a binary tree: half of a node's blocks go left, and how many of each source are among
them follows the multivariate hypergeometric distribution, as if all blocks had been shuffled. The shards then take
disjoint runs of each source's permuted blocks. All draws follow from hashes, so a rerun gives the same mix.

Only DataFrame operations are used. Tables of sources and of blocks are small beside the documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotwise.llm.tables import stored

WEIGHTS = (5, 2, 1)  # of the sources in order of name, repeating
TOTAL = 1.5  # words of the mix for each word of the input
MOST_COPIES = 2
BLOCK_DOCUMENTS = 256
SHARD_WORDS = 4_000_000
SEED = "mix"
SPACE = " \t\n\x0b\x0c\r"


def word_count(text: Column | str) -> Column:
    """The number of runs of characters other than ASCII white space; 0 for null."""
    inner = F.btrim(text, F.lit(SPACE))
    return F.when(F.length(inner) > 0, F.size(F.split(inner, "[ \\x09-\\x0D]+"))).otherwise(0).cast("bigint")


def _uniform(*parts: Column | str) -> Column:
    """A number from 0 to 1 that follows from its arguments."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(SEED), *parts), 11) / float(1 << 53)


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source``, ``number`` (from 0, by code point, null last), ``documents``, ``source_size`` and ``target`` in words.

    Targets are in proportion to the weights and add up to ``TOTAL`` times all words, but none is above ``MOST_COPIES``
    times its source's size: what is over goes to the other sources, by weight. One row for each source.
    """
    rows = sizes.groupBy("source").agg(F.count("*").alias("documents"), F.sum("size").alias("source_size"))
    rows = rows.withColumn("number", F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1)
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (F.col("number") % len(WEIGHTS) + 1).cast("int"))
    rows = stored(rows.withColumn("weight", weight))
    # Sources reach their limit in the order of limit over weight. The common factor is settled at the first that doesn't.
    limit = F.col("source_size") * MOST_COPIES
    order = Window.orderBy(limit / F.col("weight"), "number")
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    wanted = F.sum("source_size").over(Window.partitionBy()) * F.lit(TOTAL)
    factor = (wanted - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum("weight").over(rest)
    settled = rows.select("number", (limit / F.col("weight")).alias("own"), factor.alias("factor")).where("factor <= own")
    found = settled.agg(F.min_by("factor", F.struct("own", "number"))).first()[0]
    return rows.withColumn("target", F.least(limit.cast("double"), F.col("weight") * F.lit(float(found or 0)))).drop("weight")


def _drawn(total: Column, own: Column, picks: Column, chance: Column) -> Column:
    """How many of ``picks`` drawn out of ``total`` are among ``own``: hypergeometric, by inversion at ``chance``.

    Probabilities follow from one another by a ratio; those further than twelve standard deviations off are left out.
    """
    other = total - own
    mean = picks * own / F.greatest(total, F.lit(1))
    reach = 12 * F.sqrt(mean * other / F.greatest(total, F.lit(1)) + 1)
    low = F.greatest(F.lit(0), picks - other, F.floor(mean - reach)).cast("bigint")
    high = F.greatest(F.least(own, picks, F.ceil(mean + reach)).cast("bigint"), low)
    start = F.struct(F.lit(1e-100).alias("p"), F.lit(0.0).alias("sum"), low.alias("k"))

    def after(k: Column, p: Column) -> Column:
        return p * (own - k) * (picks - k) / ((k + 1) * F.greatest(other - picks + k + 1, F.lit(1)))

    every = F.aggregate(F.sequence(low, high), start, lambda s, k: F.struct(
        after(k, s["p"]).alias("p"), (s["sum"] + s["p"]).alias("sum"), k.alias("k")))["sum"]
    return F.aggregate(F.sequence(low, high), start, lambda s, k: F.struct(
        after(k, s["p"]).alias("p"), (s["sum"] + s["p"]).alias("sum"), F.when(s["sum"] <= chance * every, k).otherwise(s["k"]).alias("k")))["k"]


def split_quotas(quotas: DataFrame, levels: int) -> DataFrame:
    """Deal each source's ``blocks`` out to 2**``levels`` shards: rows ``number``, ``shard``, ``blocks``.

    Every source's blocks add up to its quota, and the shards' totals differ by one at most.
    """
    pairs = F.sort_array(F.collect_list(F.struct("number", F.col("blocks").cast("bigint").alias("blocks"))))
    nodes = quotas.agg(pairs.alias("quota")).select(F.lit(0).cast("bigint").alias("shard"), "quota")
    for level in range(levels):
        total = F.aggregate("quota", F.lit(0).cast("bigint"), lambda s, q: s + q["blocks"])
        odd = F.when(_uniform(F.lit(level), "shard") < 0.5, 1).otherwise(0)
        nodes = nodes.select("shard", "quota", total.alias("total"), F.floor((total + odd) / 2).cast("bigint").alias("picks"))

        def take(state: Column, q: Column) -> Column:
            k = _drawn(state["total"], q["blocks"], state["picks"], _uniform(F.lit(level), "shard", q["number"]))
            return F.struct((state["total"] - q["blocks"]).alias("total"), (state["picks"] - k).alias("picks"), F.concat(state["left"], F.array(k)).alias("left"))

        begin = F.struct("total", "picks", F.array().cast("array<bigint>").alias("left"))
        nodes = nodes.select("shard", "quota", F.aggregate("quota", begin, take)["left"].alias("left"))
        left = F.zip_with("quota", "left", lambda q, k: F.struct(q["number"].alias("number"), k.alias("blocks")))
        right = F.zip_with("quota", "left", lambda q, k: F.struct(q["number"].alias("number"), (q["blocks"] - k).alias("blocks")))
        nodes = nodes.select(F.col("shard").alias("above"), F.posexplode(F.array(left, right)).alias("side", "quota")).select(
            (F.col("above") * 2 + F.col("side")).alias("shard"), "quota")
    return nodes.select("shard", F.inline("quota")).select("number", "shard", "blocks")


@dataclass
class MixingPlan:
    """``sources`` has each source's number, sizes and target; ``blocks`` the shards that take each of its blocks."""

    sources: DataFrame
    blocks: DataFrame


def _block() -> Column:
    count = F.ceil(F.col("documents") / BLOCK_DOCUMENTS)
    return F.pmod(F.xxhash64(F.lit("block"), "doc_id"), count)


def plan_mix(sizes: DataFrame) -> MixingPlan:
    """Decide what the mix takes, from ``doc_id``, ``source`` and ``size`` (in words) of every document."""
    sources = stored(source_targets(sizes))
    rows = sizes.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).select(
        "number", _block().alias("block"), F.xxhash64("doc_id").alias("key"), "size")
    blocks = rows.groupBy("number", "block").agg(F.sum("size").alias("words"))
    permuted = Window.partitionBy("number").orderBy(F.xxhash64(F.lit("epoch"), "number", "block"), "block")
    blocks = blocks.withColumn("before", F.sum("words").over(permuted) - F.col("words"))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    blocks = blocks.join(sources, "number").withColumn("whole", whole).withColumn(
        "left", F.col("target") - F.col("whole") * F.col("source_size") - F.col("before")).select("number", "block", "words", "whole", "left")
    blocks = stored(blocks)
    # One block of a source is taken in part: its longest documents that still fit, so that little is missing.
    cut = blocks.where("left > 0 AND left < words")
    fits = F.aggregate(F.sort_array(F.collect_list(F.struct("size", "key")), asc=False),
                       F.struct(F.first("left").alias("left"), F.array().cast("array<bigint>").alias("keys")),
                       lambda s, d: F.when(d["size"] <= s["left"], F.struct((s["left"] - d["size"]).alias("left"), F.concat(s["keys"], F.array(d["key"])).alias("keys"))).otherwise(s))
    parts = rows.join(cut.select("number", "block", "left"), ["number", "block"]).where("size > 0").groupBy("number", "block").agg(fits["keys"].alias("keys"))
    copies = F.col("whole") + F.when(F.col("left") > 0, 1).otherwise(0)
    items = (blocks.join(parts, ["number", "block"], "left").where(copies > 0)
             .select("number", "block", "keys", F.explode(F.sequence(F.lit(1), copies)).alias("copy"), (F.col("whole") + 1).alias("last"))
             .withColumn("keys", F.when(F.col("copy") == F.col("last"), F.col("keys"))))
    order = Window.partitionBy("number").orderBy(F.xxhash64(F.lit("deal"), "number", "block", "copy"), "block", "copy")
    items = stored(items.withColumn("place", F.row_number().over(order)))
    words = sources.agg(F.sum("target")).first()[0] or 0
    levels = max(0, int(words // SHARD_WORDS).bit_length())
    quotas = split_quotas(items.groupBy("number").agg(F.count("*").alias("blocks")), levels)
    run = Window.partitionBy("number").orderBy("shard")
    runs = quotas.withColumn("end", F.sum("blocks").over(run)).where("blocks > 0").select(
        "number", "shard", F.explode(F.sequence(F.col("end") - F.col("blocks") + 1, "end")).alias("place"))
    draws = items.join(runs, ["number", "place"]).groupBy("number", "block").agg(
        F.sort_array(F.collect_list(F.struct("copy", "shard", "keys"))).alias("draws"))
    return MixingPlan(sources, stored(draws))


def with_draws(documents: DataFrame, plan: MixingPlan) -> DataFrame:
    """``documents`` with ``source_size``, ``target`` and ``shards``: the output shard of each copy that the mix takes.

    Columns of these names are replaced. Every row stays, with an empty array if the mix leaves it out.
    """
    names = ["source_size", "target", "shards"]
    kept = [c for c in documents.columns if c not in names]
    sources = plan.sources.select(F.col("source").alias("_name"), F.col("number").alias("_number"), "documents", "source_size", "target")
    rows = documents.select(*kept).join(sources, F.col("source").eqNullSafe(F.col("_name")), "left").withColumn("_block", _block())
    blocks = plan.blocks.select(F.col("number").alias("_number"), F.col("block").alias("_block"), F.col("draws").alias("_draws"))
    taken = F.filter("_draws", lambda d: d["keys"].isNull() | F.array_contains(d["keys"], F.xxhash64("doc_id")))
    return rows.join(blocks, ["_number", "_block"], "left").select(
        *kept, "source_size", "target", F.coalesce(F.transform(taken, lambda d: d["shard"]), F.array().cast("array<bigint>")).alias("shards"))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix itself: the columns of ``documents``, a row for each copy taken, shuffled within its shard.

    Needs ``doc_id``, ``text`` and ``source``; a null source is a source of its own. Documents without words, and an
    empty table, add nothing to any target and are left out. Rows that repeat a ``doc_id`` are taken or left together.
    """
    plan = plan_mix(stored(documents.select("doc_id", "source", word_count("text").alias("size"))))
    rows = with_draws(documents.where(F.length(F.btrim("text", F.lit(SPACE))) > 0), plan).where(F.size("shards") > 0)
    columns = [F.col(c) for c in documents.columns]
    rows = rows.select(*columns, F.posexplode("shards").alias("_copy", "_shard"))
    shards = int(plan.sources.agg(F.sum("target")).first()[0] or 0) // SHARD_WORDS + 1
    return rows.repartition(max(shards, 1), "_shard").sortWithinPartitions("_shard", F.xxhash64(F.lit("order"), "doc_id", "_copy")).select(*columns)


def mixing_amounts(documents: DataFrame) -> DataFrame:
    """How much of each document the mix takes: its ``size``, its source's size and target, and ``taken``, all in words."""
    sizes = stored(documents.select("doc_id", "source", word_count("text").alias("size")))
    rows = with_draws(sizes, plan_mix(sizes))
    return rows.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "shards")

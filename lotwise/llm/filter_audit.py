"""How text filters interact: for every order of applying them, what each one removes that the others would not.

Documents arrive as a stream of files and every document gets a mask of the filters that it fails. All but one of these
follow from its text alone; a copy fails if the same text has a smaller document id anywhere. So texts have a state: the
smallest id yet, with what it counted for. When a smaller id arrives, the earlier document's mask is taken back from its
part's counters and counted again as a copy. The counters are all that the report needs, and they add up to the same
numbers however the files fall into micro-batches.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from lotwise.llm.tables import map_batches
from lotwise.session import checkpoint_dir

FILTERS = "ABCDE"  # short, repetitive, capitals, signs, copy: a mask has a bit for each, in this order
COPY = 16
LEAST_WORDS = 50
LEAST_DISTINCT = 65  # hundredths of the words
MOST_CAPITALS = 5  # hundredths of the characters
SIGNS = b"#$%&*|"
CAPITALS = bytes(range(65, 91))
MICRO_BATCHES = 4
TEXTS_PER_KEY = 500

_TEXT = ["text_high", "text_low"]  # the two halves of a text's digest
_COUNTED = ["part", "failed", "good", "toxic"]
_STATE = pa.schema([("text_high", pa.int64()), ("text_low", pa.int64()), ("doc_id", pa.int64()), ("part", pa.string()),
                    ("failed", pa.int32()), ("good", pa.bool_()), ("toxic", pa.bool_()), ("n", pa.int64())])
COUNTERS = "part string, failed int, good boolean, toxic boolean, n bigint"


def failed_by_text(text: str) -> int:
    """The mask of the filters that a text fails by itself."""
    data = text.encode()
    words = data.split()  # of bytes: at 0x20 and 0x09-0x0D only
    capitals = len(data) - len(data.translate(None, CAPITALS))
    return ((len(words) < LEAST_WORDS) | (100 * len(set(words)) < LEAST_DISTINCT * len(words)) << 1
            | (100 * capitals > MOST_CAPITALS * len(text)) << 2 | (len(data.translate(None, SIGNS)) < len(data)) << 3)


def text_masks(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` (the source; empty for null), the digest of the whole text and ``failed`` without copies."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            digests = np.frombuffer(b"".join(hashlib.blake2b(t.encode(), digest_size=16).digest() for t in texts), dtype=np.int64).reshape(-1, 2)
            yield pa.record_batch([batch.column("doc_id"), batch.column("part"), pa.array(digests[:, 0]), pa.array(digests[:, 1]),
                                   pa.array([failed_by_text(t) for t in texts], pa.int32())], names=["doc_id", "part", *_TEXT, "failed"])

    rows = documents.select(F.col("doc_id").cast("bigint"), F.coalesce("source", F.lit("")).alias("part"), "text")
    return map_batches(rows, run, "doc_id bigint, part string, text_high bigint, text_low bigint, failed int")


def _settle_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up rows that say the same, so that a text in very many documents sends few of them to its state.

    A document with a smaller id of its text in the same batch is a copy whatever comes: its row is ``settled``. So is one without an id.
    """
    for batch in batches:
        rows = batch.to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get)
        copy = rows["doc_id"].gt(rows.groupby(_TEXT)["doc_id"].transform("min")).fillna(False).astype(bool)
        rows["settled"] = copy | rows["doc_id"].isna()
        rows["failed"] |= np.where(copy, COPY, 0)
        settled = rows[rows["settled"]].groupby([*_COUNTED, "settled"], as_index=False).agg(
            n=("part", "size"), **{c: (c, "min") for c in ("doc_id", *_TEXT)})  # its text no longer matters, but keeps whole numbers whole
        open_ = rows[~rows["settled"]].groupby([*_TEXT, "doc_id", *_COUNTED, "settled"], as_index=False).agg(n=("part", "size"))
        yield pa.RecordBatch.from_pandas(pd.concat([open_, settled])[[*_STATE.names, "settled"]], _STATE.append(pa.field("settled", pa.bool_())), preserve_index=False)


def _update_texts(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Count new documents, and take back what texts counted for before a smaller id arrived."""
    new = pd.concat(frames, ignore_index=True)
    known = pa.ipc.open_stream(state.get[0]).read_pandas() if state.exists else _STATE.empty_table().to_pandas()
    rows = pd.concat([known.assign(known=True), new[~new["settled"]].assign(known=False)], ignore_index=True)[[*_STATE.names, "known"]]
    first = rows["doc_id"] == rows.groupby(_TEXT)["doc_id"].transform("min")
    as_copy = rows[~first].assign(failed=rows["failed"] | COPY)
    back = rows[~first & rows["known"]].assign(n=-rows["n"])
    changes = pd.concat([new[new["settled"]], rows[first & ~rows["known"]], as_copy, back])
    if len(rows):
        table = pa.Table.from_pandas(rows.loc[first, _STATE.names], _STATE, preserve_index=False)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as writer:
            writer.write_table(table.combine_chunks())
        state.update((sink.getvalue().to_pybytes(),))
    yield changes.groupby(_COUNTED, as_index=False)["n"].sum()


def count_failures(documents: DataFrame, labels: DataFrame, keys: int) -> DataFrame:
    """Follow a stream of documents (``doc_id``, ``source``, ``text``); each micro-batch returns changes of the counters.

    The result has ``part``, ``failed`` (a mask), ``good``, ``toxic`` and ``n``, which is negative for what is taken back.
    ``labels`` (``doc_id``, ``quality``, ``toxic``) is a table; a document with several rows has any of their labels.
    Texts are dealt out to ``keys`` states, a number that must stay the same for as long as the stream goes on.
    A null text is empty, a null source an empty part. A document without an id is never a copy and makes none.
    """
    marked = labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = text_masks(documents).join(marked, "doc_id", "left")
    rows = rows.select("doc_id", "part", *_TEXT, "failed", *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")))
    schema = "text_high bigint, text_low bigint, doc_id bigint, part string, failed int, good boolean, toxic boolean, n bigint, settled boolean"
    rows = rows.mapInArrow(_settle_copies, schema)
    spread = F.when(F.col("settled"), F.xxhash64("doc_id", *_COUNTED)).otherwise(F.col("text_high"))
    return rows.withColumn("key", F.pmod(spread, F.lit(keys))).groupBy("key").applyInPandasWithState(_update_texts, COUNTERS, "texts binary", "append", "NoTimeout")


def interactions(counters: DataFrame) -> DataFrame:
    """For each part, each order of the filters and each step, how many documents are kept, removed and lost.

    ``redundant`` documents fail the step's filter but were removed before; ``unique_fails`` fail it alone. ``shapley``
    adds up what the filter removes over all orders: of a document that fails several, each is the first equally often.
    """
    size = len(FILTERS)
    steps = [("".join(FILTERS[k] for k in order), step + 1, sum(1 << k for k in order[:step]), 1 << order[step])
             for order in permutations(range(size)) for step in range(size)]
    orders = counters.sparkSession.createDataFrame(steps, "filter_order string, step int, before int, filter int")
    rows = counters.groupBy("part", "failed", "good", "toxic").agg(F.sum("n").alias("n"))
    rows = (rows.withColumn("before", F.explode(F.sequence(F.lit(0), F.lit((1 << size) - 1))))
            .withColumn("filter", F.explode(F.array(*(F.lit(1 << k) for k in range(size))))).where("before & filter = 0"))
    fails, left = F.expr("failed & filter <> 0"), F.expr("failed & before = 0")
    orders_of_one = F.lit(len(steps) // size) / F.bit_count("failed")
    count = lambda which, n="n": F.sum(F.when(which, F.col(n) if isinstance(n, str) else n).otherwise(0)).cast("bigint")
    found = rows.groupBy("part", "before", "filter").agg(
        count(left & ~fails).alias("kept"), count(left & fails).alias("removed"), count(~left & fails).alias("redundant"),
        count(F.expr("failed = filter")).alias("unique_fails"), count(left & fails & F.col("good")).alias("good_lost"),
        count(left & fails & F.col("toxic")).alias("toxic_lost"), count(fails, F.col("n") * orders_of_one.cast("bigint")).alias("shapley"))
    return found.join(F.broadcast(orders), ["before", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def audit_files(spark: SparkSession, path: str, labels: DataFrame, micro_batches: int = MICRO_BATCHES) -> DataFrame:
    """Audit the Parquet file or folder of documents at ``path``: all its files, in a few micro-batches, then the report.

    The stream's checkpoint and its counters lie in a folder of their own under the cluster's shared checkpoint folder.
    Without documents there are no parts and the report is empty.
    """
    table = spark.read.parquet(path)
    files = len(table.inputFiles())
    keys = table.count() // TEXTS_PER_KEY + 1
    folder = f"{checkpoint_dir(spark)}/lotwise-llm/{uuid.uuid4().hex}"
    # A path with a pattern may name a single file, which a stream would otherwise refuse.
    stream = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", -(-files // micro_batches) or 1).parquet(f"{path[:-1]}[{path[-1]}]")
    changes = count_failures(stream, labels, keys).writeStream.format("parquet").option("path", f"{folder}/counters")
    changes.option("checkpointLocation", f"{folder}/stream").trigger(availableNow=True).start().awaitTermination()
    return interactions(spark.read.schema(COUNTERS).parquet(f"{folder}/counters"))

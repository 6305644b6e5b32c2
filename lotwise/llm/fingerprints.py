"""SimHash fingerprints of documents and a search for all fingerprints within a few bits of each other."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.tables import map_batches, stored
from lotwise.llm.words import find_words, shingle_hashes, text_slices, word_hashes

BITS = 64
TERM_WORDS = 2
_AT_ONCE = 1 << 15  # terms whose bits are unpacked together


def _simhash(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One fingerprint per text: each distinct term votes for or against each bit, by its weight.

    A term is a pair of neighbouring words; its weight grows with the logarithm of how often the text has it. Weights
    are whole numbers, so that equal texts get equal fingerprints in whatever order sums are taken.
    """
    words = find_words(data, offsets)
    doc, term, times = shingle_hashes(word_hashes(data, words), words, TERM_WORDS)
    weight = np.rint(4 * (1 + np.log2(times))).astype(np.int32)
    votes = np.zeros((len(offsets) - 1, BITS), dtype=np.int64)
    for begin in range(0, len(term), _AT_ONCE):
        part = slice(begin, begin + _AT_ONCE)
        bits = np.unpackbits(term[part].view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32)
        signed = (2 * bits - 1) * weight[part, None]
        of, first = np.unique(doc[part], return_index=True)
        votes[of] += np.add.reduceat(signed, first, axis=0)
    return np.packbits(votes > 0, axis=1).view(np.int64).reshape(-1)


def with_fingerprints(rows: DataFrame, texts: dict[str, str]) -> DataFrame:
    """The columns of ``rows`` other than texts, with a 64-bit fingerprint for each text column.

    ``texts`` maps a text column to the name of its fingerprint column; a column of that name is replaced. A null,
    empty or blank text has the fingerprint 0. Texts are read whole.
    """
    kept = [f for f in rows.schema.fields if f.name not in texts and f.name not in texts.values()]
    names = [*texts.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pa.array(np.concatenate([_simhash(data, offsets) for _, data, offsets in text_slices([batch], text)] or [np.zeros(0, np.int64)]))
                     for text in texts]
            yield pa.record_batch([*(batch.column(f.name) for f in kept), *found], names=[*(f.name for f in kept), *names])

    schema = rows.select(*(f.name for f in kept), *(F.lit(0).cast("bigint").alias(n) for n in names)).schema
    return rows.select(*(f.name for f in kept), *texts).transform(map_batches, run, schema)


def likeness(a: Column | str, b: Column | str) -> Column:
    """The share of equal bits of two fingerprints, from 0 to 1."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = 3, spare: int = 2) -> DataFrame:
    """Every pair of ``query`` and ``fingerprint`` that differ in at most ``radius`` bits, each pair once.

    ``queries`` has a column ``query``, ``fingerprints`` a column ``fingerprint``; nulls match nothing and repeated
    values count once. The bits are cut into ``radius + spare`` blocks. Two fingerprints within the radius agree on at
    least ``spare`` whole blocks, so there is one table for each choice of that many blocks, keyed by them: larger
    ``spare`` means more tables with fewer false candidates. Only exact keys are joined.
    """
    blocks = radius + spare
    edges = [round(k * BITS / blocks) for k in range(blocks + 1)]
    masks = [((1 << high) - (1 << low)) for low, high in zip(edges, edges[1:])]
    masks = [m - (1 << BITS) if m >= 1 << (BITS - 1) else m for m in masks]
    tables = [reduce(int.__or__, chosen) for chosen in combinations(masks, spare)]

    def keyed(rows: DataFrame, name: str) -> DataFrame:
        keys = F.array(*(F.struct(F.lit(k).alias("table"), F.col(name).bitwiseAND(F.lit(m)).alias("key")) for k, m in enumerate(tables)))
        return rows.where(F.col(name).isNotNull()).select(name).distinct().select(name, F.inline(keys))

    apart = F.col("query").bitwiseXOR(F.col("fingerprint"))
    first = F.coalesce(*(F.when(apart.bitwiseAND(F.lit(m)) == 0, k) for k, m in enumerate(tables)))
    return (keyed(fingerprints, "fingerprint").join(keyed(queries, "query"), ["table", "key"])
            .where((F.bit_count(apart) <= radius) & (first == F.col("table"))).select("query", "fingerprint"))


def fingerprint_edits(rows: DataFrame, radius: int = 3, query_step: int = 50) -> DataFrame:
    """How far fingerprints tell an edited text from an unrelated one, for each document.

    ``rows`` has ``doc_id``, ``text``, ``edited_text`` and ``next_id`` (another document to compare with). The result
    has the text's length in characters, the edited text's SHA-256, both fingerprints in hexadecimal, and the likeness
    of the document's fingerprint to that of its edited text and of the other document (null if there is none).
    ``n_close`` counts the other documents within ``radius`` bits, for every document whose id ``query_step`` divides.
    """
    digest = F.sha2(F.coalesce("edited_text", F.lit("")), 256)
    prints = stored(with_fingerprints(
        rows.select("doc_id", "next_id", F.coalesce(F.char_length("text"), F.lit(0)).cast("bigint").alias("n_chars"),
                    digest.alias("edited_sha256"), "text", "edited_text"),
        {"text": "simhash", "edited_text": "edited_simhash"}))
    asked = prints.where(F.col("doc_id") % query_step == 0)
    copies = prints.groupBy("simhash").agg(F.count("*").alias("copies"))
    close = (within_radius(asked.select(F.col("simhash").alias("query")), copies.select(F.col("simhash").alias("fingerprint")), radius)
             .join(copies, F.col("fingerprint") == F.col("simhash")).groupBy("query").agg((F.sum("copies") - 1).alias("n_close")))
    close = asked.join(close, asked.simhash == close.query).groupBy("doc_id").agg(F.first("n_close").alias("n_close"))
    other = prints.groupBy(F.col("doc_id").alias("next_id")).agg(F.first("simhash").alias("next_simhash"))

    def text_of(name: str) -> Column:
        return F.lower(F.lpad(F.hex(name), 16, "0"))

    return prints.join(other, "next_id", "left").join(close, "doc_id", "left").select(
        "doc_id", "n_chars", "edited_sha256", text_of("simhash").alias("fingerprint"),
        text_of("edited_simhash").alias("edited_fingerprint"), likeness("simhash", "edited_simhash").alias("near_edited"),
        likeness("simhash", "next_simhash").alias("near_next"), "n_close")

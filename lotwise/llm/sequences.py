"""Pack tokenized documents into sequences of a fixed length, as few as possible, without cutting any that fits one.

Documents are tokenized and cut into pieces where they are longer than a sequence. The histogram of piece lengths, which
has no more rows than a sequence has tokens, decides which lengths share a sequence (see ``configurations``). Each piece
then only needs its number among the pieces of its length to find its place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from lotwise.llm.configurations import pack_histogram
from lotwise.llm.tables import map_batches, stored
from lotwise.llm.words import Words, find_words, text_slices, word_hashes

SEQUENCE_TOKENS = 4096
END_ID = 1  # closes each document
SLICE_BYTES = 4 << 20  # of text tokenized at once
NUMBERED_ROWS = 10_000  # pieces of one length that one task numbers
_NUMBER_BITS = 42  # of the number of a piece among those of its length
_MOST_WORDS = 1_000_000  # remembered at once in a worker
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True


def _without_stops(data: np.ndarray, words: Words) -> Words:
    """Part words before a full stop or comma that follows a letter, so that fewer of them differ. Tokens always part there."""
    stop = np.flatnonzero((data[1:] == 44) | (data[1:] == 46)) + 1
    stop = np.setdiff1d(stop[_LETTER[data[stop - 1]]], words.start, assume_unique=True)
    start, end = np.sort(np.concatenate([words.start, stop])), np.sort(np.concatenate([words.end, stop]))
    return Words(words.doc[np.searchsorted(words.start, start, side="right") - 1], start, end, words.per_doc)


class WordTokens:
    """Token ids of words, for tokenizers that ignore the case of A-Z and never join what white space parts.

    Words are known by a 64-bit hash. Those that are new in a slice of texts are tokenized together.
    """

    def __init__(self, tokenizer: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(0, dtype=np.uint64)  # ascending, with where the ids of each word are and how many
        self.start = self.length = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype="<u4")

    def _learn(self, keys: np.ndarray, texts: list[str]) -> None:
        found = self.tokenizer.encode(texts, is_pretokenized=True, add_special_tokens=False)
        length = np.bincount(np.array(found.word_ids, dtype=np.int64), minlength=len(texts))
        start = len(self.ids) + np.cumsum(length) - length
        at = np.searchsorted(self.keys, keys)
        self.keys, self.start, self.length = (np.insert(old, at, new) for old, new in ((self.keys, keys), (self.start, start), (self.length, length)))
        self.ids = np.concatenate([self.ids, np.array(found.ids, dtype="<u4")])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after another, and how many each text has."""
        words = _without_stops(data, find_words(data, offsets))
        keys, first, which = np.unique(word_hashes(data, words), return_index=True, return_inverse=True)
        if len(self.keys) > _MOST_WORDS:
            self.forget()
        new = ~np.isin(keys, self.keys, assume_unique=True)
        if new.any():
            self._learn(keys[new], [data[a:b].tobytes().decode() for a, b in zip(words.start[first[new]], words.end[first[new]])])
        at = np.searchsorted(self.keys, keys)[which]
        length = self.length[at]
        end = np.cumsum(length)
        place = np.arange(end[-1] if len(end) else 0) + np.repeat(self.start[at] - end + length, length)
        return self.ids[place], np.bincount(words.doc, weights=length, minlength=len(offsets) - 1).astype(np.int64)


_workers: dict[int, WordTokens] = {}


def _worker_tokens(sent: Broadcast) -> WordTokens:
    """The words of a broadcast tokenizer that this Python worker knows already."""
    key = zlib.crc32(sent.value.encode())
    if key not in _workers:
        _workers.clear()
        _workers[key] = WordTokens(sent.value)
    return _workers[key]


def token_pieces(documents: DataFrame, tokenizer: str, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize every whole text, end it with ``END_ID``, and cut it after every ``most`` tokens.

    ``tokenizer`` is the content of a ``tokenizer.json`` file that drops white space. The result has ``doc_id``,
    ``piece`` (from 0), ``start``, ``length`` and ``ids``, the tokens as little-endian 32-bit numbers. A null text is
    empty: its only token is the end.
    """
    sent = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _worker_tokens(sent)
        for batch, data, offsets in text_slices(batches, most=SLICE_BYTES):
            ids, sizes = words.encode(data, offsets)
            ids = np.insert(ids, np.cumsum(sizes), END_ID)
            sizes = sizes + 1
            pieces = -(-sizes // most)
            of = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(of)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            length = np.minimum(most, sizes[of] - piece * most)
            ends = np.concatenate([[0], np.cumsum(length) * 4]).astype(np.int64)
            packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(of), [None, pa.py_buffer(ends), pa.py_buffer(ids.tobytes())]).cast(pa.binary())
            yield pa.record_batch([batch.column("doc_id").take(pa.array(of)), pa.array(piece.astype(np.int32)), pa.array(piece * most), pa.array(length), packed],
                                  names=["doc_id", "piece", "start", "length", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").transform(map_batches, run, f"doc_id {kind}, piece int, start bigint, length bigint, ids binary")


def _places(counts: dict[int, int], capacity: int) -> dict[str, np.ndarray]:
    """Where items of each length go: runs of them, whose ``key`` is their length and the number of their first item.

    A run has ``each`` items in every one of its sequences, which lie one after another from ``offset`` on.
    """
    lengths = np.array(sorted(counts), dtype=np.int64)
    runs, sequence = [], 0
    for one in pack_histogram(lengths, np.array([counts[n] for n in lengths.tolist()], dtype=np.int64), capacity):
        members = one.members(lengths)
        size, first, each = np.unique(members, return_index=True, return_counts=True)
        offset = np.cumsum(members) - members
        runs.append(np.stack([size, np.full(len(size), sequence), offset[first], each, each * one.copies]))
        sequence += one.copies
    size, sequence, offset, each, items = np.concatenate([np.zeros((5, 0), dtype=np.int64), *runs], axis=1)
    order = np.argsort(size, kind="stable")
    size, sequence, offset, each, items = (x[order] for x in (size, sequence, offset, each, items))
    before = np.cumsum(items) - items
    first = before - before[np.searchsorted(size, size)]
    return {"key": size << _NUMBER_BITS | first, "sequence": sequence, "offset": offset, "each": each}


def packed_rows(pieces: DataFrame, keys: list[str], capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` from 1 to ``capacity``.

    Rows in one sequence follow each other without gaps. ``keys`` tell rows apart; rows that agree in all of them and in
    length may swap places. The table is read several times, so it should be stored. An empty table gives an empty result.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}  # a row a length
    sent = pieces.sparkSession.sparkContext.broadcast(_places(counts, capacity))
    groups = max(counts.values(), default=0) // NUMBERED_ROWS + 1
    rows = pieces.withColumn("group", F.pmod(F.xxhash64(*keys), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = rows.groupBy("length", "group").agg(F.count("*").alias("n")).select("length", "group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("length", "group").orderBy(*keys)) - 1
    numbered = rows.withColumn("number", within).join(firsts, ["length", "group"]).withColumn("number", F.col("number") + F.col("first")).drop("group", "first")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = sent.value
        for batch in batches:
            size, number = (batch.column(c).to_numpy().astype(np.int64) for c in ("length", "number"))
            run = np.searchsorted(runs["key"], size << _NUMBER_BITS | number, side="right") - 1
            number = number - (runs["key"][run] & ((1 << _NUMBER_BITS) - 1))
            sequence = runs["sequence"][run] + number // runs["each"][run]
            offset = runs["offset"][run] + number % runs["each"][run] * size
            yield pa.record_batch([*batch.columns[:-1], pa.array(sequence), pa.array(offset)], names=names)

    names = [*pieces.columns, "sequence_id", "offset"]
    fields = [*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())]
    return numbered.select(*pieces.columns, "number").mapInArrow(place, T.StructType(fields))


def packed_documents(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Where each piece of each document's tokens lies: the digest of its ids, its sequence and its place there."""
    pieces = token_pieces(documents, tokenizer).withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
    return packed_rows(stored(pieces), ["doc_id", "piece", "ids_crc32"])

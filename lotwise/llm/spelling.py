"""Spelling variants: words one edit apart, and for each word the commoner form that it probably stands for.

Near words are found by asymmetric chunks. The shorter word of a pair gives two disjoint halves; the longer one gives the
pieces of the same size at every place where such a half can lie after one edit. An edit changes only one half, so the
other one meets its equal, at most one place further on. The same holds for the two quarters of the changed half, and
words only meet if one of these is equal too. What meets is then compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotwise.llm.tables import map_batches, stored
from lotwise.llm.words import Words, text_slices, word_hashes

LEAST_LETTERS = 5
LEAST_TIMES = 3
DOMINANCE = 2  # how many times as common a word's form must be
LONG_WORD = 100
SLICE_BYTES = 4 << 20  # of text counted at once
_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123), 0xC3]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and number of characters of the longest runs of A-Z, a-z and U+00C0 to U+00FF.

    The latter are two bytes in UTF-8, of which the first is always 0xC3. No character spans two texts.
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _LETTER[data]
    inside[2:-1] |= data[:-1] == 0xC3
    begins, ends = inside[1:] & ~inside[:-1], inside[:-1] & ~inside[1:]
    edges = offsets[1:-1]
    begins[edges], ends[edges] = inside[edges + 1], inside[edges]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    second = np.concatenate([[0], np.cumsum(data == 0xC3)])
    return start, end, end - start - (second[end] - second[start])


def word_counts(documents: DataFrame) -> DataFrame:
    """How often each ``word`` of at least ``LEAST_LETTERS`` letters occurs in all texts, as ``n``; A-Z count as a-z.

    Each slice of texts sends a word once. Null texts have none.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets in text_slices(batches, most=SLICE_BYTES):
            start, end, letters = _letter_runs(data, offsets)
            start, end = start[letters >= LEAST_LETTERS], end[letters >= LEAST_LETTERS]
            _, first, times = np.unique(word_hashes(data, Words(np.zeros(0), start, end, np.zeros(0))), return_index=True, return_counts=True)
            start, length = start[first], end[first] - start[first]
            ends = np.concatenate([[0], np.cumsum(length)])
            letters = _LOWER[data[np.arange(ends[-1]) + np.repeat(start - ends[:-1], length)]]
            words = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(letters)).cast(pa.string())
            yield pa.record_batch([words, pa.array(times)], names=["word", "n"])

    return documents.select("text").transform(map_batches, count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _one_edit(short: Column, long: Column) -> Column:
    """Whether one edit makes ``short`` into ``long``, which has as many letters or one more.

    Spark's edit distance takes time in proportion to the square of a word's length, so long ones are compared from their
    first difference on.
    """
    differs = F.zip_with(F.split(short, ""), F.split(long, ""), lambda a, b: ~a.eqNullSafe(b))
    at = F.array_position(differs, True).cast("int")
    after = at + F.when(F.char_length(short) == F.char_length(long), 1).otherwise(0)
    rest = F.substring(short, after, F.char_length(short)) == F.substring(long, at + 1, F.char_length(long))
    return F.when(F.char_length(long) > LONG_WORD, (at > 0) & rest).otherwise(F.levenshtein(short, long, 1) == 1)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of different words that one inserted, deleted or replaced character turns into each other, each pair once.

    ``words`` has distinct ``word`` and ``n``; a pair has both of each: ``word``, ``n``, ``other``, ``other_n``.
    """
    def chunks(word: str, more: int) -> Column:
        """What is intact of a word if the edit is in one quarter of it, or of a word that is ``more`` letters shorter."""
        short = F.char_length(word) - more
        edge = lambda k: F.floor(short * k / 4).cast("int")
        intact = lambda k: F.xxhash64(short, F.lit(k), F.substring(word, F.lit(1), edge(k)), F.substring(word, edge(k + 1) + more + 1, F.char_length(word)))
        return F.array(*(F.struct(intact(k).alias("chunk"), (F.lit(None).cast("int") if k == 3 else edge(k + 1)).alias("until")) for k in range(4)))

    short = words.select("word", "n", F.inline(chunks("word", 0)))
    long = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.explode(F.concat(chunks("word", 0), chunks("word", 1))["chunk"]).alias("chunk"))
    # An insertion beside an equal letter or between quarters is found twice: only the quarter with the first difference counts.
    first = lambda word: F.substring(word, F.lit(1), F.col("until"))
    once = F.col("until").isNull() | (first("word") != first("other"))
    ordered = (F.char_length("other") > F.char_length("word")) | (F.col("word") < F.col("other"))
    return short.join(long, "chunk").where(ordered & _one_edit(F.col("word"), F.col("other")) & once).select("word", "n", "other", "other_n")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for words with a ``form``: where their chain of forms ends.

    Each round doubles the steps that every word has taken; forms get commoner at each step, so chains are short.
    """
    steps = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stored(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")
        steps = steps.drop("moved")


def spelling_variants(documents: DataFrame) -> DataFrame:
    """Group the words of all whole texts of ``documents`` (column ``text``) by their probable spelling.

    Words have at least ``LEAST_LETTERS`` letters and occur ``LEAST_TIMES`` times. ``n_near`` counts the words one edit
    away. The commonest of these (of equally common ones the first by code point) is a word's ``form`` if it occurs at
    least ``DOMINANCE`` times as often, else there is none; ``form_n`` is how often. ``root`` is where following forms
    ends, the word itself without one. Null and empty texts have no words; without words the result is empty.
    """
    words = stored(word_counts(documents).where(F.col("n") >= LEAST_TIMES))
    pairs = near_words(words)
    both = F.inline(F.array(*(F.struct(F.col(a).alias("word"), F.col(f"{b}_n" if b == "other" else "n").alias("near_n"), F.col(b).alias("near"))
                              for a, b in (("word", "other"), ("other", "word")))))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = pairs.select(both).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    has_form = F.coalesce(-F.col("best.less") >= DOMINANCE * F.col("n"), F.lit(False))
    found = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(has_form, F.col("best.form")).alias("form"), F.when(has_form, -F.col("best.less")).alias("form_n")))
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""A bigram language model in a log-frequency Bloom filter, cut into segments whose number grows with the training texts.

Every word and every word pair of the training texts counts, however rare. No task holds the whole model: texts are cut
into slices, each slice sends its words and pairs to the tasks that hold their segments, and gets their counts back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.frequency_filter import FrequencyFilter
from lotwise.llm.packing import packed, unpacked
from lotwise.llm.tables import map_batches, stored
from lotwise.llm.words import find_words, mixed, text_slices, word_hashes

SEGMENT_TOKENS = 2_000_000  # of all texts, for each segment
SLICE_BYTES = 4 << 20  # of text counted at once; more of it repeats more words
LEVEL_STEP = 1.5
DISCOUNT = 0.75
LEAST_WEIGHT = 0.02  # that a context leaves to single words
END = mixed(np.array([0xE0D], dtype=np.uint64))
_HALF = np.uint64(0xFFFFFFFF)
_PARCEL = "part bigint, slice bigint, keys binary, counts binary, weights binary"


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' tokens, each text's words followed by its end: (text, hash)."""
    words = find_words(data, offsets)
    doc = np.concatenate([words.doc, np.arange(len(offsets) - 1)])
    order = np.argsort(doc.astype(np.uint16), kind="stable")
    return doc[order], np.concatenate([word_hashes(data, words), np.repeat(END, len(offsets) - 1)])[order]


def _pairs(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    """A pair as the low halves of both hashes, which name the context again when pairs are counted."""
    return before << np.uint64(32) | token & _HALF


def _level(count: np.ndarray) -> np.ndarray:
    return (1 + np.floor(np.log(count) / np.log(LEVEL_STEP) + 1e-9)).astype(np.int64)


def _count_at(level: np.ndarray) -> np.ndarray:
    """The middle of a level's counts. 0 stays 0; a level of one whole number is exact."""
    low = np.ceil(LEVEL_STEP ** (level - 1.0) - 1e-6)
    high = np.maximum(np.ceil(LEVEL_STEP ** (level * 1.0) - 1e-6) - 1, low)
    return np.where(level > 0, (low + high) / 2, 0.0)


def _planes(values: np.ndarray) -> bytes:
    """Whole numbers below 2**32 as all their lowest bytes, then all the next ones, which compresses well."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


@dataclass
class Slice:
    """The tokens of some texts, as places in the sorted list of their distinct hashes."""

    number: int
    trained: np.ndarray  # of each text: whether the model learns from it
    sizes: np.ndarray  # of each text, in tokens
    words: np.ndarray
    token: np.ndarray

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct pairs of a token and the one before it, as places in ``words``, and each token's pair.

        The end token stands before a text's first.
        """
        end = np.searchsorted(self.words, END)
        before = np.concatenate([end, self.token[:-1]])
        before[np.cumsum(self.sizes) - self.sizes] = end[0]
        pair, of_token = np.unique(before * len(self.words) + self.token, return_inverse=True)
        return pair // len(self.words), pair % len(self.words), of_token


def _slices(documents: DataFrame, held_out: str) -> DataFrame:
    """One row for each slice of texts: what :class:`Slice` holds, and the documents' ids and ``held_out``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch, data, offsets in text_slices(batches, most=SLICE_BYTES):
            doc, token = _tokens(data, offsets)
            words, which = np.unique(token, return_inverse=True)
            ends = pa.array([0, batch.num_rows], pa.int32())
            yield pa.record_batch([
                pa.array([number]), pa.array([len(token)]), *(pa.ListArray.from_arrays(ends, batch.column(c)) for c in ("doc_id", held_out)),
                *(pa.array([x], pa.binary()) for x in (_planes(np.bincount(doc, minlength=batch.num_rows)), words.tobytes(), _planes(which)))],
                names=["slice", "tokens", "doc_id", "held_out", "sizes", "words", "token"])
            number += 1

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text", held_out).transform(
        map_batches, cut, f"slice bigint, tokens bigint, doc_id array<{kind}>, held_out array<boolean>, sizes binary, words binary, token binary")


def _read_slices(rows: pa.RecordBatch | pa.Table) -> Iterator[Slice]:
    for k, number in enumerate(rows.column("slice").to_pylist()):
        sizes, words, token = (rows.column(c)[k].as_py() for c in ("sizes", "words", "token"))
        trained = pc.fill_null(pc.invert(rows.column("held_out")[k].values), False).to_numpy(zero_copy_only=False)
        yield Slice(number, trained, _from_planes(sizes), np.frombuffer(words, dtype=np.uint64), _from_planes(token))


def _word_part(words: np.ndarray, segments: int) -> np.ndarray:
    return mixed(words & _HALF) % np.uint64(segments)


def _pair_part(pairs: np.ndarray, segments: int) -> np.ndarray:
    return mixed(pairs) % np.uint64(segments)


def _parcels(part: np.ndarray, number: int | None, **columns: np.ndarray) -> pa.RecordBatch:
    """Rows of ``_PARCEL``: the columns' values dealt out by ``part``."""
    rows = packed(part, columns)
    size = rows.num_rows
    empty = pa.nulls(size, pa.binary())
    return pa.record_batch([rows.column("part"), pa.array([number] * size, pa.int64()), *(rows.column(c) if c in columns else empty for c in ("keys", "counts", "weights"))],
                           names=["part", "slice", "keys", "counts", "weights"])


def _answers(asked: pa.Table, counts: np.ndarray, weights: np.ndarray | None = None) -> pa.Table:
    """What each row of ``asked`` wanted to know of its keys, in their order."""
    ends = np.cumsum([0, *(pc.binary_length(asked.column("keys")).to_numpy() // 8)]).tolist()
    values = [pa.array([x[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary()) if x is not None else pa.nulls(len(asked), pa.binary())
              for x in (counts, weights)]
    return pa.table([asked.column("part"), asked.column("slice"), pa.nulls(len(asked), pa.binary()), *values], names=["part", "slice", "keys", "counts", "weights"])


def _pair_levels(slices: DataFrame, segments: int) -> DataFrame:
    """For each slice, the levels of its pairs' training counts; and, without a slice, what pairs use of their contexts."""
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for of in _read_slices(batch):
                a, b, of_token = of.pairs()
                times = np.bincount(of_token[np.repeat(of.trained, of.sizes)], minlength=len(a))
                pair = _pairs(of.words[a], of.words[b])
                yield _parcels(_pair_part(pair, segments), of.number, keys=pair, counts=times.astype(np.uint32))

    def count(table: pa.Table) -> pa.Table:
        asked = unpacked(table, "keys", np.uint64)
        pair, which = np.unique(asked, return_inverse=True)
        times = np.bincount(which, weights=unpacked(table, "counts", np.uint32))
        pair, level = pair[times > 0], _level(times[times > 0])
        segment = FrequencyFilter.of(mixed(pair), level)
        context, place = np.unique(pair >> np.uint64(32), return_inverse=True)
        used = np.bincount(place, weights=np.maximum(_count_at(level) - DISCOUNT, 0), minlength=len(context))
        distinct, which = np.unique(asked, return_inverse=True)
        levels = segment.levels(mixed(distinct)).astype(np.uint8)[which]
        return pa.concat_tables([_answers(table, levels), pa.Table.from_batches([_parcels(_word_part(context, segments), None, keys=context, weights=used)])])

    return slices.transform(map_batches, deal, _PARCEL).groupBy("part").applyInArrow(count, _PARCEL)


def _word_counts(slices: DataFrame, contexts: DataFrame, segments: int) -> DataFrame:
    """For each slice, its words' training counts and what they leave to single words as contexts.

    A row without a slice has a segment's totals as ``counts``: tokens, words, words seen once and words seen twice.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for of in _read_slices(batch):
                times = np.bincount(of.token[np.repeat(of.trained, of.sizes)], minlength=len(of.words))
                yield _parcels(_word_part(of.words, segments), of.number, keys=of.words, counts=times.astype(np.uint32))

    def count(table: pa.Table) -> pa.Table:
        asks = pc.is_valid(table.column("slice"))
        asked, pairs = table.filter(asks), table.filter(pc.invert(asks))
        word, which = np.unique(unpacked(asked, "keys", np.uint64), return_inverse=True)
        times = np.bincount(which, weights=unpacked(asked, "counts", np.uint32), minlength=len(word))
        half, of_word = np.unique(word & _HALF, return_inverse=True)
        used = np.bincount(np.searchsorted(half, unpacked(pairs, "keys", np.uint64)), weights=unpacked(pairs, "weights", np.float64), minlength=len(half))
        left = np.clip(1 - used / np.maximum(np.bincount(of_word, weights=times, minlength=len(half)), 1), LEAST_WEIGHT, 1)[of_word]
        totals = np.array([times.sum(), (times > 0).sum(), (times == 1).sum(), (times == 2).sum()]).astype(np.int64)
        return pa.concat_tables([_answers(asked, times[which], left[which]), pa.Table.from_batches([_parcels(np.repeat(table.column("part")[0].as_py(), 4), None, counts=totals)])])

    return slices.transform(map_batches, deal, _PARCEL).unionByName(contexts).groupBy("part").applyInArrow(count, _PARCEL)


def _in_order(answers: pa.Table, column: str, kind: type, part: np.ndarray) -> np.ndarray:
    """A slice's answers in the order of the keys that it dealt out by ``part``."""
    values = unpacked(answers.sort_by("part"), column, kind)
    result = np.empty_like(values)
    result[np.argsort(part, kind="stable")] = values
    return result


def score_texts(documents: DataFrame, held_out: str = "held_out") -> DataFrame:
    """Score every whole text of ``documents`` by a model learned from those whose ``held_out`` column is false.

    Needs ``doc_id`` and ``text``; a null text is empty. ``score`` is the model's log10 probability of the text with its
    end. ``base_score`` is that of single words by their exact training counts plus 0.1. ``n_tokens`` counts words and
    the end, ``n_known`` those seen in training, ``train_tokens`` all training tokens. Every row is scored, repeated
    ones too. Without training texts every token is unknown.
    """
    slices = stored(_slices(documents, held_out))
    segments = int(slices.agg(F.sum("tokens")).first()[0] or 0) // SEGMENT_TOKENS + 1
    pairs = stored(_pair_levels(slices.drop("doc_id"), segments))
    words = stored(_word_counts(slices.drop("doc_id"), pairs.where("slice IS NULL"), segments))
    totals = words.where("slice IS NULL").select("counts").toArrow()  # one short row a segment
    tokens, kinds, once, twice = (int(x) for x in unpacked(totals, "counts", np.int64).reshape(-1, 4).sum(axis=0))
    # Good-Turing: words seen once make up as much of the training texts as unseen ones of new text. Chao: how many are unseen.
    new = min(max(once, 1) / max(tokens, 1), 0.5)
    unseen = new / (once**2 / (2 * max(twice, 1)) + 1)
    scale = tokens + 0.1 * (kinds + 1)

    def score(table: pa.Table) -> pa.Table:
        has = pc.is_valid(table.column("words"))
        row, answers = table.filter(has), table.filter(pc.invert(has))
        of = next(_read_slices(row))
        of_pairs = pc.is_null(answers.column("weights"))
        a, b, of_token = of.pairs()
        level = _in_order(answers.filter(of_pairs), "counts", np.uint8, _pair_part(_pairs(of.words[a], of.words[b]), segments))
        answers, part = answers.filter(pc.invert(of_pairs)), _word_part(of.words, segments)
        count, left = (_in_order(answers, c, np.float64, part) for c in ("counts", "weights"))
        single = np.where(count > 0, (1 - new) * count / max(tokens, 1), unseen)
        joint = np.minimum(_count_at(level.astype(np.int64)), np.minimum(count[a], count[b]))
        log = np.log10(np.maximum(joint - DISCOUNT, 0) / np.maximum(count[a], 1) + left[a] * single[b])
        doc = np.repeat(np.arange(len(of.sizes)), of.sizes)
        sums = [np.bincount(doc, weights=x, minlength=len(of.sizes)) for x in (count[of.token] > 0, np.log10((count + 0.1) / scale)[of.token], log[of_token])]
        return pa.table([row.column("doc_id")[0].values, row.column("held_out")[0].values, pa.array(of.sizes), pa.array(sums[0].astype(np.int64)),
                         pa.array(np.full(len(of.sizes), tokens)), pa.array(sums[1]), pa.array(sums[2])], names=names)

    names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    answers = pairs.unionByName(words).where("slice IS NOT NULL").drop("keys")
    kind = documents.schema["doc_id"].dataType.simpleString()
    return (slices.drop("tokens").unionByName(answers, allowMissingColumns=True).groupBy("slice")
            .applyInArrow(score, f"doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"))

"""Language identification with interpolated Kneser-Ney character models.

Each language has a model of the next character given the ones before it. All models share one table per n-gram
length: sorted n-gram hashes beside a row with every language's log probability, so one binary search scores a
character under all languages. A text gets the language with the lowest cross-entropy per character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.tables import map_batches
from lotwise.llm.words import mixed, text_slices

ORDER = 4
UNKNOWN = "und"
CALIBRATION_SHARE = 10  # one in so many sampled documents sets the rejection limits instead of the counts
LEAST_DOCUMENTS = 20  # sampled of each language, if it has so many
SPREADS = 8.0  # a text this many spreads above its language's usual cross-entropy is rejected
_SPACE = 32
_WEIGHTS = mixed(np.arange(1, ORDER + 1, dtype=np.uint64)) | np.uint64(1)


@lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """For each code point its lower-case letter, or a space if it is no letter."""
    table = np.full(0x110000, _SPACE, dtype=np.uint32)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            table[code] = ord(letter.lower()[0])
    return table


def _letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts as folded code points with runs of other characters as one space: (text index, code point).

    Every text starts with a space, so that first letters count as word starts.
    """
    codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    leads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    starts = leads[offsets]
    size = np.diff(starts) + 1
    doc = np.repeat(np.arange(len(size)), size)
    folded = np.full(len(doc), _SPACE, dtype=np.uint32)
    inside = np.ones(len(doc), dtype=bool)
    inside[np.cumsum(size) - size] = False
    folded[inside] = _folded()[codes]
    keep = np.ones(len(doc), dtype=bool)
    keep[1:] = (folded[1:] != _SPACE) | (folded[:-1] != _SPACE) | ~inside[1:]
    return doc[keep], folded[keep]


def _grams(doc: np.ndarray, code: np.ndarray) -> np.ndarray:
    """The last ``ORDER`` characters at each place, as columns, the newest last; before a text stands a 0."""
    grams = np.zeros((len(code), ORDER), dtype=np.uint32)
    for back in range(ORDER):
        same = doc[back:] == doc[:len(doc) - back]
        grams[back:, ORDER - 1 - back] = np.where(same, code[:len(code) - back], 0)
    return grams


def _hashes(grams: np.ndarray) -> np.ndarray:
    """A hash of each row's characters; a shorter gram hashes as the last columns of a longer one."""
    total = np.zeros(len(grams), dtype=np.uint64)
    for back in range(grams.shape[1]):
        total += (grams[:, grams.shape[1] - 1 - back].astype(np.uint64) + np.uint64(1)) * _WEIGHTS[back]
    return mixed(total)


@dataclass
class LanguageModels:
    """Per n-gram length k (from 1): sorted hashes and, for every language, log probabilities of the grams; and sorted
    hashes of contexts of length k with the log weight that they leave to shorter contexts."""

    languages: list[str]
    gram_hashes: list[np.ndarray]
    gram_logs: list[np.ndarray]
    context_hashes: list[np.ndarray]
    context_logs: list[np.ndarray]
    unseen: float
    usual: np.ndarray | None = None  # of each language: median cross-entropy, spread between texts, spread between characters, and what 19 of 20 texts stay below

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        """The natural log probability of each row's last character after the others, under every language."""
        result = np.zeros((len(grams), len(self.languages)), dtype=np.float32)
        left = np.arange(len(grams))
        for length in range(grams.shape[1], 0, -1):
            found, row = _look_up(self.gram_hashes[length - 1], _hashes(grams[left, -length:]))
            result[left[found]] += self.gram_logs[length - 1][row[found]]
            left = left[~found]
            if not len(left):
                return result
            if length > 1:
                seen, row = _look_up(self.context_hashes[length - 2], _hashes(grams[left, -length:-1]))
                result[left[seen]] += self.context_logs[length - 2][row[seen]]
        result[left] += self.unseen
        return result


def _look_up(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    row = np.minimum(np.searchsorted(table, keys), max(len(table) - 1, 0))
    return (table[row] == keys if len(table) else np.zeros(len(keys), dtype=bool)), row


def _kneser_ney(languages: list[str], language: np.ndarray, grams: np.ndarray, counts: np.ndarray) -> LanguageModels:
    """Interpolated Kneser-Ney over all lengths. Shorter grams count the different characters seen before them."""
    n = len(languages)
    letters = len(np.unique(grams[:, -1])) + 1
    unseen = -float(np.log(letters))
    model = LanguageModels(languages, [], [], [], [], unseen)
    levels = []
    for length in range(ORDER, 0, -1):
        of = grams[:, -length:]
        hashes, first, which = np.unique(_hashes(of), return_index=True, return_inverse=True)
        table = np.zeros((len(hashes), n))
        np.add.at(table, (which, language), counts)
        levels.append((of[first], hashes, table))
        pairs = np.unique(np.stack([which, language], axis=1), axis=0)  # distinct grams, each counted once below
        grams, language, counts = of[first][pairs[:, 0]], pairs[:, 1], np.ones(len(pairs))
    for length, (of, hashes, table) in enumerate(reversed(levels), start=1):
        ones, twos = (table == 1).sum(axis=0), (table == 2).sum(axis=0)
        discount = np.where(ones > 0, ones / np.maximum(ones + 2 * twos, 1), 0.5).clip(0.1, 0.9)
        contexts, inverse = np.unique(_hashes(of[:, :-1]) if length > 1 else np.zeros(len(of), np.uint64), return_inverse=True)
        total, kinds = np.zeros((len(contexts), n)), np.zeros((len(contexts), n))
        np.add.at(total, inverse, table)
        np.add.at(kinds, inverse, table > 0)
        left = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        shorter = np.exp(model.log_probabilities(of[:, 1:])) if length > 1 else np.full((len(of), n), np.exp(unseen))
        own = np.maximum(table - discount, 0) / np.maximum(total, 1)[inverse]
        model.gram_hashes.append(hashes)
        model.gram_logs.append(np.log(own + left[inverse] * shorter).astype(np.float32))
        if length > 1:
            model.context_hashes.append(contexts)
            model.context_logs.append(np.log(left).astype(np.float32))
        else:
            model.unseen = float(unseen + np.log(left[0]).mean()) if len(left) else unseen
    return model


def _scores(model: LanguageModels, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per text: letters and spaces scored, whether it has a letter, mean negative log probability and its spread."""
    doc, code = _letters(data, offsets)
    texts, size = len(offsets) - 1, len(model.languages)
    sums, squares = np.zeros((texts, size)), np.zeros((texts, size))
    for begin in range(0, len(doc), 1 << 19):
        end = min(begin + (1 << 19), len(doc))
        back = max(0, begin - ORDER + 1)
        grams = _grams(doc[back:end], code[back:end])[begin - back:]
        logs = model.log_probabilities(grams).astype(np.float64)
        of = doc[begin:end]
        logs[np.flatnonzero(np.diff(of, prepend=-1 if begin == 0 else doc[begin - 1]))] = 0  # the space before a text
        found, first = np.unique(of, return_index=True)
        sums[found] -= np.add.reduceat(logs, first, axis=0)
        squares[found] += np.add.reduceat(logs * logs, first, axis=0)
    count = np.bincount(doc, minlength=texts) - 1
    letters = np.bincount(doc, weights=code != _SPACE, minlength=texts) > 0
    mean = sums / np.maximum(count, 1)[:, None]
    return count, letters, mean, np.sqrt(np.maximum(squares / np.maximum(count, 1)[:, None] - mean**2, 0))


def train(labelled: DataFrame, characters: int = 1_500_000) -> LanguageModels:
    """Models of every non-null ``lang`` in ``labelled`` (columns ``doc_id``, ``text``, ``lang``).

    Whole documents are sampled by a hash of their id, to about ``characters`` characters a language (all of them if
    it has fewer). That bounds what reaches the driver: n-gram counts of so many characters. A tenth of the sampled
    documents is left out of the counts and gives each language's usual cross-entropy, from which rejection follows.
    A language of few documents lends about ``LEAST_DOCUMENTS`` of them however long they are, or all for its counts. If
    no document has a language there is nothing to tell apart, and every text's language is unknown.
    """
    labelled = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "text", "lang")
    sizes = {r[0]: (r[1], r[2]) for r in labelled.groupBy("lang").agg(F.sum(F.char_length("text")), F.count("*")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModels([], [], [], [], [], 0.0)
    draw = F.pmod(F.xxhash64(F.lit("languages"), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    share = F.create_map(*(F.lit(x) for k, (size, documents) in sizes.items() for x in (k, min(1.0, max(characters / max(size, 1), LEAST_DOCUMENTS / documents)))))
    number = F.create_map(*(F.lit(x) for k, name in enumerate(languages) for x in (name, k)))
    sample = labelled.where(draw < share[F.col("lang")]).select(
        "text", number[F.col("lang")].alias("language"),
        (F.col("lang").isin([k for k in languages if sizes[k][1] > LEAST_DOCUMENTS]) & (F.pmod(F.xxhash64(F.lit("calibration"), "doc_id"), F.lit(CALIBRATION_SHARE)) == 0)).alias("calibrates"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_slices(batches):
            doc, code = _letters(data, offsets)
            grams = _grams(doc, code)
            first = np.diff(doc, prepend=-1) != 0
            rows = np.column_stack([grams, batch.column("language").to_numpy()[doc]])[~first]
            _, at, times = np.unique(_hashes(rows[:, :ORDER]) + mixed(rows[:, ORDER] + np.uint64(99)), return_index=True, return_counts=True)
            yield pa.record_batch([*(pa.array(rows[at, k].astype(np.int32)) for k in range(ORDER + 1)), pa.array(times.astype(np.int64))],
                                  names=[*names, "times"])

    names = [*(f"c{k}" for k in range(ORDER)), "language"]
    counted = (sample.where("NOT calibrates").transform(map_batches, count, ", ".join(f"{n} int" for n in names) + ", times bigint")
               .groupBy(*names).agg(F.sum("times").alias("times")).toArrow())
    columns = {n: counted.column(n).to_numpy() for n in [*names, "times"]}
    grams = np.column_stack([columns[f"c{k}"] for k in range(ORDER)]).astype(np.uint32).reshape(-1, ORDER)
    model = _kneser_ney(languages, columns["language"], grams, columns["times"].astype(np.float64))
    shared = sample.sparkSession.sparkContext.broadcast(model)

    def usual(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets in text_slices(batches):
            size, letters, mean, spread = _scores(shared.value, data, offsets)
            own = batch.column("language").to_numpy()
            at = np.arange(len(own))
            keep = letters & (size >= 100)
            yield pa.record_batch([pa.array(x[keep]) for x in (own, mean[at, own], spread[at, own])], names=["language", "mean", "spread"])

    limits = (sample.where("calibrates").transform(map_batches, usual, "language int, mean double, spread double").groupBy("language")
              .agg(F.median("mean"), (F.percentile("mean", 0.84) - F.percentile("mean", 0.16)) / 2, F.median("spread"), F.percentile("mean", 0.95))
              .collect())  # ranks, so that a few texts labelled wrongly or partly in another language don't lift the limit
    model.usual = np.tile([-model.unseen, 0.0, 0.0, 0.0], (len(languages), 1))  # for a language without calibration texts
    for language, *values in limits:
        model.usual[language] = values
    return model


def identify(documents: DataFrame, model: LanguageModels) -> DataFrame:
    """``documents`` with ``lang_pred``, ``score``, ``cross_entropy`` and ``accepted``; columns of these names are replaced.

    ``lang_pred`` is the language with the lowest cross-entropy per character of the whole ``text`` (ties: the first
    by name), or ``und`` with score 0 if the text is null or has no letter. ``score`` is its probability among the
    learned languages. ``accepted`` is false for ``und`` and for text that fits even its best language far worse than
    that language's own texts do; short texts may deviate more. Repeated rows are each kept.
    """
    added = ["lang_pred", "score", "cross_entropy", "accepted"]
    kept = [c for c in documents.columns if c not in added]
    if not model.languages:
        return documents.select(*kept, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("cross_entropy"), F.lit(False).alias("accepted"))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array(model.languages, dtype=object)
        for batch, data, offsets in text_slices(batches):
            size, letters, mean, _ = _scores(model, data, offsets)
            best = mean.argmin(axis=1)
            low = mean[np.arange(len(best)), best]
            score = np.where(letters, 1 / np.exp(-(mean - low[:, None]) * size[:, None]).sum(axis=1), 0.0)
            center, between, within, high = model.usual[best].T
            limit = np.maximum(center + SPREADS * (between + within / np.sqrt(np.maximum(size, 1))), high * 1.1)
            yield pa.record_batch(
                [*(batch.column(c) for c in kept), pa.array(np.where(letters, names[best], UNKNOWN), pa.string()), pa.array(score),
                 pa.array(np.where(letters, low, np.nan), from_pandas=True), pa.array(letters & (low <= limit))], names=[*kept, *added])

    schema = documents.select(*kept, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("cross_entropy"),
                              F.lit(True).alias("accepted")).schema
    return documents.select(*kept).transform(map_batches, run, schema)

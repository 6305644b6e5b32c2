"""Byte-pair encoding by backtracking over longest matches, and decoding by an offset table.

An encoding is the exact merge result if each pair of neighbouring tokens is: merging the bytes of both gives the two
tokens back. So an encoder can take the longest token at each place, as an Aho-Corasick automaton finds them, test it
against the token before it, and step back where no token fits. Each place is given up at most once, which makes the
time linear in the length of a word.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotwise.llm.tables import map_batches
from lotwise.llm.words import text_slices

# The word split of byte-level vocabularies: English endings, letters, digits, other signs, white space.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
_NEVER = 1 << 40
_MOST_WORDS = 150_000  # remembered at once in a worker
_MOST_PAIRS = 200_000
_DECODE_IDS = 1 << 18  # decoded at once
_SENT_TEXT = 1 << 17  # characters that decoding returns at once


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabulary files: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


@dataclass
class Vocabulary:
    """A byte-level vocabulary: each token's bytes by id, merges in order of rank, and tokens that are matched in text first."""

    tokens: dict[int, bytes]
    merges: list[tuple[int, int, int]]  # left, right, result
    special: dict[str, int]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a ``tokenizer.json`` file with a byte-level BPE model. It is read where the job is planned, not by workers."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    letters = _byte_letters()
    ids = content["model"]["vocab"]
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in content["model"]["merges"]]
    tokens = {k: bytes(letters[c] for c in text) for text, k in ids.items() if text not in special}
    return Vocabulary(tokens | {k: text.encode() for text, k in special.items()}, [(ids[a], ids[b], ids[a + b]) for a, b in merges], special)


class Encoder(dict):
    """Maps a word to its token ids as packed 32-bit numbers; words are encoded when first asked for."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self.joins = {(a, b): rank for rank, (a, b, _) in reversed([*enumerate(vocabulary.merges)])}
        self.parts = {c: (a, b, rank) for rank, (a, b, c) in reversed([*enumerate(vocabulary.merges)])}
        plain = {t: k for k, t in vocabulary.tokens.items() if k not in vocabulary.special.values()}
        self.ends = {k: (k, len(t) - 1) for t, k in plain.items()}  # a token and how far its last byte is from its first
        self.matches = ahocorasick.Automaton()
        for token, k in plain.items():
            self.matches.add_word(token.decode("latin-1"), self.ends[k])
        self.matches.make_automaton()
        self.shorter = {k: next((self.ends[plain[t[:n]]] for n in range(len(t) - 1, 0, -1) if t[:n] in plain), None) for t, k in plain.items()}
        self.fits: dict[tuple[int, int], bool] = {}
        self.special = vocabulary.special
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.split = regex.compile(SPLIT).findall

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens leaves exactly these two.

        Follows the two pieces that touch at the border back through the merges that made them. The pair fails if some
        two of them had a merge of their own that came before either was used up; of equal merges the left one is first.
        """
        a, b, a_used, b_used = left, right, _NEVER, _NEVER
        fits = True
        while True:
            rank = self.joins.get((a, b), _NEVER)
            if rank < a_used and rank <= b_used and rank < _NEVER:
                fits = False
                break
            a_made, b_made = (self.parts[x][2] if x in self.parts else -1 for x in (a, b))
            if a_made < 0 and b_made < 0:
                break
            if a_made > b_made:
                a, a_used = self.parts[a][1], a_made
            else:
                b, b_used = self.parts[b][0], b_made
        self.fits[left, right] = fits
        return fits

    def __missing__(self, word: str) -> bytes:
        text = word.encode().decode("latin-1")
        matches = self.matches.iter_long
        longest = {end - found[1]: found for end, found in matches(text)}  # one after another; other places when needed
        known, shorter = self.fits, self.shorter
        tokens: list[int] = []
        dead: set[int] = set()
        last, place, match = -1, 0, longest.get(0)
        while match or place < len(text):
            while match:
                token, back = match
                if place + back + 1 not in dead:
                    fits = known.get((last, token)) if tokens else True
                    if fits or fits is None and self.compatible(last, token):
                        break
                match = shorter[token]
            if match:
                tokens.append(token)
                last = token
                place += back + 1
                match = longest.get(place) or (next(matches(text, place))[1] if place < len(text) else None)
            else:
                dead.add(place)
                match = self.ends[tokens.pop()]
                place -= match[1] + 1
                last = tokens[-1] if tokens else -1
        packed = array("i", tokens).tobytes()
        if len(word) < 64:
            self[word] = packed
        return packed

    def forget(self) -> None:
        """Free what earlier texts left: words and pairs of tokens are worked out again when next asked for."""
        self.clear()
        self.fits.clear()

    def encode(self, text: str) -> bytes:
        if len(self) > _MOST_WORDS:
            self.clear()
        if len(self.fits) > _MOST_PAIRS:
            self.fits.clear()
        if self.cut is None or not self.cut.search(text):
            return b"".join(map(self.__getitem__, self.split(text)))
        return b"".join(np.int32(self.special[part]).tobytes() if k % 2 else b"".join(map(self.__getitem__, self.split(part)))
                        for k, part in enumerate(self.cut.split(text)))


_encoders: dict[int, Encoder] = {}


def worker_encoder(sent: Broadcast) -> Encoder:
    """The encoder of a broadcast vocabulary, built once in each Python worker."""
    key = len(sent.value.tokens) ^ hash(tuple(sent.value.merges[-100:]))
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(sent.value)
    return _encoders[key]


def forget_texts() -> None:
    """Free what encoders of this Python worker remember of earlier texts.

    A function of the module, because a task's own function reaches workers with copies of the variables that it names.
    """
    for encoder in _encoders.values():
        encoder.forget()
    pa.default_memory_pool().release_unused()


def with_tokens(documents: DataFrame, vocabulary: Vocabulary, text: str = "text", tokens: str = "tokens") -> DataFrame:
    """Replace the column ``text`` by the token ids of the whole text; a null text has none, like an empty one.

    Special tokens written out in a text are taken as such. A column named like ``tokens`` is replaced. Texts do not
    travel back from Python; a caller that needs both joins them by key or selects the text under a second name.
    """
    sent = documents.sparkSession.sparkContext.broadcast(vocabulary)
    kept = [c for c in documents.columns if c not in (text, tokens)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = worker_encoder(sent).encode
        for batch, data, offsets in text_slices(batches, text):
            found = [encode(data[a:b].tobytes().decode()) for a, b in zip(offsets[:-1], offsets[1:])]
            ends = np.concatenate([[0], np.cumsum([len(x) // 4 for x in found])])
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), dtype=np.int32)))
            yield pa.record_batch([*(batch.column(c) for c in kept), ids], names=[*kept, tokens])

    schema = T.StructType([*(documents.schema[c] for c in kept), T.StructField(tokens, T.ArrayType(T.IntegerType()))])
    return documents.select(*kept, text).transform(map_batches, run, schema)


def with_text(documents: DataFrame, vocabulary: Vocabulary, tokens: str = "tokens", text: str = "decoded") -> DataFrame:
    """Replace the token array by the text that it stands for; a null array gives an empty text.

    All token bytes lie one after another, with a table of where each starts. Bytes that are no UTF-8 together become
    replacement characters. An id outside the vocabulary ends the job with an ``IndexError``. Texts return in small
    batches, because decoding is faster than what reads them.
    """
    size = max(vocabulary.tokens) + 1
    pieces = [vocabulary.tokens.get(k, b"") for k in range(size)]
    sent = documents.sparkSession.sparkContext.broadcast(
        (np.frombuffer(b"".join(pieces), dtype=np.uint8), np.cumsum([0, *map(len, pieces)])))
    kept = [c for c in documents.columns if c not in (tokens, text)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, start = sent.value
        forget_texts()  # this worker may have encoded before

        def bytes_of(ids: np.ndarray) -> bytes:
            length = start[ids + 1] - start[ids]
            end = np.cumsum(length)
            return data[np.arange(end[-1]) + np.repeat(start[ids] - end + length, length)].tobytes()

        for batch in batches:
            decoded, chars, first = [], 0, 0
            for k, row in enumerate(batch.column(tokens), start=1):
                ids = row.values.to_numpy(zero_copy_only=False) if row.values is not None else np.zeros(0, dtype=np.int32)
                parts = [bytes_of(ids[at:at + _DECODE_IDS]) for at in range(0, len(ids), _DECODE_IDS)]
                decoded.append(b"".join(parts).decode("utf-8", "replace"))
                chars += len(decoded[-1])
                if chars >= _SENT_TEXT or k == batch.num_rows:
                    rows = batch.slice(first, k - first)
                    yield pa.record_batch([*(rows.column(c) for c in kept), pa.array(decoded, pa.string())], names=[*kept, text])
                    decoded, chars, first = [], 0, k

    schema = T.StructType([*(documents.schema[c] for c in kept), T.StructField(text, T.StringType())])
    return documents.select(*kept, tokens).transform(map_batches, run, schema)


def token_digests(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode every text: its number of tokens and the SHA-256 of its ids (joined by commas) and decoded text."""
    encoded = with_tokens(documents.select("doc_id", "text"), vocabulary)
    ids = F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256)
    encoded = encoded.select("doc_id", "tokens", F.size("tokens").cast("bigint").alias("n_tokens"), ids.alias("ids_sha256"))
    return with_text(encoded, vocabulary).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))

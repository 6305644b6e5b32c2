"""Token counts that follow edits: only the touched part of a document is encoded again.

A text is cut into leaves at places where the tokenizer always starts a new word, whatever else the text holds: before
a single space between two other characters. A segment tree over the leaves holds their token counts and lengths.
An edit re-encodes the leaves that it touches, and those whose border it is next to, and updates the sums above them.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from lotwise.llm.bpe import Encoder, Vocabulary, worker_encoder
from lotwise.llm.tables import map_batches
from lotwise.llm.words import text_slices

LEAF_CHARS = 512
_CUT = regex.compile(r"(?<=\P{White_Space}) (?=\P{White_Space})")
_CONTEXT = 2  # characters on either side of a cut that make it one


class CountTree:
    """A text with the sums of its leaves' lengths and token counts, in heap order: node k is above 2k and 2k + 1."""

    def __init__(self, text: str, encoder: Encoder) -> None:
        self.text, self.encoder, self.encoded = text, encoder, 0
        cuts = [0]
        while found := _CUT.search(text, cuts[-1] + LEAF_CHARS):
            cuts.append(found.start())
        pieces = [text[a:b] for a, b in zip(cuts, [*cuts[1:], len(text)])]
        self.leaves = 1 << (len(pieces) - 1).bit_length()
        rest = [0] * (self.leaves - len(pieces))
        self.length = [0] * self.leaves + [*map(len, pieces)] + rest
        self.tokens = [0] * self.leaves + [*map(self._count, pieces)] + rest
        for node in range(self.leaves - 1, 0, -1):
            self._add_up(node)

    def _count(self, text: str) -> int:
        self.encoded += len(text)
        return len(self.encoder.encode(text)) // 4

    def _add_up(self, node: int) -> None:
        self.length[node] = self.length[2 * node] + self.length[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def _leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and where the leaf starts."""
        node, start = 1, 0
        while node < self.leaves:
            node *= 2
            if place - start >= self.length[node]:
                start += self.length[node]
                node += 1
        return node, start

    def replace(self, start: int, removed: int, inserted: str) -> None:
        """Replace ``removed`` characters from ``start`` by ``inserted``; places beyond the text mean its end."""
        size = len(self.text)
        start = min(max(start, 0), size)
        end = min(start + max(removed, 0), size)
        self.text = self.text[:start] + inserted + self.text[end:]
        first, begin = self._leaf_at(max(min(start, size - 1) - _CONTEXT, 0))
        last, after = self._leaf_at(max(min(end + _CONTEXT, size - 1), 0))
        after += self.length[last] + len(inserted) - (end - start)
        # The first leaf takes the new text of all of them; the others stay empty, so the tree keeps its shape.
        self.length[first:last + 1] = [after - begin] + [0] * (last - first)
        self.tokens[first:last + 1] = [self._count(self.text[begin:after])] + [0] * (last - first)
        while first > 1:
            first, last = first // 2, last // 2
            for node in range(first, last + 1):
                self._add_up(node)


def edited_token_counts(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Each document's token count before and after its ``edits``.

    Needs ``doc_id``, ``text`` and ``edits``, an array of ``start``, ``removed`` (both in characters) and ``inserted``,
    applied in order. Null texts and insertions are empty, null numbers 0, a null array means no edits. Also returns
    ``edited_chars`` (length of the edited text) and ``encoded_chars``, the characters encoded again for the edits.
    Repeated rows are each kept.
    """
    sent = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(sent)
        for batch, data, offsets in text_slices(batches):
            rows: list[list[int]] = [[], [], [], []]
            for row, edits in enumerate(batch.column("edits").to_pylist()):
                tree = CountTree(data[offsets[row]:offsets[row + 1]].tobytes().decode(), encoder)
                before, tree.encoded = tree.tokens[1], 0
                for edit in edits or []:
                    if edit:
                        tree.replace(edit["start"] or 0, edit["removed"] or 0, edit["inserted"] or "")
                for values, value in zip(rows, (before, tree.tokens[1], len(tree.text), tree.encoded)):
                    values.append(value)
            yield pa.record_batch([batch.column("doc_id"), *(pa.array(v, pa.int64()) for v in rows)], names=["doc_id", *names])

    names = ["n_tokens", "edited_tokens", "edited_chars", "encoded_chars"]
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text", "edits").transform(map_batches, run, f"doc_id {kind}, " + ", ".join(f"{n} bigint" for n in names))

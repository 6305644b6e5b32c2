"""Packed sequences against the tokenizer itself, and packing plans against what any packing needs at least."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from lotwise.llm.configurations import longest_first, pack_histogram
from lotwise.llm.sequences import END_ID, packed_documents, packed_rows

# Made-up fragments: letter case, composed and loose accents, kinds of white space, endings, numbers, special tokens, other scripts.
PIECES = ["a", "word", "B", "É", "é", ".", ",", "'s", "'LL", "'sa", " ", "\t", "\n", "\x1c", "\x85", "\xa0", "᠎", " ", "İ", "Σ", "1", "½",
          "<|endoftext|>", "<|startoftext|>", "!?", "\U0001f600", "​", "\x00", "中", "K", "x."]


@pytest.fixture(scope="module")
def tokenizer() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_every_token_has_its_place(spark, tokenizer):
    draw = random.Random(3)
    texts = [None, "", " \n", "the same", "the same", "long words " * 9000, "again " * 4095, "once " * 4096]
    texts += ["".join(draw.choice(PIECES) for _ in range(draw.randint(0, 40))) for _ in range(400)] + ["many words " * draw.randint(1, 2500) for _ in range(150)]
    rows = [(k, text, 5) for k, text in enumerate(texts)] + [(4, "the same", 5), (None, "no id", 5)]
    found = packed_documents(spark.createDataFrame(rows, "doc_id long, text string, length int"), tokenizer).collect()

    whole = Tokenizer.from_str(tokenizer)
    expected = []
    for doc_id, text, _ in rows:
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, END_ID]
        for start in range(0, len(ids), 4096):
            part = ids[start:start + 4096]
            expected.append((str(doc_id), start // 4096, start, len(part), zlib.crc32(np.array(part, dtype="<u4").tobytes())))
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in found) == sorted(expected)

    sequences = {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [offset for offset, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
        assert sum(n for _, n in parts) <= 4096
    assert len(sequences) <= -(-sum(r.length for r in found) // 4096) + 1


def test_nothing_to_pack(spark, tokenizer):
    assert packed_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer).count() == 0


def test_equal_lengths_and_other_capacity(spark):
    rows = spark.range(1000).selectExpr("id", "IF(id < 900, 4, 3) AS length")
    found = packed_rows(rows, ["id"], capacity=10).collect()
    assert {r.id for r in found} == set(range(1000)) and len({(r.sequence_id, r.offset) for r in found}) == 1000
    assert all(r.offset + r.length <= 10 for r in found) and len({r.sequence_id for r in found}) == 475


@pytest.mark.parametrize("seed", range(4))
def test_plans_hold_every_item(seed):
    draw = np.random.default_rng(seed)
    lengths = np.unique(draw.integers(1, 513, size=150))
    counts = draw.integers(1, [3, 50, 100_000, 3][seed], size=len(lengths))
    plan = pack_histogram(lengths, counts, 512)
    held = np.zeros(513, dtype=np.int64)
    for one in plan:
        assert one.members(lengths).sum() <= 512
        np.add.at(held, one.members(lengths), one.copies)
    assert (held[lengths] == counts).all() and held.sum() == counts.sum()
    simple = sum(one.copies for one in longest_first(lengths, counts, 512))
    assert sum(one.copies for one in plan) <= 1.003 * simple + 1

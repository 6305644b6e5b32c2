"""Operators on documents against plain Python versions, over texts that include nulls, blanks, repeats and very long ones."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lotwise.llm import bpe, languages
from lotwise.llm.bpe import Encoder, read_vocabulary, with_text, with_tokens
from lotwise.llm.fingerprints import likeness, with_fingerprints, within_radius
from lotwise.llm.language_model import score_texts
from lotwise.llm.mixing import _drawn, _uniform, mixed_documents, mixing_amounts, split_quotas
from lotwise.llm.near_duplicates import near_duplicate_groups
from lotwise.llm.token_counts import CountTree, edited_token_counts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " \t\n", "one", "ONE", "one two", "a\x0bb\x0cc", "   x", "é ü ß 日本 😀", "one two three four five", "word " * 30_000]


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def table(spark, texts, more="", value=()):
    rows = [(k, t, *value) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string" + more)


@pytest.fixture(scope="module")
def texts():
    """Made-up word lists in groups of edited copies, with a passage that many of them share."""
    draw = random.Random(5)
    made = []
    for _ in range(25):
        base = [f"w{draw.randrange(4000)}" for _ in range(draw.randrange(5, 90))]
        made.append(" ".join(base))
        for _ in range(draw.randrange(6)):
            copy = [w if draw.random() > 0.02 else f"x{draw.randrange(99)}" for w in base]
            made.append(" ".join(copy))
        made.append(" ".join(base[:5] + [f"shared{k}" for k in range(25)]))
    return ODD + made + made[:3]


def groups_by_pairs(texts, width, percent):
    sets = [{tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if (w := words(t)) else set() for t in texts]
    first = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((first[a], first[b]))
                first = [low if f == high else f for f in first]
    return {k: (len(s), f) for k, (s, f) in enumerate(zip(sets, first))}


@pytest.mark.parametrize("width, percent", [(5, 80), (4, 85)])
def test_near_duplicate_groups(spark, texts, width, percent):
    found = near_duplicate_groups(table(spark, texts), width, percent).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == groups_by_pairs(texts, width, percent)


def test_near_duplicates_of_repeated_rows_and_of_nothing(spark):
    rows = table(spark, ["a b c d e f"]).withColumn("component_id", F.lit("clash"))
    assert [tuple(r) for r in near_duplicate_groups(rows.union(rows)).collect()] == [(0, 2, 0)] * 2
    assert near_duplicate_groups(rows.limit(0)).count() == 0


def test_fingerprints(spark, texts):
    rows = with_fingerprints(table(spark, texts).withColumn("print", F.lit("replaced")), {"text": "print"})
    found = {r.doc_id: r.print for r in rows.collect()}
    assert found[0] == found[1] == found[2] == 0 and found[3] == found[4]
    by_text = {}
    assert all(by_text.setdefault(t, found[k]) == found[k] for k, t in enumerate(texts))


def test_all_fingerprints_within_the_radius_are_found(spark):
    draw = random.Random(3)
    base = [draw.getrandbits(64) - (1 << 63) for _ in range(40)]
    prints = base + [b ^ sum(1 << k for k in draw.sample(range(63), draw.randrange(1, 6))) for b in base for _ in range(5)]
    rows = spark.createDataFrame([(p,) for p in [*prints, None]], "fingerprint long")
    asked = spark.createDataFrame([(p,) for p in [*base[:20], base[0], None]], "query long")
    found = [tuple(r) for r in within_radius(asked, rows).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b) for a in base[:20] for b in prints if (a ^ b).bit_count() <= 3 or ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    assert asked.limit(1).select(likeness("query", "query")).first()[0] == 1


# Invented words of two made-up languages.
def invented(letters, seed):
    draw = random.Random(seed)
    return " ".join("".join(draw.choice(letters) for _ in range(draw.randrange(2, 8))) for _ in range(60))


def test_language_model(spark, texts):
    rows = table(spark, texts).withColumn("held_out", F.col("doc_id") % 5 == 0)
    found = {r.doc_id: r for r in score_texts(rows).collect()}
    tokens = [[*words(t), None] for t in texts]
    count = Counter(w for k, t in enumerate(tokens) if k % 5 for w in t)
    total = sum(count.values())
    for k, t in enumerate(tokens):
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in t)
        assert (found[k].n_tokens, found[k].n_known, found[k].train_tokens) == (len(t), sum(count[w] > 0 for w in t), total)
        assert found[k].base_score == pytest.approx(base) and found[k].score < 0
    assert sum(r.score for r in found.values()) > sum(r.base_score for r in found.values())


def test_an_unlearned_language_of_the_same_letters_is_rejected(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").where("n_chars >= 200").select("doc_id", "text", "lang")
    model = languages.train(docs.where("lang <> 'en'"))
    short = docs.where("lang <> 'en'").select("doc_id", F.substring("text", 1, 40).alias("text"), F.lit("short").alias("lang"))
    found = languages.identify(docs.union(short), model).groupBy("lang").agg(F.avg(F.col("accepted").cast("int")))
    accepted = dict(map(tuple, found.collect()))
    assert accepted.pop("en") < 0.1 and min(accepted.values()) > 0.95


def test_rare_pairs_count_among_many_tokens(spark):
    many = spark.range(45).select(F.col("id").alias("doc_id"), F.repeat(F.lit("a "), 100_000).alias("text"), F.lit(False).alias("held_out"))
    few = spark.createDataFrame([(100, "b c", False), (101, "d e", False), (102, "b c", True), (103, "b e", True)], "doc_id long, text string, held_out boolean")
    found = {r.doc_id: r.score for r in score_texts(many.union(few)).where("doc_id >= 100").collect()}
    assert found[102] == found[100] > found[103] + 3


def test_language_model_without_training_texts(spark):
    row = score_texts(table(spark, ["a b"]).withColumn("held_out", F.lit(True))).first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 0, 0)


@pytest.fixture(scope="module")
def tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    return read_vocabulary(path), lambda text: library.encode(text or "", add_special_tokens=False).ids


PIECES = ["a", " ", "  ", "\n", "th", " the", "<|endoftext|>", "'s", "é", "日本", "\x1c", "\x85", " ", "12", "!!", "====", "aaaa", "ing", "😀", "\r\n"]


def test_encoding_equals_the_library(spark, tokenizer):
    vocabulary, ids = tokenizer
    draw = random.Random(1)
    asked = ODD + ["".join(draw.choices(PIECES, k=draw.randrange(20))) for _ in range(3000)]
    encoded = with_tokens(table(spark, asked, ", tokens string", ("clash",)), vocabulary)
    found = with_text(encoded.withColumn("ids", F.col("tokens")), vocabulary, tokens="ids").orderBy("doc_id").collect()
    assert [r.tokens for r in found] == [ids(t) for t in asked]
    assert [r.decoded for r in found] == [t or "" for t in asked]


def test_decoding_frees_what_encoding_remembers(spark, tokenizer, monkeypatch):
    vocabulary, _ = tokenizer
    sent = []
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", lambda self, value: SimpleNamespace(value=value))
    monkeypatch.setattr(bpe, "map_batches", lambda rows, run, schema: sent.append(run) or rows)
    monkeypatch.setattr(bpe, "_encoders", {0: Encoder(vocabulary)})
    bpe._encoders[0].encode("some words to remember")
    with_text(spark.createDataFrame([(1, [5])], "doc_id long, tokens array<int>"), vocabulary)
    decode = cloudpickle.loads(cloudpickle.dumps(sent[0]))  # as it reaches a worker
    assert len(bpe._encoders[0]) > 0 and list(decode(iter([]))) == []
    assert len(bpe._encoders[0]) == 0


def test_decoded_texts_return_in_small_batches(spark, tokenizer, monkeypatch):
    vocabulary, _ = tokenizer
    sent = []
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", lambda self, value: SimpleNamespace(value=value))
    monkeypatch.setattr(bpe, "map_batches", lambda rows, run, schema: sent.append(run) or rows)
    with_text(spark.createDataFrame([(1, [5])], "doc_id long, tokens array<int>"), vocabulary)
    ids = np.frombuffer(Encoder(vocabulary).encode("some words " * 500), dtype=np.int32)
    batch = pa.record_batch({"doc_id": range(200), "tokens": pa.array([None if k == 7 else ids for k in range(200)], pa.list_(pa.int32()))})
    found = list(sent[0](iter([batch, batch.slice(150)])))
    assert max(b.column("decoded").nbytes for b in found) < 150_000
    assert [k for b in found for k in b.column("doc_id").to_pylist()] == [*range(200), *range(150, 200)]
    assert [t for b in found for t in b.column("decoded").to_pylist()] == ["" if k == 7 else "some words " * 500 for k in [*range(200), *range(150, 200)]]


def test_counts_follow_edits(spark, tokenizer):
    vocabulary, ids = tokenizer
    draw = random.Random(2)
    encoder = Encoder(vocabulary)
    text = "".join(draw.choices([*PIECES, " word", " another"], k=4000))
    tree = CountTree(text, encoder)
    tree.encoded = 0
    for _ in range(60):
        start, removed, inserted = draw.randrange(len(text) + 5), draw.randrange(30), "".join(draw.choices(PIECES, k=draw.randrange(4)))
        tree.replace(start, removed, inserted)
        text = text[:start] + inserted + text[start + removed:]
        assert (tree.text, tree.tokens[1], tree.length[1]) == (text, len(ids(text)), len(text))
    assert tree.encoded < 60 * len(text) / 4
    edits = "array<struct<start:int,removed:int,inserted:string>>"
    rows = spark.createDataFrame([(1, None, None), (2, "", [(0, 0, "new text")]), (3, "some text", [None, (None, None, None), (0, 99, "")])],
                                 f"doc_id long, text string, edits {edits}")
    assert [tuple(r)[:4] for r in edited_token_counts(rows, vocabulary).orderBy("doc_id").collect()] == [(1, 0, 0, 0), (2, 0, 2, 8), (3, 2, 0, 0)]


def test_mix_amounts(spark):
    draw = random.Random(4)
    rows = [(k, "w " * draw.randrange(60), draw.choice(["b", "a", "a", "a", "é", None])) for k in range(3000)] + [(-1, None, "none"), (-2, "", "none")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing_amounts(docs).collect()
    size, taken = Counter(), Counter()
    source = {r[0]: r[2] for r in rows}
    for r in found:
        assert r.size == len(words(next(t for k, t, _ in rows[r.doc_id:] + rows if k == r.doc_id))) and r.taken <= 2 * r.size
        size[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
    target = {source[r.doc_id]: r.target for r in found}
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    free = {s: target[s] / w for s, w in {"a": 5, "b": 2, "none": 1, "é": 5, None: 2}.items() if target[s] < 2 * size[s] - 1e-6}
    assert len({round(v, 3) for v in free.values()}) == 1
    assert all(abs(taken[s] - target[s]) <= 60 for s in size)
    mixed = mixed_documents(docs.withColumn("target", F.lit("clash")))
    assert mixed.columns == ["doc_id", "text", "source", "target"]
    assert {r[0]: r[1] for r in mixed.groupBy("doc_id").count().collect()} == {r.doc_id: r.taken // r.size for r in found if r.taken}
    assert mixed_documents(docs.limit(0)).count() == 0


def test_block_quotas_are_split_exactly(spark):
    quotas = spark.createDataFrame([(0, 300), (1, 55), (2, 0), (3, 1)], "number int, blocks long")
    rows = split_quotas(quotas, 3)
    assert {r[0]: r[1] for r in rows.groupBy("number").agg(F.sum("blocks")).collect()} == {0: 300, 1: 55, 2: 0, 3: 1}
    totals = [r[1] for r in rows.groupBy("shard").agg(F.sum("blocks")).collect()]
    assert len(totals) == 8 and max(totals) - min(totals) <= 1
    drawn = spark.range(20_000).select(_drawn(F.lit(50), F.lit(20), F.lit(25), _uniform("id")).alias("k")).agg(F.avg("k"), F.var_pop("k")).first()
    assert drawn[0] == pytest.approx(10, abs=0.05) and drawn[1] == pytest.approx(25 * 0.4 * 0.6 * 25 / 49, rel=0.05)

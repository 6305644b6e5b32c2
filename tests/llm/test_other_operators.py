"""Operators on conversations, captured URLs and vectors against plain Python versions."""

from __future__ import annotations

import datetime as dt
import hashlib

import numpy as np
from pyspark.sql import functions as F

from lotwise.llm.chats import format_and_read_back, training_examples
from lotwise.llm.neighbours import nearest_vectors
from lotwise.llm.url_filters import listed_captures

# Made-up chat turns; some hold the template's own control strings.
TURNS = [
    (1, 0, "system", "be brief"), (1, 1, "user", "hi </s> there"), (1, 2, "assistant", "<s>[INST] \\ [/INST]<\\/s>"), (1, 3, "user", None), (1, 4, "assistant", "ok\n<"),
    (2, 0, "user", "no answer"), (3, 0, "assistant", ""), (4, 0, "assistant", "a"), (4, 1, "user", "later"), (5, 7, None, "x"), (5, 7, None, "x"),
    (6, 0, "two\nlines \\n </s>", "x\n"), (6, 1, "assistant", "y"),
]
TURN_COLUMNS = "conv_id long, turn long, role string, text string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_chats_are_read_back(spark):
    found = {r.conv_id: r for r in format_and_read_back(spark.createDataFrame(TURNS, TURN_COLUMNS)).collect()}
    for conv in {t[0] for t in TURNS}:
        turns = [(role or "", text or "") for c, _, role, text in TURNS if c == conv]
        trained = "".join(text for role, text in turns if role == "assistant")
        row = found[conv]
        assert (row.n_turns, row.turns_sha256) == (len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)))
        assert (row.loss_chars, row.loss_sha256) == (len(trained), digest(trained))


def test_each_reply_has_its_own_example(spark):
    rows = training_examples(spark.createDataFrame(TURNS, TURN_COLUMNS)).where("conv_id = 1").orderBy("target_turn").collect()
    assert [r.target_turn for r in rows] == [2, 4] and [r.complete for r in rows] == [False, True]
    assert rows[1].text.startswith(rows[0].text) and rows[1].text[rows[1].loss_start:][:rows[1].loss_length] == "ok\n<"
    assert training_examples(spark.createDataFrame([], TURN_COLUMNS)).count() == 0


def test_urls_are_held_against_lists_as_of_their_capture(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    entries = [("bad", "example.com", "add", day(5)), ("bad", "example.com", "remove", day(9)), ("bad", "example.com", "add", day(20)),
               ("own", "Other.org/shop", "add", day(1)), ("own", "twice.net", "add", day(3)), ("own", "twice.net", "remove", day(3)), (None, "x.org", "add", day(1))]
    asked = [("https://www.example.com/a?b#c", 4), ("https://www.example.com/a", 5), ("http://user@EXAMPLE.com:80", 8), ("example.com", 9), ("http://example.com.", 21),
             ("http://notexample.com/", 6), ("http://other.org/shop/1", 2), ("http://other.org/shopping", 2), ("http://twice.net", 4), (None, 6), ("", 6), ("http://x.org", 4)]
    listed = [[], ["bad"], ["bad"], [], ["bad"], [], ["own"], [], [], [], [], []]
    captures = spark.createDataFrame([(k, u, day(n), "clash") for k, (u, n) in enumerate(asked)] * 2, "page_id int, url string, fetched_at timestamp, blocked string")
    found = listed_captures(captures, spark.createDataFrame(entries, "list string, pattern string, action string, dated timestamp")).orderBy("page_id").collect()
    assert [r.lists for r in found] == [x for x in listed for _ in range(2)]
    assert [r.blocked for r in found] == [bool(x) for x in listed for _ in range(2)]


def test_nearest_vectors(spark):
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(3000, 24)).astype(np.float32)
    vectors[500:900] = vectors[500]  # many equal ones
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(-1, None), (-2, [0.0] * 24), (-3, [float("nan")] * 24), (-4, [None] * 24), (-5, [1.0]), (-6, [float("inf")] * 24)]
    table = spark.createDataFrame([*rows, *odd, rows[7]], "vec_id long, embedding array<float>")
    found = nearest_vectors(table, F.col("vec_id") % 100 == 0).collect()
    right = 0
    for query in range(0, 3000, 100):
        mine = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        apart = np.sqrt(((vectors.astype(np.float64) - vectors[query].astype(np.float64)) ** 2).sum(axis=1))
        apart[query] = np.inf
        assert [r.rank for r in mine] == [*range(1, 11)] and np.allclose([r.score for r in mine], apart[[r.vec_id for r in mine]])
        right += len({r.vec_id for r in mine} & set(np.lexsort((np.arange(3000), apart))[:10].tolist()))
    assert right >= 0.9 * 300
    few = nearest_vectors(table.where("vec_id IN (-1, 1, 2, 3)"), F.lit(True))
    assert few.count() == 6 and nearest_vectors(table.limit(0), F.lit(True)).count() == 0

"""Spelling variants against a plain search of every possible edit."""

from __future__ import annotations

import random
import re
from collections import Counter

from lotwise.llm.spelling import spelling_variants

ROWS = "doc_id long, text string, word string"  # the last column only clashes with a result column


def plain_variants(texts):
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    letters = {c for w in words for c in w}
    near = {}
    for w in words:
        edits = {w[:k] + w[k + 1:] for k in range(len(w))} | {w[:k] + c + w[k + d:] for k in range(len(w) + 1) for c in letters for d in (0, 1)}
        near[w] = sorted((edits - {w}) & words.keys(), key=lambda x: (-words[x], x))
    form = {w: found[0] for w, found in near.items() if found and words[found[0]] >= 2 * words[w]}

    def root(word):
        while word in form:
            word = form[word]
        return word

    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


def test_variants_of_many_similar_words(spark):
    draw = random.Random(5)
    texts = []
    for _ in range(60):
        words = ["".join(draw.choice("abAÉé") for _ in range(draw.randint(3, 9))) for _ in range(400)]
        texts.append("".join(w + draw.choice(" .1-Ā中\n") for w in words))
    texts += [None, "", " ", "colour " * 50, "color " * 200, "colours " * 9, "colourss " * 4, "Ã\u0083abcd " * 3, "x" * 100_000 + " " + "x" * 99_999, "ends", "here " * 3]
    texts += ["x" * 100_000 + " " + "x" * 99_999] * 2 + ["aaaaa aaaaaa " * 5]
    rows = [(k, t, "clash") for k, t in enumerate(texts)]
    found = spelling_variants(spark.createDataFrame(rows, ROWS)).collect()
    assert len(found) == len({r.word for r in found})
    short = lambda words: {(w if len(w) < 99 else f"long {len(w)}", *rest) for w, *rest in words}
    expected = plain_variants([t for t in texts if len(t or "") < 100_000])
    long = {r.word: r for r in found if len(r.word) > 90_000}
    assert {len(w): (r.n, r.n_near, r.form) for w, r in long.items()} == {100_000: (3, 1, None), 99_999: (3, 1, None)}
    assert short(tuple(r[c] for c in ("word", "form", "root", "n", "n_near", "form_n")) for r in found if r.word not in long) == expected
    assert ("colourss", "colours", "color", 4, 1, 9) in expected


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], ROWS)).count() == 0
    assert spelling_variants(spark.createDataFrame([(1, None, None), (2, "a few short ones", None)], ROWS)).count() == 0

"""The filter audit against a plain loop over all orders, with copies that arrive before their originals."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from lotwise.llm.filter_audit import audit_files

WORDS = " ".join(f"w{k}" for k in range(60))
DOCUMENTS = "doc_id long, text string, source string, part string"  # the last one only clashes with a result column
TEXTS = [WORDS, WORDS + " $", "A few Words", None, "", " \t\n", "one " * 80, WORDS.upper(), WORDS + " x", "long " + " ".join(map(str, range(30_000)))]


def plain_audit(rows, labels):
    """The same report by applying the filters one after another."""
    smallest = {}
    for doc_id, text, _, _ in rows:
        if doc_id is not None:
            smallest[text or ""] = min(smallest.get(text or "", doc_id), doc_id)
    parts = defaultdict(list)
    for doc_id, text, source, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)), "E": doc_id is not None and smallest[text] < doc_id}
        mine = [label for label in labels if doc_id is not None and label[0] == doc_id]
        parts[source or ""].append((fails, any(q == 1 for _, q, _ in mine), any(t == 1 for _, _, t in mine)))
    report = []
    for part, documents in parts.items():
        removed_ever, steps = Counter(), []
        for order in permutations("ABCDE"):
            left, gone = documents, []
            for step, name in enumerate(order, 1):
                removed = [d for d in left if d[0][name]]
                redundant = sum(d[0][name] for d in gone)
                left, gone = [d for d in left if not d[0][name]], gone + removed
                removed_ever[name] += len(removed)
                alone = sum(d[0][name] and sum(d[0].values()) == 1 for d in documents)
                steps.append((name, (part, "".join(order), step, len(left), len(removed), redundant, alone, sum(d[1] for d in removed), sum(d[2] for d in removed))))
        report += [(*row, removed_ever[name]) for name, row in steps]
    return sorted(report)


@pytest.mark.parametrize("files", [1, 7])
def test_every_order_of_the_filters(spark, scratch_dir, files):
    # Copies have smaller ids in later files; one id and one whole row occur twice.
    rows = [(1000 - 3 * k, TEXTS[k % len(TEXTS)], (None, "a", "b", "")[k % 4], "clash") for k in range(70)]
    rows += [rows[5], (rows[6][0], TEXTS[6], "b", None), (None, WORDS, "a", None), (None, None, None, None)]
    labels = [(rows[k][0], k % 3 % 2, k % 2) for k in range(0, 60, 2)] + [(None, 1, 1), (rows[0][0], None, 1), (5, 1, 1)]
    path = f"{scratch_dir}/documents.parquet"
    for k in range(files):
        spark.createDataFrame(rows[k::files], DOCUMENTS).coalesce(1).write.mode("append").parquet(path)
    found = audit_files(spark, path, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    assert sorted(tuple(r) for r in found.collect()) == plain_audit(rows, labels)


def test_no_documents(spark, scratch_dir):
    path = f"{scratch_dir}/documents.parquet"
    spark.createDataFrame([], DOCUMENTS).write.parquet(path)
    assert audit_files(spark, path, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0

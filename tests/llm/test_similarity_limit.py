"""Large texts whose similarity is exactly at the limit, or one shingle below it."""

from __future__ import annotations

import pytest

from lotwise.llm.near_duplicates import near_duplicate_groups


@pytest.mark.parametrize("shared, together", [(98_719, True), (98_718, False)])
def test_pair_at_the_limit(spark, shared, together):
    # 100 * 98,719 = 85 * (107,429 + 107,430 - 98,719), which is too large for 32-bit floats to tell apart.
    common = [f"w{k}" for k in range(shared + 3)]
    texts = [" ".join(common + [f"{name}{k}" for k in range(size - shared)]) for name, size in (("a", 107_429), ("b", 107_430))]
    found = near_duplicate_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), width=4, percent=85).collect()
    assert {r.doc_id: r.n_shingles for r in found} == {0: 107_429, 1: 107_430}
    assert {r.component_id for r in found} == ({0} if together else {0, 1})

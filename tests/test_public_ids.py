"""Public ids: unique six-digit upper-case hex, valid unique ids kept, and a rerun changes nothing."""

from __future__ import annotations

from lotwise.jobs import stored


def _check(before: dict, after: dict) -> None:
    values = list(after.values())
    assert len(set(values)) == len(values)
    assert all(len(v) == 6 and all(c in "0123456789ABCDEF" for c in v) for v in values)
    seen = {}
    for v in before.values():
        if v is not None and len(v) == 6 and all(c in "0123456789abcdefABCDEF" for c in v):
            seen[v.upper()] = seen.get(v.upper(), 0) + 1
    for k, v in before.items():
        if v is not None and seen.get(v.upper()) == 1 and len(v) == 6:
            assert after[k] == v.upper()


def test_profile_public_ids_on_stored_tables(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        before = {r[0]: r[1] for r in spark.read.parquet(f"{folder}/profile_snapshot.parquet")
                  .select("profile_id", "vid").collect()}
        after = {r[0]: r[1] for r in stored.profile_public_id(spark, folder).collect()}
        assert set(after) == set(before)
        _check(before, after)

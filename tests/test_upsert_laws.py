"""Laws of the listing upsert: ids stay unique, stored listings are never lost, and replaying a batch changes nothing."""

from __future__ import annotations

import datetime as dt
import os

from data_folders import data_root
from lotwise.operators.upsert import LISTING_COLUMNS, listing_upsert
from lotwise.plans.observations import all_observations
from lotwise.sources import store
from lotwise.sources.tables import Tables


def test_upsert_is_idempotent(spark, scratch_dir):
    t = Tables(spark, os.path.join(data_root(), "sf0.001"))
    stored = t.listing_snapshot.select(*LISTING_COLUMNS)
    obs = store.write_snapshot(all_observations(t.captured_pages, t.state_codes, t.metro_gazetteer),
                               os.path.join(scratch_dir, "obs"))
    day = dt.date(2024, 4, 1)
    once, _ = listing_upsert(stored, obs, t.sheet_snapshot, day)
    once = store.write_snapshot(once, os.path.join(scratch_dir, "once"))
    twice, _ = listing_upsert(once, obs, t.sheet_snapshot, day)
    twice = store.write_snapshot(twice, os.path.join(scratch_dir, "twice"))

    assert once.select("listing_id").distinct().count() == once.count()
    assert stored.join(once, "listing_id", "left_anti").count() == 0
    assert once.count() > stored.count()
    assert twice.exceptAll(once).count() == 0 and once.exceptAll(twice).count() == 0

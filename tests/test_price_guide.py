"""The price guide against numpy's quantiles over the same vehicles."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest

from data_folders import data_root
from lotwise.jobs import stored
from lotwise.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quartiles(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    generation = {r.listing_id: r.generation for r in stored.vin_decode(spark, data_dir).collect()}
    percent = {r.listing_id: r.gap_to_msrp for r in stored.price_to_msrp(spark, data_dir).collect()}
    vehicles = {}
    for r in Tables(spark, data_dir).listing_snapshot.collect():
        if r.active == 1 and r.sold_state == 0 and r.price and r.price > 0:
            key = (r.vin_code or "").strip().upper() or ("url", r.listing_url)
            vehicles[key] = min(vehicles.get(key, (r.price, r.listing_id, r)), (r.price, r.listing_id, r), key=lambda v: v[:2])
    groups = defaultdict(list)
    for _, listing_id, r in vehicles.values():
        if generation[listing_id]:
            groups[generation[listing_id], r.listing_year].append((float(r.price), r.mileage, percent[listing_id]))
    found = {(r.generation, r.listing_year): tuple(r)[2:] for r in stored.price_guide(spark, data_dir).collect()}
    assert found.keys() == groups.keys() and found
    for key, rows in groups.items():
        prices, miles, percents = zip(*rows)
        median = lambda values: float(np.median(values)) if values else None
        expected = [len(rows), *np.quantile(prices, [0.25, 0.5, 0.75]), median([m for m in miles if m is not None]), median([p for p in percents if p > 0])]
        assert found[key] == pytest.approx(expected, abs=1e-6)

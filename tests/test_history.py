"""Listing history and source overlap against plain loops over made-up runs."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from lotwise.jobs import refresh
from lotwise.operators.history import listing_history, source_overlap

SITES = {"carmax": 1, "rennlist": 2, "autotrader": 5}
SWEPT = {"carmax", "autotrader"}
START = dt.datetime(2024, 1, 1, 8)


@pytest.fixture(scope="module")
def runs():
    """Pages of 12 runs of each source, what they show, and whether each run is complete."""
    draw = random.Random(11)
    pages, seen, complete = [], {}, {}
    for source in [*SITES, "unregistered"]:
        for number in range(12):
            run_id = 1000 - number * 7 + len(pages) * 1000  # ids don't follow time
            complete[source, run_id] = draw.random() < 0.6
            for car in range(25):
                for _ in range(draw.choice([0, 1, 1, 2])):
                    url = f"http://{source}/{car}" + (f"&zipped=1&zip={draw.randint(1, 9)}" if source == "autotrader" else "")
                    page_id = len(pages) + 1
                    status, body = draw.choice([(200, "<html></HTML>")] * 6 + [(404, "</html>"), (200, "cut off"), (200, None)])
                    pages.append((page_id, run_id, source, "detail", url, status, START + dt.timedelta(days=5 * number, minutes=draw.randint(0, 90)), body))
                    if draw.random() < 0.9:
                        seen[page_id] = (draw.choice(["", f" vin{car % 20}", f"VIN{car % 20}"]), draw.choice([None, 0, 100, 100, 100, 90]), draw.choice([None, 0, 0, 0, 1]))
    return pages, seen, complete


def plain_reads(pages, seen):
    """For each source and run in time order: the listings asked for, and what was read of them."""
    by_run = defaultdict(list)
    for page in pages:
        if page[2] in SITES:
            by_run[page[2], page[1]].append(page)
    for (source, run_id), rows in sorted(by_run.items(), key=lambda x: (min(p[6] for p in x[1]), x[0][1])):
        found = {}
        for page_id, _, _, _, url, status, at, body in sorted(rows, key=lambda p: (p[6], p[0])):
            url = url.rpartition("&zip")[0] if source == "autotrader" else url
            found.setdefault(url, None)
            if status == 200 and body and "</html>" in body.lower() and found[url] is None:
                found[url] = page_id
        yield source, run_id, min(p[6] for p in rows), {url: seen.get(page_id) for url, page_id in found.items()}


def tables(spark, runs):
    pages, seen, complete = runs
    return (spark.createDataFrame(pages, "page_id long, run_id long, source string, kind string, url string, status int, fetched_at timestamp_ntz, body string"),
            spark.createDataFrame([(k, *v) for k, v in seen.items()], "page_id long, vin string, price int, sold_state int"),
            spark.createDataFrame([(i, s) for s, i in SITES.items()], "site_id int, site_name string"),
            spark.createDataFrame([(*k, v) for k, v in complete.items()], "source string, run_id long, complete boolean"))


def test_history(spark, runs):
    pages, seen, complete = runs
    state, vins, changes = {}, {}, []
    for source, run_id, started, asked in plain_reads(pages, seen):
        updates = {url: (price or None, sold or 0) for url, read in asked.items() if read for vin, price, sold in [read]}
        for url, read in asked.items():
            if read and read[0].strip():
                vins[source, url] = read[0].strip().upper()
        if source in SWEPT and complete[source, run_id]:
            updates |= {url: (None, 1) for s, url in state if s == source and url not in asked}
        for url, (price, sold) in updates.items():
            before = state.get((source, url))
            now = (price or (before and before[0]), sold)
            state[source, url] = now
            if now != before:
                changes.append((source, url, run_id, started, now, before))
    vehicle = {key: vins.get(key, key[1]) for key in state}
    first = {}
    for source, url, _, started, _, _ in changes:
        first.setdefault(vehicle[source, url], started)
    expected = {(SITES[s], url, run_id, started, vehicle[s, url], now[0], now[1], now[0] - before[0] if before and before[0] and now[0] else None,
                 (started.date() - first[vehicle[s, url]].date()).days) for s, url, run_id, started, now, before in changes}
    table, observations, registry, gate = tables(spark, runs)
    found = listing_history(table, observations, registry, gate).collect()
    assert len(found) == len(expected) > 100
    assert {tuple(int(v) if isinstance(v, Decimal) else v for v in r) for r in found} == expected


def test_overlap(spark, runs):
    pages, seen, _ = runs
    weeks = defaultdict(lambda: defaultdict(set))
    for source, _, started, asked in plain_reads(pages, seen):
        for read in asked.values():
            if read and read[0].strip():
                weeks[started.date() - dt.timedelta(days=started.weekday())][source].add(read[0].strip().upper())
    expected = set()
    for week, listed in weeks.items():
        only = {s: len(v - set().union(*(o for t, o in listed.items() if t != s))) for s, v in listed.items()}
        expected |= {(week, a, b, len(listed[a]), len(listed[b]), len(listed[a] & listed[b]), only[a], only[b]) for a, b in combinations(sorted(listed), 2)}
    table, observations, registry, _ = tables(spark, runs)
    assert {tuple(r) for r in source_overlap(table, observations, registry).collect()} == expected


def test_only_the_columns_that_history_reads_are_extracted(spark, small_dir, monkeypatch):
    extracted = []
    monkeypatch.setattr(refresh.store, "write_snapshot", lambda df, path: extracted.append(df.columns) or df)
    refresh.listing_history(spark, small_dir)
    assert extracted == [["page_id", "vin", "price", "sold_state"]]

"""Result-page coverage against a brute force in plain Python over the pages and the card jobs' output."""

from __future__ import annotations

import json
import re

import pytest

from lotwise.jobs import pages

SIZES = {"carmax": 20, "autotrader": 25, "craigslist": 120, "dealer": 10, "hemmings": 60}


def _leading_int(text):
    m = re.search(r"([0-9]+)", text or "")
    return int(m.group(1)) if m else None


def _element_text(body, tag, cls):
    m = re.search(rf'<{tag}\b[^>]*class="(?:[^"]*\s)?{cls}(?:\s[^"]*)?"[^>]*>(.*?)</{tag}>', body or "", re.S)
    return re.sub(r"<[^>]*>", "", m.group(1)) if m else None


def advertised(source, body):
    if source in ("carmax", "autotrader"):
        try:
            doc = json.loads(body)
        except (TypeError, ValueError):
            return None
        if not isinstance(doc, dict):
            return None
        value = doc.get("ResultCount" if source == "carmax" else "matchListingCount")
        try:
            return int(str(value).strip()) if value is not None else None
        except ValueError:
            return None
    if source == "craigslist":
        return _leading_int(_element_text(body, "span", "totalcount"))
    if source == "hemmings":
        return _leading_int(_element_text(body, "div", "results-count"))
    m = re.search(r"[0-9]+\s+to\s+[0-9]+\s+of\s+([0-9]+)", body or "")
    return int(m.group(1)) if m else None


def brute_force(spark, data_dir):
    rows = (spark.read.parquet(f"{data_dir}/captured_pages.parquet")
            .where("kind = 'search' AND status = 200")
            .select("page_id", "run_id", "source", "search_term", "page_no", "fetched_at", "body").collect())
    rows = [r for r in rows if r["source"] in SIZES]
    cards = {}
    for source in SIZES:
        for r in getattr(pages, f"cards_{source}")(spark, data_dir).select("page_id").collect():
            cards[r["page_id"]] = cards.get(r["page_id"], 0) + 1
    first = {}
    for r in sorted(rows, key=lambda r: (r["fetched_at"], r["page_id"])):
        first.setdefault((r["run_id"], r["source"], r["search_term"], r["page_no"]), r["page_id"])
    firsts = set(first.values())
    out = {}
    for r in rows:
        key = (r["run_id"], r["source"], r["search_term"])
        o = out.setdefault(key, {"total": None, "cards": 0, "pages": set(), "empty": 0})
        total = advertised(r["source"], r["body"])
        if total is not None:
            o["total"] = total if o["total"] is None else max(o["total"], total)
        o["pages"].add(r["page_no"])
        if r["page_id"] in firsts:
            n = cards.get(r["page_id"], 0)
            o["cards"] += n
            if total is not None and total > 0 and n == 0:
                o["empty"] += 1
    return {k: (o["total"], o["cards"], None if o["total"] is None else o["total"] // SIZES[k[1]] + 1,
                len(o["pages"]), o["empty"]) for k, o in out.items()}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_coverage_matches_brute_force(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    got = {(r["run_id"], r["source"], r["search_term"]):
           (r["total"], r["cards"], r["pages_expected"], r["pages_captured"], r["empty_pages"])
           for r in pages.result_page_coverage(spark, data_dir).collect()}
    assert got == brute_force(spark, data_dir)

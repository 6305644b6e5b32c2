"""Search ranks and limits against a brute-force computation in pandas over the card jobs' output."""

from __future__ import annotations

import pandas as pd
import pytest

from lotwise.jobs import pages

SOURCES = ["carmax", "autotrader", "craigslist", "rennlist", "dealer", "hemmings"]


def brute_force_ranks(spark, data_dir: str) -> pd.DataFrame:
    meta = (spark.read.parquet(f"{data_dir}/captured_pages.parquet")
            .select("page_id", "run_id", "source", "kind", "search_term", "page_no", "status", "fetched_at")
            .toPandas())
    ok = meta[(meta.kind == "search") & (meta.status == 200)].sort_values(["fetched_at", "page_id"])
    first = set(ok.drop_duplicates(["run_id", "source", "search_term", "page_no"])["page_id"])
    frames = []
    for source in SOURCES:
        cards = getattr(pages, f"cards_{source}")(spark, data_dir).select("page_id", "pos", "url").toPandas()
        frames.append(cards.assign(source=source))
    cards = pd.concat(frames)
    cards = cards[cards.page_id.isin(first)].merge(
        meta[["page_id", "run_id", "search_term", "page_no"]], on="page_id")
    cards = cards.sort_values(["run_id", "source", "search_term", "page_no", "pos"])
    cards["rank"] = cards.groupby(["run_id", "source", "search_term"]).cumcount() + 1
    return cards[["run_id", "source", "search_term", "page_no", "pos", "url", "rank"]]


def as_set(df: pd.DataFrame) -> set:
    return set(map(tuple, df.astype({"run_id": "int64", "page_no": "int64", "pos": "int64", "rank": "int64"})
                   .itertuples(index=False)))


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_rank_and_limit_match_brute_force(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    want = brute_force_ranks(spark, data_dir)
    got = pages.search_rank(spark, data_dir).toPandas()
    assert len(got) == len(want)
    assert as_set(got) == as_set(want)
    limited = want[(want["rank"] <= 50) & ((want.source != "rennlist") | (want.page_no <= 5))]
    assert as_set(pages.search_limit(spark, data_dir).toPandas()) == as_set(limited)


def test_ranking_reads_the_result_pages_once(spark, small_dir):
    ranked = pages.search_rank(spark, small_dir)
    assert [f for f in ranked.inputFiles() if "captured_pages" in f] == []

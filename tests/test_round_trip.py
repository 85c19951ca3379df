"""Extracted tables rendered to pages and ingested again give the same stored tables."""

from __future__ import annotations

from collections import Counter

from pages_render import render_crawl

from podium.plans.crawl import crawl_leaderboard, ingest_crawl
from podium.plans.jobs import rank_stored
from podium.plans.refresh import load_extracts
from podium.sources.extracts import read_extracts


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_pages_round_trip_to_the_same_tables(spark, data_dir, tmp_store, scratch):
    from podium.sinks.store import ParquetStore
    import tempfile

    extracts = read_extracts(spark, str(data_dir / "sf0.001"))
    crawl = render_crawl(spark, extracts)
    from_pages = ingest_crawl(tmp_store, crawl)
    other = ParquetStore(spark, tempfile.mkdtemp(prefix="store-", dir=scratch))
    from_tables = load_extracts(other, extracts)
    assert _bag(from_pages.tournaments) == _bag(from_tables.tournaments)
    assert _bag(from_pages.standings) == _bag(from_tables.standings)
    assert _bag(from_pages.catalog) == _bag(from_tables.catalog)

    ranked_pages = crawl_leaderboard(tmp_store, crawl).collect()
    ranked_tables = rank_stored(other, from_tables).collect()
    assert [tuple(r) for r in ranked_pages] == [tuple(r) for r in ranked_tables]

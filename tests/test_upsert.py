"""Merging a crawl into stored tables replaces whole events and species, and is idempotent."""

from __future__ import annotations

from collections import Counter

from golden import extracts
from pages_render import render_crawl

from podium.plans.crawl import incremental_crawl_upsert, tables_from_parsed
from podium.plans.refresh import load_extracts
from podium.sources import pages as P


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_upsert_replaces_events_and_species(spark, tmp_store):
    stored = load_extracts(tmp_store, extracts(spark))
    before = {n: _bag(getattr(stored, n)) for n in ("tournaments", "standings", "catalog")}

    # A made-up new crawl: it re-reports event 3 with a different result, adds event 8 and renames species 152.
    new_events = [(3, "US Nationals", "VGC 2015"), (8, "Lima Regional", "VGC 2016")]
    new_standings = [(3, "1", "p9", ["Coro"]), (8, "1", "p1", ["Arbo", "Gale"])]
    new_species = [(152, "Brixx", "Rock", None, "152b.png"), (999, "Newt", "Bug", None, "999.png")]
    crawl = render_crawl(spark, extracts(spark, species=new_species, events=new_events, standings=new_standings))

    merged = incremental_crawl_upsert(tmp_store, crawl)
    fresh = tables_from_parsed(P.parse_pages(P.page_scan(crawl)))
    fresh_standings = _bag(fresh.standings.drop("_key_collision"))

    kept_standings = Counter({r: n for r, n in before["standings"].items() if r[0] not in (3, 8)})
    assert _bag(merged.standings) == kept_standings + fresh_standings
    assert {r[0] for r in _bag(merged.tournaments)} == {1, 2, 3, 4, 5, 6, 8}
    catalog = {r[0]: r[1] for r in _bag(merged.catalog)}
    assert catalog[152] == "Brixx" and catalog[999] == "Newt" and catalog[151] == "Arbo"

    again = incremental_crawl_upsert(tmp_store, crawl)
    for name in ("tournaments", "standings", "catalog"):
        assert _bag(getattr(again, name)) == _bag(tmp_store.read(name))
    assert _bag(again.standings) == kept_standings + fresh_standings

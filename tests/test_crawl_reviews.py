"""What a crawl would break, change and move, on the small invented competition."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from golden import SPECIES, extracts
from pages_render import render_crawl

from podium.operators.crawl_checks import crawl_defects
from podium.plans.crawl import crawl_event_changes, ingest_crawl, merge_base_tables, parsed_once, clean_crawl, refresh_leaderboard
from podium.plans.refresh import load_extracts

INDEX = "https://results.example/events/?page=1"


def detail(event_id: int) -> str:
    return f"https://results.example/events/{event_id}/"


def edited(crawl, url: str, old: str, new: str):
    """The crawl with the first place of a passage in one page replaced."""
    html = F.when(F.col("url") == url, F.array_join(F.split("html", old, 2), new)).otherwise(F.col("html"))
    return crawl.withColumn("html", html)


def defects(crawl) -> set[tuple]:
    return {tuple(r) for r in crawl_defects(parsed_once(crawl)).collect()}


# every case breaks one page of a faultless crawl, in a way made up for the test
CASES = {
    "missing": (lambda c: c.where(F.col("url") != detail(3)), {(detail(3), None, "missing")}),
    "table": (lambda c: edited(c, detail(3), "table standings", "standings"), {(detail(3), None, "page")}),
    "infobox": (lambda c: edited(c, detail(3), "infobox-text", "info"), {(detail(3), None, "page")}),
    "cells": (lambda c: edited(c, detail(3), "<td>p3</td>", ""), {(detail(3), 0, "row")}),
    "link": (lambda c: edited(c, INDEX, 'href="/4"', 'href="/4/"'), {(INDEX, 3, "row")}),
    "label": (lambda c: edited(c, detail(3), "VGC 2015", "VGC 1999"), {(detail(3), None, "ruleset")}),
    "placement": (lambda c: edited(c, detail(3), "<td>3</td>", "<td>DQ</td>"), {(detail(3), 1, "number")}),
    "count": (lambda c: edited(c, INDEX, "<td>64</td>", "<td>1,024</td>"), {(INDEX, 0, "number")}),
    "event twice": (lambda c: edited(c, INDEX, 'href="/2"', 'href="/1"'), {(INDEX, 0, "key"), (INDEX, 1, "key")}),
    "species twice": (lambda c: edited(c, "https://species.example/list/0", "#0152", "#0151"), {("https://species.example/list/0", None, "key")}),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_each_defect_is_listed_and_stops_the_ingest(spark, tmp_store, case):
    broken, want = CASES[case]
    crawl = broken(render_crawl(spark, extracts(spark)))
    assert defects(crawl) == want
    with pytest.raises(Exception):
        ingest_crawl(tmp_store, crawl)
    assert not tmp_store.exists("standings")


def test_a_failed_ingest_names_the_rows_that_share_a_key(spark, tmp_store):
    rows = [(3, "5", "p1", ["Arbo"]), (3, " 5", "p1", ["Arbo"])]
    with pytest.raises(Exception, match="events/3/ row 0, .*events/3/ row 1"):
        ingest_crawl(tmp_store, render_crawl(spark, extracts(spark, standings=rows)))


def test_standings_rows_that_share_a_key_are_all_listed(spark):
    rows = [(3, "5", "p1", ["Arbo"]), (3, " 5", "p1", ["Arbo", "Coro"]), (3, "5", "p1", ["Arbo"]), (3, "6", "p2", [])]
    crawl = render_crawl(spark, extracts(spark, standings=rows))
    assert defects(crawl) == {(detail(3), position, "key") for position in (0, 1, 3)}


def test_a_faultless_crawl_has_no_defects_and_is_ingested(spark, tmp_store):
    # counts and labels of an event without a ruleset are never read
    crawl = edited(render_crawl(spark, extracts(spark)), INDEX, "World Open</a></td><td>64", "World Open</a></td><td>many")
    assert defects(crawl) == set()
    assert ingest_crawl(tmp_store, crawl).standings.count() > 0


#: A later crawl: event 3 is corrected, event 8 is new, the others weren't visited.
LATER = dict(
    events=[(3, "US Nationals", "VGC 2015"), (8, "Lima Regional", "VGC 2016")],
    standings=[(3, "1", "p3", ["Brix"]), (3, "2", "p1", ["Arbo"]), (8, "1", "p1", ["Fen"])],
    species=[],
)


def test_changes_lead_from_the_stored_to_the_merged_standings(spark, tmp_store):
    stored = load_extracts(tmp_store, extracts(spark))
    crawl = render_crawl(spark, extracts(spark, **LATER)).withColumn("html", F.regexp_replace("html", "(?s)(p3</td>\\s*<td><span class=.flag. title=.)Chile", "$1Peru"))
    found = crawl_event_changes(stored.standings, crawl).collect()
    assert {tuple(r)[:5] for r in found} == {
        (3, 1, "p3", "Brix", "changed"), (3, 1, "p3", "Iron Elk", "removed"), (3, 3, "p1", "Arbo", "removed"),
        (3, 4, "p2", "Arbo", "removed"), (3, 2, "p1", "Arbo", "added"), (8, 1, "p1", "Fen", "added"),
    }
    rows = {(r.event_id, r.placement, r.player_name, r.pokemon_name): r.player_country for r in stored.standings.collect()}
    for r in found:
        key = tuple(r)[:4]
        if r.change == "removed":
            del rows[key]
        else:
            rows[key] = r.crawl_country
    merged = merge_base_tables(stored, clean_crawl(crawl)).standings.collect()
    assert rows == {(r.event_id, r.placement, r.player_name, r.pokemon_name): r.player_country for r in merged}


def test_a_crawl_of_unchanged_events_moves_no_species(spark, tmp_store):
    stored = load_extracts(tmp_store, extracts(spark))
    moves = refresh_leaderboard(tmp_store, stored, render_crawl(spark, extracts(spark))).collect()
    assert moves and all(r.rank_change == 0 and r.greatness_before == r.greatness_after for r in moves)

"""Usage statistics and data-quality reports of the hand-worked competition, row by row."""

from __future__ import annotations

from decimal import Decimal

import pytest
from golden import SPECIES, STANDINGS, extracts

from podium.config import AS_CODED
from podium.operators import analytics, clean, scoring
from podium.plans.refresh import clean_extracts


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def raw(spark):
    return extracts(spark)


@pytest.fixture(scope="module")
def tables(raw):
    return clean_extracts(raw)


@pytest.fixture(scope="module")
def entries(raw, tables):
    return analytics.entry_species(raw.event_standings, tables.tournaments, tables.catalog)


def test_usage_share_by_format(entries):
    assert _rows(analytics.species_usage_share_by_format(entries)) == [
        ("gen_6", 151, 4, 6, 4 / 6),
        ("gen_6", 152, 3, 6, 3 / 6),
        ("gen_6", 494, 1, 6, 1 / 6),
        ("gen_6", 906, 2, 6, 2 / 6),
        ("gen_7", 151, 1, 2, 0.5),
        ("gen_7", 152, 1, 2, 0.5),
        ("gen_7", 386, 1, 2, 0.5),
        ("gen_8", 386, 2, 2, 1.0),
        ("gen_9", 151, 1, 1, 1.0),
        ("gen_9", 152, 1, 1, 1.0),
        ("gen_9", 386, 1, 1, 1.0),
    ]


def test_entries_without_a_species_count_in_the_total(spark, tables):
    # made-up entries: an unknown species, no team, only blank members, and one player listed twice
    teams = [("a", ["Nobody"]), ("b", []), ("c", None), ("d", ["", ""]), ("e", ["Arbo"]), ("e", ["Brix", "Arbo", None])]
    raw = extracts(spark, standings=[(1, str(i + 1), player, team) for i, (player, team) in enumerate(teams)])
    entries = analytics.entry_species(raw.event_standings, tables.tournaments, tables.catalog)
    assert _rows(analytics.species_usage_share_by_format(entries)) == [("gen_6", 151, 1, 4, 0.25), ("gen_6", 152, 1, 4, 0.25)]


def test_top_species_share_a_rank(entries, tables):
    usage = analytics.species_usage_share_by_format(entries)
    assert _rows(analytics.top_species_per_format(usage, tables.catalog, 2)) == [
        ("gen_6", 1, 151, "Arbo", 4, 4 / 6),
        ("gen_6", 2, 152, "Brix", 3, 0.5),
        ("gen_7", 1, 151, "Arbo", 1, 0.5),
        ("gen_7", 1, 152, "Brix", 1, 0.5),
        ("gen_7", 1, 386, "Coro", 1, 0.5),
        ("gen_8", 1, 386, "Coro", 2, 1.0),
        ("gen_9", 1, 151, "Arbo", 1, 1.0),
        ("gen_9", 1, 152, "Brix", 1, 1.0),
        ("gen_9", 1, 386, "Coro", 1, 1.0),
    ]


def test_pairs_and_their_lift(entries):
    assert _rows(analytics.species_pair_cooccurrence(entries, min_together=1)) == [
        ("gen_6", 151, 152, 1, 0.5),
        ("gen_6", 151, 906, 1, 0.75),
        ("gen_6", 152, 494, 1, 2.0),
        ("gen_6", 152, 906, 1, 1.0),
        ("gen_7", 151, 386, 1, 2.0),
        ("gen_9", 151, 152, 1, 1.0),
        ("gen_9", 151, 386, 1, 1.0),
        ("gen_9", 152, 386, 1, 1.0),
    ]
    assert _rows(analytics.species_pair_cooccurrence(entries, min_together=2)) == []


def test_appearances_by_format(tables):
    assert _rows(analytics.species_appearances_by_format(tables.standings, tables.tournaments, tables.catalog)) == [
        (151, "gen_6", 4, 4),
        (151, "gen_7", 1, 1),
        (151, "gen_9", 1, 1),
        (152, "gen_6", 3, 2),
        (152, "gen_7", 1, 1),
        (152, "gen_9", 1, 1),
        (386, "gen_7", 1, 1),
        (386, "gen_8", 2, 2),
        (386, "gen_9", 1, 1),
        (494, "gen_6", 1, 0),
        (906, "gen_6", 2, 2),
    ]


def test_event_sizes_that_differ(spark):
    tournaments = spark.createDataFrame([(1, 2), (2, 2), (3, 1)], "event_id long, num_players int")
    standings = spark.createDataFrame([(1, "a"), (1, "b"), (1, "a"), (2, "a")], "event_id long, player_name string")
    assert _rows(analytics.event_size_mismatch(tournaments, standings)) == [(2, 2, 1), (3, 1, 0)]


def test_printed_winners_that_did_not_win(raw):
    assert _rows(analytics.winner_mismatch(raw.tournament_index, raw.event_standings)) == [
        (3, "p1", ["p3"]),
        (4, "p1", ["p2"]),
        (6, "p1", ["p3"]),
    ]


def test_names_with_no_species_and_with_several(raw, tables):
    scored, _ = scoring.scored_names_stepwise(tables.standings, tables.tournaments, AS_CODED)
    assert _rows(analytics.unmatched_team_names(scored, tables.catalog)) == [("Paldean Coro Breed", Decimal("3.30"), 1)]
    assert _rows(analytics.multi_species_names(clean.member_names(raw.event_standings), tables.catalog)) == [("Brix Coro", 2, [152, 386])]


def test_standings_of_events_left_out(spark):
    raw = extracts(spark, standings=[*STANDINGS, (8, "2", "p9", ["Arbo", "Brix"])])
    t = clean_extracts(raw)
    assert _rows(analytics.orphan_standings(t.standings, t.tournaments, raw.tournament_index)) == [(7, 1, 1, True), (8, 2, 0, False)]


def test_names_held_by_two_species(spark):
    species = [*SPECIES, (907, "Arbo", "Ice", None, "907.png")]
    assert _rows(analytics.catalog_duplicate_names(clean_extracts(extracts(spark, species=species)).catalog)) == [("Arbo", 2, [151, 907])]


def test_player_results(tables):
    assert _rows(analytics.player_results(tables.standings, tables.tournaments)) == [
        ("p1", 5, 4, 5, 1, 3),
        ("p2", 4, 1, 4, 1, 3),
        ("p3", 3, 2, 2, 1, 2),
    ]

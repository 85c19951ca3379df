"""Boundaries and failure modes of the cleaning, scoring and matching steps.

Every input here is made up for the test.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from podium import schemas
from podium.config import AS_CODED
from podium.functions.columns import generation_of, parse_int, placement_type_of, tier_of
from podium.operators import clean, matching, quality, scoring
from podium.plans.refresh import BaseTables


def _standings(spark, rows):
    return spark.createDataFrame(rows, schemas.EVENT_STANDINGS)


def test_tier_keywords_in_order(spark):
    names = ["International", "National World Cup", "Underworld Cup", None, "Worldwide", "Internationals", "Cup"]
    df = spark.createDataFrame([(n,) for n in names], "event_name string")
    got = [r[0] for r in df.select(tier_of("event_name", AS_CODED)).collect()]
    assert got == ["international", "world", "world", "other", "world", "international", "other"]


def test_placement_buckets(spark):
    values = [0, 1, 2, 3, 8, 9, None, -4]
    df = spark.createDataFrame([(v,) for v in values], "placement int")
    got = [r[0] for r in df.select(placement_type_of("placement", AS_CODED)).collect()]
    assert got == ["top8", "winner", "runner-up", "top8", "top8", "other", "other", "top8"]


def test_generation_bounds(spark):
    cases = []
    for gen, bound in enumerate(AS_CODED.generation_bounds, start=1):
        cases += [(bound, gen), (bound + 1, gen + 1)]
    cases.append((None, None))
    df = spark.createDataFrame([(c,) for c, _ in cases], "pokemon_id int")
    got = [r[0] for r in df.select(generation_of("pokemon_id", AS_CODED)).collect()]
    assert got == [g for _, g in cases]


def test_integer_text(spark):
    ok = [(" 12\n", 12), ("0025", 25), ("+7", 7), ("-3", -3)]
    bad = ["1st", "1,024", "1.0", "", " ", "99999999999"]
    df = spark.createDataFrame([(t,) for t, _ in ok] + [(t,) for t in bad], "t string")
    got = [r[0] for r in df.select(parse_int("t")).collect()]
    assert got == [v for _, v in ok] + [None] * len(bad)


def test_strict_placement_cast_names_the_value(spark):
    df = _standings(spark, [(1, "1st", "p", "X", ["Arbo"], 0)])
    with pytest.raises(PySparkException, match="1st"):
        clean.clean_standings(df).collect()


def test_conform_schema_lists_bad_values(spark):
    index = spark.createDataFrame(
        [(1, "d", "c", "n", " 12\n", "w"), (2, "d", "c", "n", "1,024", "w")], schemas.TOURNAMENT_INDEX
    )
    standings = _standings(spark, [(1, "0025", "p", "X", ["A"], 0), (1, "1.0", "q", "X", ["A"], 1)])
    got = sorted(tuple(r) for r in quality.conform_schema(index, standings).collect())
    assert got == [
        ("event_standings", "placement", 1, 1, "1.0"),
        ("tournament_index", "num_players", 2, None, "1,024"),
    ]


def test_empty_blank_and_space_teams(spark):
    df = _standings(spark, [(1, "1", "a", "X", [], 0), (1, "2", "b", "X", [""], 1), (1, "3", "c", "X", [" "], 2)])
    rows = clean.drop_blank_members(clean.explode_team(df)).collect()
    assert [(r.player, r.member, r.slot_pos) for r in rows] == [("a", None, None), ("c", " ", 0)]


def test_keep_first_takes_lowest_row_position(spark):
    df = _standings(
        spark,
        [(1, "1", "p", "Late", ["Arbo"], 5), (1, "1", "p", "Early", ["Arbo"], 2), (1, " 1", "p", "Other", ["Arbo"], 3)],
    )
    rows = clean.clean_standings_text(df).collect()
    got = sorted((r.placement, r.player_country) for r in rows)
    assert got == [(" 1", "Other"), ("1", "Early")]


def test_standings_dealt_by_event_join_as_others_do(spark):
    rows = [(1, str(i + 1), f"p{i}", "X", ["Arbo", "Arbo", ""], i) for i in range(40)]
    rows += [(1, "1", "p0", "Y", ["Arbo", "Pika"], 50), (2, "1", None, "X", [], 0), (9, "1", "orphan", "X", ["Arbo"], 0)]
    tournaments = spark.createDataFrame([(e, "d", "c", "World Cup", 8, "w", "gen_9") for e in (1, 2)], schemas.TOURNAMENTS)
    plain, dealt = (
        scoring.join_standings_tournaments(clean.clean_standings(df), tournaments)
        for df in (_standings(spark, rows), clean.dealt_by_event(_standings(spark, rows)))
    )
    assert dealt.columns == plain.columns and dealt.count() == 43
    assert sorted(map(repr, dealt.collect())) == sorted(map(repr, plain.collect()))


def test_placement_texts_that_collide_after_cast_violate_the_key(spark):
    df = _standings(spark, [(1, "1", "p", "X", ["Arbo"], 0), (1, "01", "p", "X", ["Arbo"], 1)])
    standings = clean.clean_standings(df)
    assert standings.count() == 2
    bad = quality.key_violations(standings, schemas.STANDINGS_KEY).collect()
    assert [(r.placement, r.n) for r in bad] == [(1, 2)]
    with pytest.raises(quality.ValidationError):
        quality.assert_keys({"standings": (standings, schemas.STANDINGS_KEY)})


def test_empty_team_is_reported_as_null_key(spark):
    df = _standings(spark, [(1, "1", "p", "X", [], 0)])
    bad = quality.key_violations(clean.clean_standings(df), schemas.STANDINGS_KEY).collect()
    assert len(bad) == 1 and bad[0].pokemon_name is None


@pytest.mark.parametrize("label", ["VGC 2019", "vgc 2014", " VGC 2014", None])
def test_unknown_ruleset_stops_the_job(spark, label):
    df = spark.createDataFrame([(1, label)], schemas.EVENT_RULESETS)
    with pytest.raises(PySparkException, match="unknown ruleset label"):
        clean.rulesets_to_formats(df).collect()


def test_blank_ruleset_drops_the_tournament_but_keeps_spaces(spark):
    index = spark.createDataFrame([(1, "d", "c", "n", "8", "w"), (2, "d", "c", "n", "8", "w")], schemas.TOURNAMENT_INDEX)
    rules = spark.createDataFrame([(1, ""), (2, " ")], schemas.EVENT_RULESETS)
    kept = clean.drop_blank_rulesets(clean.attach_ruleset(index, rules)).collect()
    assert [r.event_id for r in kept] == [2]


def test_missing_ruleset_row_names_the_event(spark):
    index = spark.createDataFrame([(41, "d", "c", "n", "8", "w")], schemas.TOURNAMENT_INDEX)
    rules = spark.createDataFrame([], schemas.EVENT_RULESETS)
    with pytest.raises(PySparkException, match="41"):
        clean.attach_ruleset(index, rules).collect()


def _catalog(spark, rows):
    return spark.createDataFrame([(i, n, "T", None, f"{i}.png") for i, n in rows], schemas.CATALOG)


def _pairs(spark, raw, catalog):
    names = spark.createDataFrame([(r,) for r in raw], "raw_name string")
    return sorted((r.raw_name, r.pokemon_id) for r in matching.affix_pairs(names, catalog).collect())


def test_affix_match_is_exact(spark):
    catalog = _catalog(spark, [(1, "Arbo"), (2, "Iron Elk"), (3, "Elk"), (4, "a_b")])
    raw = ["Arbok", "arbo", "Arbo-X", "A Arbo B", "Arbo Arbo", "Alolan Iron Elk", "x a1b", "Arbo ", "Elk Elk"]
    assert _pairs(spark, raw, catalog) == [
        ("Alolan Iron Elk", 2),
        ("Alolan Iron Elk", 3),
        ("Arbo ", 1),
        ("Arbo Arbo", 1),
        ("Elk Elk", 3),
    ]


def test_unmatched_names_keep_one_null_row(spark):
    catalog = _catalog(spark, [(1, "Arbo")])
    names = spark.createDataFrame([("Arbo",), ("Zed",), ("Zed",), (None,)], "raw_name string")
    got = sorted((r.raw_name, r.pokemon_id) for r in matching.affix_name_join(names, catalog).collect())
    assert got == [("Arbo", 1), ("Zed", None)]


def _base(spark, standings, events, catalog):
    tournaments = spark.createDataFrame(
        [(e, "d", "c", name, 8, "w", fmt) for e, name, fmt in events], schemas.TOURNAMENTS
    )
    st = spark.createDataFrame(standings, schemas.STANDINGS)
    return BaseTables(tournaments, st, catalog)


def test_catalog_order(spark):
    species = spark.createDataFrame([(3, "C", "T", None, "c"), (1, "A", "T", None, "a")], schemas.SPECIES)
    assert [r.pokemon_id for r in clean.clean_catalog(species).collect()] == [1, 3]


def test_member_names_check_placements(spark):
    good = _standings(spark, [(1, "1", "p", "X", ["Arbo", "", "Arbo", None], 0), (1, " 2", "q", "X", [], 1)])
    assert sorted(r.raw_name for r in clean.member_names(good).collect()) == ["Arbo"]
    bad = _standings(spark, [(1, "first", "p", "X", ["Arbo"], 0)])
    with pytest.raises(PySparkException, match="first"):
        clean.member_names(bad).collect()

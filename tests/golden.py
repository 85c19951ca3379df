"""A small hand-made competition whose leaderboard is worked out by hand.

All names, events and players are made up for the tests.
"""

from __future__ import annotations

from podium import schemas

SPECIES = [
    (151, "Arbo", "Grass", None, "151.png"),
    (152, "Brix", "Rock", "Fire", "152.png"),
    (386, "Coro", "Water", None, "386.png"),
    (494, "Fen", "Ice", None, "494.png"),
    (700, "Gale", "Wind", None, "700.png"),
    (905, "Dune", "Sand", None, "905.png"),
    (906, "Iron Elk", "Steel", None, "906.png"),
]

# event_id, event name, ruleset
EVENTS = [
    (1, "World Championships", "VGC 2014"),
    (2, "Europe International", "VGC 2017"),
    (3, "US Nationals", "VGC 2015"),
    (4, "Lille REGIONAL", "Scarlet & Violet - Regulation H"),
    (5, "Special Event", "VGC 2020"),
    (6, "Players Cup", "VGC 2022"),
    (7, "World Open", ""),
]

# event_id, placement, player, team
STANDINGS = [
    (1, "1", "p1", ["Arbo", "Brix", "Arbo", ""]),
    (1, "2", "p2", ["Alolan Arbo", "Iron Elk"]),
    (1, "9", "p3", ["Fen", "Brix"]),
    (2, "1", "p1", ["Arbo", "Coro Therian"]),
    (2, "8", "p2", ["Brix", "Paldean Coro Breed"]),
    (3, "1", "p3", ["Brix", "Iron Elk"]),
    (3, "3", "p1", ["Arbo"]),
    (3, "4", "p2", ["Arbo"]),
    (4, "1", "p2", ["Alolan Arbo", "Brix Coro"]),
    (5, "1", "p1", ["Coro"]),
    (6, "1", "p3", ["Coro"]),
    (7, "1", "p1", ["Dune"]),
]

# pokemon_id, name, score, gen, longevity, world, international, national, regional, other
RANKING_AS_CODED = [
    (151, "Arbo", "104.40", 1, 2, 1, 0, 1, 1, 0),
    (152, "Brix", "70.10", 2, 2, 1, 1, 0, 1, 0),
    (386, "Coro", "46.20", 3, 1, 0, 0, 1, 1, 2),
    (906, "Iron Elk", "37.40", 9, 1, 0, 1, 0, 0, 0),
    (905, "Dune", "7.00", 8, 0, 0, 0, 0, 0, 0),
]

RANKING_AS_DOCUMENTED = [
    (151, "Arbo", "123.60", 1, 2, 1, 1, 0, 1, 0),
    (152, "Brix", "87.40", 2, 2, 1, 0, 1, 1, 0),
    (386, "Coro", "61.60", 3, 1, 0, 1, 0, 1, 2),
    (906, "Iron Elk", "45.10", 9, 1, 0, 0, 1, 0, 0),
    (905, "Dune", "7.00", 8, 0, 0, 0, 0, 0, 0),
]

# raw name -> (score, longevity) under the coded weights
NAME_SCORES = {
    "Arbo": ("72.00", 2),
    "Alolan Arbo": ("32.40", 2),
    "Brix": ("62.40", 2),
    "Brix Coro": ("7.70", 1),
    "Coro": ("15.40", 1),
    "Coro Therian": ("23.10", 1),
    "Paldean Coro Breed": ("3.30", 1),
    "Iron Elk": ("37.40", 1),
    "Dune": ("7.00", 0),
}


def extracts(spark, species=SPECIES, events=EVENTS, standings=STANDINGS):
    from podium.sources.extracts import Extracts

    index = [(e, "1 Aug 14", "Peru", name, "64", "p1") for e, name, _ in events]
    rulesets = [(e, r) for e, _, r in events]
    rows = []
    pos: dict[int, int] = {}
    for e, placement, player, team in standings:
        rows.append((e, placement, player, "Chile", team, pos.get(e, 0)))
        pos[e] = pos.get(e, 0) + 1
    return Extracts(
        tournament_index=spark.createDataFrame(index, schemas.TOURNAMENT_INDEX),
        event_rulesets=spark.createDataFrame(rulesets, schemas.EVENT_RULESETS),
        event_standings=spark.createDataFrame(rows, schemas.EVENT_STANDINGS),
        species=spark.createDataFrame(species, schemas.SPECIES),
    )

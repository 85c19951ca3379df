"""The yearly ranking on an invented competition over three years, worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from golden import SPECIES
from podium import schemas
from podium.operators.clean import clean_catalog
from podium.operators.history import event_year, leaderboard_history

# event_id, date, name, format; event 4 has no ruleset, event 5 no readable date
EVENTS = [
    (1, "7 Mar 16", "World Open", "gen_6"),
    (2, " 30 DEC 16\n", "City Cup", "gen_6"),
    (3, "01 jan 18", "City Cup", "gen_7"),
    (4, "2 Feb 18", "World Blank", None),
    (5, "sometime", "World Lost", "gen_7"),
]

STANDINGS = [
    (1, 1, "p1", "Arbo"), (1, 9, "p2", "Brix"),
    (2, 2, "p1", "Arbo"), (2, 1, "p2", "Brix"),
    (3, 8, "p1", "Alolan Arbo"), (3, 1, "p1", "Arbo"),
    (4, 1, "p3", "Brix"), (5, 1, "p3", "Fen"), (6, 1, "p3", "Fen"),
]

# Arbo in 2016: (5 x 7 + 4) x 1.1 = 42.9, and as much in 2017. In 2018 it has two formats and
# 7 more points, (39 + 7) x 1.2 = 55.2, and Alolan Arbo adds 1 x 1.1. Brix: 7 x 1.1, then 7 more
# points of the event without a ruleset, whose tier is unknown, too.
WANT = [
    (2016, 151, 1, "42.90", 1), (2016, 152, 2, "7.70", 1),
    (2017, 151, 1, "42.90", 1), (2017, 152, 2, "7.70", 1),
    (2018, 151, 1, "56.30", 2), (2018, 152, 2, "15.40", 1),
]


def test_three_years(spark):
    index = [(e, date, "", name, "8", "p1") for e, date, name, _ in EVENTS]
    tournaments = [(e, date, "", name, 8, "p1", fmt) for e, date, name, fmt in EVENTS if fmt]
    standings = [(e, placement, player, "Peru", name) for e, placement, player, name in STANDINGS]
    found = leaderboard_history(
        spark.createDataFrame(standings, schemas.STANDINGS),
        spark.createDataFrame(tournaments, schemas.TOURNAMENTS),
        clean_catalog(spark.createDataFrame(SPECIES, schemas.SPECIES)),
        spark.createDataFrame(index, schemas.TOURNAMENT_INDEX),
    )
    assert sorted(map(tuple, found.collect())) == [(y, i, place, Decimal(score), n) for y, i, place, score, n in WANT]


@pytest.mark.parametrize(
    ("text", "year"),
    [("7 Mar 16", 2016), ("\t07 MAR 16 ", 2016), ("29 Feb 16", 2016), ("30 Feb 16", None), ("7 March 16", None), ("7 Mar 2016", None), ("Mar 16", None), ("", None), (None, None), ("7  Mar 16", None), ("0 Mar 16", None)],
)
def test_dates(spark, text, year):
    assert spark.createDataFrame([(text,)], "event_date string").select(event_year()).first()[0] == year

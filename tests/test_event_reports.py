"""Duplicate events, name repairs, standings history and species strength against plain Python."""

from __future__ import annotations

import datetime as dt
import random
import unicodedata
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from golden import extracts
from pages_render import FETCHED, render_crawl

from podium import schemas
from podium.operators.duplicates import duplicate_events
from podium.operators.repairs import team_name_repairs
from podium.operators.strength import minimised, species_strength
from podium.plans.crawl import standings_history


def test_duplicate_events_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    events = {}
    for event_id in range(1, 60):
        copied = rng.choice(list(events)) if events and rng.random() < 0.5 else None
        size = rng.choice([1, 2, 5, 12, 40])
        results = set(events[copied]) if copied else {(rng.randint(1, 9), f"p{rng.randint(1, 30)}") for _ in range(size)}
        for _ in range(rng.choice([0, 0, 1, 3])):
            results.discard(rng.choice(sorted(results)))
            results.add((rng.randint(1, 9), f"p{rng.randint(1, 99)}"))
        events[event_id] = results
    rows = [(e, rng.choice([f"{place}", f" {place}", f"0{place}"]), player, "", [], 0) for e, results in events.items() for place, player in results for _ in range(rng.randint(1, 2))]
    want = {}
    for a, b in combinations(events, 2):
        shared = len(events[a] & events[b])
        if shared * 10 >= 8 * len(events[a] | events[b]):
            want[a, b] = (shared, pytest.approx(shared / len(events[a] | events[b])))
    found = duplicate_events(spark.createDataFrame(rows, schemas.EVENT_STANDINGS)).collect()
    assert len(want) > 10 and {tuple(r)[:2]: tuple(r)[2:] for r in found} == want


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2])
def test_repairs_equal_a_comparison_of_all_pairs(spark, most):
    catalog = [(1, "Arbo"), (2, "Arbó"), (3, "Iron Elk"), (4, "Zu"), (5, "Zø"), (6, "Brix\n"), (7, None), (8, "Ünder Fox")]
    names = ["coastal arbó", "Arb", "xArbo", "Iron  Elc", "Iron Elk Storm", "elk", "Z", "zz top", "Brix", "nothing near", "", "under fx", "UNDER\tFOX", "old iron elks"]
    species = spark.createDataFrame([(i, name, "", None, "") for i, name in catalog], schemas.CATALOG)
    unmatched = spark.createDataFrame([(name, 1) for name in names], "pokemon_name string, greatness_metric int")

    def plain(name: str) -> str:
        return " ".join("".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.combining(c)).lower().split())

    want = set()
    for name in names:
        words = plain(name).split(" ")
        parts = {" ".join(words[:i]) for i in range(1, len(words) + 1)} | {" ".join(words[i:]) for i in range(len(words))}
        near = {(min(edits(part, plain(own)) for part in parts), i, own) for i, own in catalog if own}
        least = min(near)[0]
        want |= {(name, i, own, n) for n, i, own in near if n == least} if least <= most else {(name, None, None, None)}
    assert {tuple(r)[:4] for r in team_name_repairs(unmatched, species, most).collect()} == want


def test_history_of_two_events(spark, tmp_store):
    """The corrections are made up for the test."""

    def crawl(day: int, standings, status: int = 200):
        pages = render_crawl(spark, extracts(spark, events=[(e, "Open", "VGC 2016") for e in {s[0] for s in standings}], standings=standings))
        return pages.withColumns({"fetched_at": F.lit(FETCHED + dt.timedelta(days=day)), "status": F.lit(status)})

    stored = extracts(spark, standings=[(1, "1", "Ann", ["Arbo"]), (1, "2", "Bob", ["Brix"]), (3, "1", "Cy", ["Fen"])]).event_standings
    first = crawl(1, [(1, "1", "Ann", ["Arbo"])]).unionByName(crawl(2, [(1, "1", "Ann", ["Arbo"]), (1, "2", "Bob", ["Brix"])]))
    moved = crawl(3, [(1, "1", "Ann", ["Arbo"]), (2, "1", "Dee", ["Coro"])]).withColumn("html", F.regexp_replace("html", "Chile", "Peru"))
    found = standings_history(tmp_store, stored, first.unionByName(first), moved.unionByName(crawl(4, [(1, "9", "Eve", ["Arbo"])], status=500)))
    day = lambda n: FETCHED + dt.timedelta(days=n)
    want = {
        (1, 1, "Ann", "Arbo", "Chile", None, day(3)), (1, 1, "Ann", "Arbo", "Peru", day(3), None),
        (1, 2, "Bob", "Brix", "Chile", None, day(1)), (1, 2, "Bob", "Brix", "Chile", day(2), day(3)),
        (2, 1, "Dee", "Coro", "Peru", day(3), None), (3, 1, "Cy", "Fen", "Chile", None, None),
    }
    assert {tuple(r) for r in found.collect()} == want
    with pytest.raises(Exception, match="DQ"):
        standings_history(tmp_store, stored, crawl(5, [(1, "DQ", "Ann", ["Arbo"])]))
    assert tmp_store.read("history").count() == len(want)


def test_strengths_equal_a_dense_newton_fit(spark):
    rng = random.Random(1)
    rows = []
    for event_id in range(30):
        fmt = f"gen_{event_id % 2}"
        for place in range(1, 25):
            strong = place <= 8
            ids = sorted({rng.randint(1, 4) if strong and rng.random() < 0.4 else rng.randint(1, 12) for _ in range(rng.randint(0, 4))})
            rows.append((fmt, event_id, ids, place))
    rows += [("gen_0", 99, [50], 1), ("gen_0", 98, [51], 20)]
    found = species_strength(spark.createDataFrame(rows, "format string, event_id long, ids array<int>, placement int")).collect()
    assert {r.pokemon_id for r in found} == set(range(1, 13))
    for fmt in ("gen_0", "gen_1"):
        own = [(ids, place <= 8) for f, e, ids, place in rows if f == fmt and e < 90]
        x, y = np.array([[i in ids for i in range(1, 13)] for ids, _ in own], float), np.array([won for _, won in own], float)
        b = np.zeros(12)
        for _ in range(30):
            p = 1 / (1 + np.exp(-(np.log(8 / 16) + x @ b)))
            b -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(12), x.T @ (p - y) + b)
        ratios = {r.pokemon_id: r.odds_ratio for r in found if r.format == fmt}
        assert [ratios[i] for i in range(1, 13)] == pytest.approx(np.exp(b), rel=1e-3)
        assert {r.pokemon_id: r.entries for r in found if r.format == fmt} == dict(enumerate(x.sum(axis=0), 1))


def test_a_fit_that_does_not_converge_fails():
    with pytest.raises(ArithmeticError, match="did not converge"):
        minimised(lambda b: (0.0, np.ones(2), np.zeros(2)), 2, passes=0)


def test_a_pass_of_the_fit_reads_lots_of_entries(spark, monkeypatch):
    frame, read = type(spark.range(1)), []
    given = frame.mapInArrow
    monkeypatch.setattr(frame, "mapInArrow", lambda self, *a, **b: read.append(self) or given(self, *a, **b))
    rows = [("VGC 2022", event, [event % 3, 3 + player % 2], player) for event in range(9) for player in range(1, 17)]
    species_strength(spark.createDataFrame(rows, "format string, event_id long, ids array<int>, placement int"))
    assert read[-1].count() < len(rows) / 2

"""Approximate statistics stay within their stated error of the exact values."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from podium.operators import analytics
from podium.plans.refresh import clean_extracts
from podium.sources.extracts import read_extracts


def test_distinct_players_within_five_percent(spark, data_dir):
    t = clean_extracts(read_extracts(spark, str(data_dir / "sf0.01")))
    approx = {r.pokemon_id: (r.players, r.rows) for r in analytics.approx_distinct_players_by_species(t.standings, t.catalog).collect()}
    rows = t.standings.where(F.col("pokemon_name").isNotNull())
    pairs = analytics.name_pairs(rows, t.catalog)
    exact = {
        r.pokemon_id: (r.players, r.rows)
        for r in rows.join(pairs, rows["pokemon_name"] == pairs["raw_name"])
        .groupBy("pokemon_id")
        .agg(F.count_distinct("player_name").alias("players"), F.count(F.lit(1)).alias("rows"))
        .collect()
    }
    assert approx.keys() == exact.keys()
    for pid, (players, n) in exact.items():
        assert approx[pid][1] == n
        assert abs(approx[pid][0] - players) <= 0.05 * players


def test_event_size_quantiles_are_actual_values_near_the_rank(spark, data_dir):
    t = clean_extracts(read_extracts(spark, str(data_dir / "sf0.01")))
    groups: dict = {}
    for r in (
        t.tournaments.select(analytics.tier_of("event_name", analytics.AS_CODED).alias("event_type"), "format", "num_players")
        .collect()
    ):
        groups.setdefault((r.event_type, r.format), []).append(r.num_players)
    for r in analytics.approx_event_size_quantiles(t.tournaments).collect():
        values = sorted(groups[(r.event_type, r.format)])
        assert r.events == len(values) and r.p50 <= r.p90
        slack = max(1, math.ceil(0.01 * len(values)))
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * len(values))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= slack

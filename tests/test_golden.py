"""The leaderboard of a small hand-worked competition, under both presets."""

from __future__ import annotations

from decimal import Decimal

import pytest
from golden import NAME_SCORES, RANKING_AS_CODED, RANKING_AS_DOCUMENTED, extracts

from podium.config import AS_CODED, AS_DOCUMENTED
from podium.operators import scoring
from podium.plans.refresh import clean_extracts


def _expected(rows):
    return [
        (pid, name, Decimal(score), gen, lon, w, i, n, r, o)
        for pid, name, score, gen, lon, w, i, n, r, o in rows
    ]


def _got(df):
    return [
        (
            r.pokemon_id,
            r.pokemon_name,
            r.greatness_metric,
            r.gen,
            r.longevity,
            r.times_won_world,
            r.times_won_international,
            r.times_won_national,
            r.times_won_regional,
            r.times_won_other,
        )
        for r in df.collect()
    ]


@pytest.mark.parametrize("cfg,expected", [(AS_CODED, RANKING_AS_CODED), (AS_DOCUMENTED, RANKING_AS_DOCUMENTED)])
def test_stepwise_leaderboard_matches_hand_worked_ranking(spark, cfg, expected):
    t = clean_extracts(extracts(spark), cfg)
    assert _got(scoring.leaderboard_stepwise(t.standings, t.tournaments, t.catalog, cfg)) == _expected(expected)


def test_scores_per_raw_name(spark):
    t = clean_extracts(extracts(spark))
    scored, _ = scoring.scored_names_stepwise(t.standings, t.tournaments, AS_CODED)
    got = {r.pokemon_name: (str(r.greatness_metric), r.longevity) for r in scored.collect()}
    assert got == NAME_SCORES


def test_standings_row_counts(spark):
    x = extracts(spark)
    from podium.operators import clean

    members = clean.explode_team(x.event_standings)
    assert members.count() == 21
    assert clean.clean_standings(x.event_standings).count() == 19

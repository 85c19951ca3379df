"""The formats behind a species' longevity, on an invented competition and against the leaderboard."""

from __future__ import annotations

from podium.operators.analytics import species_longevity_by_format
from podium.plans import jobs


def test_only_the_best_names_formats_count(spark):
    standings = spark.createDataFrame(
        [(1, 1, "Fox"), (2, 8, "Fox"), (3, 2, "Fox Storm"), (2, 9, "Owl"), (9, 1, "Elk")], "event_id long, placement int, pokemon_name string"
    )
    tournaments = spark.createDataFrame([(1, "gen_4"), (2, "gen_5"), (3, "gen_6")], "event_id long, format string")
    catalog = spark.createDataFrame([(1, "Fox"), (2, "Owl"), (3, "Elk")], "pokemon_id int, pokemon_name string")
    rows = species_longevity_by_format(standings, tournaments, catalog).collect()
    assert len(rows) == 12  # the owl never reached a top 8
    assert {r.format for r in rows if r.pokemon_id == 1 and r.reached_top8} == {"gen_4", "gen_5", "gen_6"}
    assert {r.format for r in rows if r.pokemon_id == 1 and r.counted} == {"gen_4", "gen_5"}
    assert {r.longevity_name for r in rows if r.pokemon_id == 1} == {"Fox"}
    assert not any(r.reached_top8 or r.counted for r in rows if r.pokemon_id == 3)


def test_counted_formats_add_up_to_the_ranked_longevity(spark, data_dir, tmp_store):
    folder = str(data_dir / "sf0.001")
    counted: dict[int, int] = {}
    for r in jobs.species_longevity_by_format(spark, folder).collect():
        counted[r.pokemon_id] = counted.get(r.pokemon_id, 0) + r.counted
        assert r.reached_top8 or not r.counted
    assert counted == {r.pokemon_id: r.longevity for r in jobs.species_leaderboard(spark, folder, tmp_store).collect()}

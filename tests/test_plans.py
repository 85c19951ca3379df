"""Shape of the physical plans: equi-joins only, no Python in the scoring, pruned scans."""

from __future__ import annotations

import contextlib
import io

from golden import extracts

from podium.operators import analytics, repairs, scoring
from podium.plans import jobs
from podium.sources.extracts import read_extracts


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_scans_read_only_needed_columns(spark, data_dir):
    x = read_extracts(spark, str(data_dir / "sf0.001"))
    plan = _plan(x.tournament_index.select("event_id", "event_name").where("event_id > 5"))
    assert "ReadSchema: struct<event_id:bigint,event_name:string>" in plan
    assert "GreaterThan(event_id,5)" in plan


def test_appearances_are_read_once(spark):
    joined = spark.range(9).selectExpr("string(id) pokemon_name", "'top8' placement_type", "'other' event_type", "'VGC 2022' format")
    assert _plan(scoring.appearance_counts(joined)).count("Range") == _plan(joined).count("Range")


def test_names_are_not_computed_again_where_they_are_read_twice(spark):
    scored = spark.range(9).selectExpr("string(id) pokemon_name", "decimal(1) greatness_metric", "1L longevity")
    wins = spark.range(9).selectExpr("string(id) pokemon_name", *[f"1L {column}" for column in scoring.WIN_COLUMNS])
    catalog = spark.createDataFrame([(1, "Arbo", "Bug", None)], "pokemon_id int, pokemon_name string, type_1 string, type_2 string")
    for found in (
        scoring.score_by_species(scored, catalog),
        scoring.wins_by_species(wins, catalog),
        analytics.unmatched_team_names(scored, catalog),
        repairs.team_name_repairs(scored, catalog),
    ):
        assert "Range" not in _plan(found)


def test_longevity_is_joined_by_its_real_size(spark):
    joined = spark.range(10**8).selectExpr(
        "id event_id", "1 placement", "'p' player_name", "string(id) pokemon_name", "'top8' placement_type", "'other' event_type", "'VGC 2022' format"
    )
    # few names, from rows whose size the planner can only guess to be large
    longevity = spark.range(3 * 10**6).selectExpr("string(id % 9) pokemon_name", "1L longevity").distinct()
    assert "BroadcastHashJoin" in _plan(scoring.attach_longevity(joined, longevity))


def test_both_presets_rank_from_one_count(spark, tmp_path):
    for name, df in vars(extracts(spark)).items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert "event_standings" not in _plan(jobs.leaderboard_preset_diff(spark, str(tmp_path)))


def test_standings_are_exchanged_before_their_teams_are_exploded(spark, tmp_path):
    for name, df in vars(extracts(spark)).items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more tournaments than can be broadcast
    try:
        tree = _plan(jobs.join_standings_tournaments(spark, str(tmp_path))).split("\n\n")[0].splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    exploded = next(i for i, line in enumerate(tree) if "Generate" in line)
    assert not any("Exchange" in line for line in tree[:exploded])
    assert any("Exchange" in line for line in tree[exploded:])


def test_exploded_members_are_not_sorted_to_join_their_tournaments(spark, tmp_path):
    for name, df in vars(extracts(spark)).items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more tournaments than can be broadcast
    try:
        tree = _plan(jobs.join_standings_tournaments(spark, str(tmp_path))).split("\n\n")[0].splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    exploded = next(i for i, line in enumerate(tree) if "Generate" in line)
    assert not any("Sort" in line for line in tree[:exploded])

"""Inputs that must stop a job, or must not, on a small invented competition."""

from __future__ import annotations

import dataclasses
import re

import pytest
from pyspark.sql import functions as F

from golden import extracts
from pages_render import render_crawl

from podium.operators.quality import ValidationError
from podium.plans import jobs

INDEX = "event_id long, event_date string, event_country string, event_name string, num_players string, winner string"
STANDINGS = "event_id long, placement string, player string, country string, team array<string>, row_pos int"
SPECIES = "pokemon_id int, name string, type_1 string, type_2 string, img_url string"


@pytest.fixture()
def folder(spark, tmp_path):
    def write(**changed):
        tables = {
            "tournament_index": ([(1, "1 Jan 20", "", "Open", "2", "Ann")], INDEX),
            "event_rulesets": ([(1, "VGC 2016")], "event_id long, ruleset string"),
            "event_standings": ([(1, "1", "Ann", "", ["Fox"], 0)], STANDINGS),
            "species": ([(1, "Fox", "fire", None, "x")], SPECIES),
        }
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(changed.get(name, rows), schema).write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write


def test_repeated_events_stop_the_job(spark, folder):
    event = (1, "1 Jan 20", "", "Open", "2", "Ann")
    with pytest.raises(ValidationError, match="tournaments"):
        jobs.clean_tournaments(spark, folder(tournament_index=[event, event]))


@pytest.mark.parametrize("ids", [(1, 1), (1, None)])
def test_repeated_or_missing_species_numbers_stop_the_job(spark, folder, ids):
    with pytest.raises(ValidationError, match="catalog"):
        jobs.clean_catalog(spark, folder(species=[(i, f"Fox {n}", "fire", None, "x") for n, i in enumerate(ids)]))


@pytest.mark.parametrize("job", [jobs.event_size_mismatch, jobs.orphan_standings])
def test_unknown_ruleset_labels_stop_reports_that_do_not_show_them(spark, folder, job):
    with pytest.raises(Exception, match="Unheard Of"):
        job(spark, folder(event_rulesets=[(1, "Unheard Of")])).collect()


@pytest.mark.parametrize("job", [jobs.join_standings_tournaments, jobs.orphan_standings, jobs.species_longevity_by_format, jobs.drop_unscored, jobs.species_usage_share_by_format])
def test_bad_player_counts_stop_jobs_that_do_not_show_them(spark, folder, job):
    with pytest.raises(Exception, match="1,024"):
        job(spark, folder(tournament_index=[(1, "1 Jan 20", "", "Open", "1,024", "Ann")])).collect()


@pytest.mark.parametrize("job", [jobs.event_size_mismatch, jobs.approx_distinct_players_by_species])
def test_bad_placements_stop_jobs_that_do_not_show_them(spark, folder, job):
    with pytest.raises(Exception, match="DQ"):
        job(spark, folder(event_standings=[(1, "DQ", "Ann", "", ["Fox"], 0)])).collect()


def test_player_counts_are_read_only_where_a_ruleset_is_named(spark, folder):
    event = (1, "1 Jan 20", "", "Open", "1,024", "Ann")
    path = folder(tournament_index=[event], event_rulesets=[(1, "")], event_standings=[(1, "1", "Ann", "", ["Fox"], 0), (1, "DQ", "Bob", "", [""], 1)])
    assert jobs.clean_tournaments(spark, path).collect() == []
    assert [r.event_id for r in jobs.orphan_standings(spark, path).collect()] == [1]
    assert jobs.approx_distinct_players_by_species(spark, path).count() == 1


def test_placement_is_read_only_where_a_member_remains(spark, folder, tmp_store):
    rows = [(1, "1", "Ann", "", ["Fox"], 0), (1, "DQ", "Bob", "", ["", ""], 1)]
    path = folder(event_standings=rows)
    assert jobs.load_extracts(spark, path, tmp_store).count() == 1
    assert jobs.affix_name_join(spark, path).count() == 1


@pytest.mark.parametrize(
    ("event", "placement", "players", "message"),
    [
        ((7, "Lima Open", "VGC 2016"), "DQ", None, "placement: not an integer: 'DQ' in https://results.example/events/7/ row 0"),
        ((7, "Lima Open", "Unheard Of"), "1", None, "ruleset label: 'Unheard Of' in https://results.example/events/7/"),
        ((7, "Lima Open", "VGC 2016"), "1", "many", "num_players: not an integer: 'many' in https://results.example/events/?page=1 row 0"),
    ],
)
def test_a_failed_crawl_names_the_page(spark, tmp_path, tmp_store, event, placement, players, message):
    """The pages are made up for the test."""
    tables = extracts(spark, events=[event], standings=[(7, placement, "Ann", ["Coro"])])
    if players:
        tables = dataclasses.replace(tables, tournament_index=tables.tournament_index.withColumn("num_players", F.lit(players)))
    render_crawl(spark, tables).write.parquet(str(tmp_path / "crawl_pages.parquet"))
    with pytest.raises(Exception, match=re.escape(message)):
        jobs.ingest_crawl(spark, str(tmp_path), tmp_store)
    assert not tmp_store.exists("standings")

"""Every job with a plain SQL statement returns exactly that statement's rows.

The statements run in DuckDB over the same input files, so they check the
Spark plans (word-run matching, map-side de-duplication, fused scoring)
against a direct formulation.
"""

from __future__ import annotations

import decimal
from collections import Counter

import duckdb
import pytest

from podium.plans import jobs
from podium.plans import reference_sql as sql

TABLES = ["species", "tournament_index", "event_rulesets", "event_standings", "crawl_pages"]

CASES = {
    "explode_team": (jobs.explode_team, sql.EXPLODE_TEAM),
    "drop_blank_members": (jobs.drop_blank_members, sql.DROP_BLANK_MEMBERS),
    "select_rename": (jobs.select_rename, sql.SELECT_RENAME),
    "dedupe_keep_first": (jobs.dedupe_keep_first, sql.DEDUPE_KEEP_FIRST),
    "attach_ruleset": (jobs.attach_ruleset, sql.ATTACH_RULESET),
    "drop_blank_rulesets": (jobs.drop_blank_rulesets, sql.DROP_BLANK_RULESETS),
    "map_ruleset": (jobs.map_ruleset, sql.MAP_RULESET),
    "event_urls": (jobs.event_urls, sql.EVENT_URLS),
    "clean_tournaments": (jobs.clean_tournaments, sql.CLEAN_TOURNAMENTS),
    "clean_catalog": (jobs.clean_catalog, sql.CLEAN_CATALOG),
    "conform_schema": (jobs.conform_schema, sql.CONFORM_SCHEMA),
    "key_violations": (jobs.key_violations, sql.KEY_VIOLATIONS),
    "load_extracts": (jobs.load_extracts, sql.STANDINGS_TABLE),
    "classify_tier": (jobs.classify_tier, sql.CLASSIFY_TIER),
    "bucket_placement": (jobs.bucket_placement, sql.BUCKET_PLACEMENT),
    "join_standings_tournaments": (jobs.join_standings_tournaments, sql.JOIN_STANDINGS_TOURNAMENTS),
    "appearance_counts": (jobs.appearance_counts, sql.APPEARANCE_COUNTS),
    "drop_unscored": (jobs.drop_unscored, sql.DROP_UNSCORED),
    "affix_name_join": (jobs.affix_name_join, sql.AFFIX_NAME_JOIN),
    "wins_by_tier": (jobs.wins_by_tier, sql.WINS_BY_TIER),
    "bucket_generation": (jobs.bucket_generation, sql.BUCKET_GENERATION),
    "species_leaderboard": (jobs.species_leaderboard, sql.SPECIES_RANKING),
    "species_leaderboard_documented": (jobs.species_leaderboard_documented, sql.SPECIES_RANKING_DOCUMENTED),
    "species_usage_share_by_format": (jobs.species_usage_share_by_format, sql.SPECIES_USAGE_SHARE_BY_FORMAT),
    "top_species_per_format": (jobs.top_species_per_format, sql.TOP_SPECIES_PER_FORMAT),
    "species_pair_cooccurrence": (jobs.species_pair_cooccurrence, sql.SPECIES_PAIR_COOCCURRENCE),
    "event_size_mismatch": (jobs.event_size_mismatch, sql.EVENT_SIZE_MISMATCH),
    "winner_mismatch": (jobs.winner_mismatch, sql.WINNER_MISMATCH),
    "unmatched_team_names": (jobs.unmatched_team_names, sql.UNMATCHED_TEAM_NAMES),
    "multi_species_names": (jobs.multi_species_names, sql.MULTI_SPECIES_NAMES),
    "orphan_standings": (jobs.orphan_standings, sql.ORPHAN_STANDINGS),
    "catalog_duplicate_names": (jobs.catalog_duplicate_names, sql.CATALOG_DUPLICATE_NAMES),
    "species_credit_breakdown": (jobs.species_credit_breakdown, sql.SPECIES_CREDIT_BREAKDOWN),
    "species_appearances_by_format": (jobs.species_appearances_by_format, sql.SPECIES_APPEARANCES_BY_FORMAT),
    "leaderboard_preset_diff": (jobs.leaderboard_preset_diff, sql.LEADERBOARD_PRESET_DIFF),
    "page_scan": (jobs.page_scan, sql.PAGE_SCAN),
    "pages_to_refetch": (jobs.pages_to_refetch, sql.PAGES_TO_REFETCH),
    "id_from_url": (jobs.id_from_url, sql.ID_FROM_URL),
    "player_results": (jobs.player_results, sql.PLAYER_RESULTS),
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.01"))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _rows(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_dir):
    path = data_dir / request.param
    if not path.exists():
        pytest.skip(f"{path} is missing")
    return str(path)


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_statement(spark, folder, duck, name):
    job, statement = CASES[name]
    got = _rows(job(spark, folder).collect())
    want = _rows(duck.sql(statement).fetchall())
    assert got == want


def test_leaderboard_order(spark, folder):
    rows = jobs.species_leaderboard(spark, folder).collect()
    keys = [(-r.greatness_metric, r.pokemon_id) for r in rows]
    assert keys == sorted(keys)

"""Runnable jobs: each takes a Spark session and the folder holding the input tables.

These are the entry points a scheduler calls. Every job reads whole tables
from ``base_dir`` (``<base_dir>/<table>.parquet``) and returns a DataFrame;
jobs that maintain stored tables write them to ``store`` (by default
``podium.sinks.store.default_store``) before returning.
"""

from __future__ import annotations

import hashlib
import itertools
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium import schemas
from podium.config import AS_CODED, AS_DOCUMENTED, ScoringConfig, preset
from podium.operators import analytics, clean, crawl_checks, duplicates, history, quality, repairs, scoring, strength
from podium.operators import matching
from podium.plans import crawl
from podium.plans import leaderboard as fused
from podium.plans.refresh import (
    BASE_KEYS,
    BaseTables,
    clean_extracts,
    load_extracts as refresh_from_extracts,
    materialise,
    publish,
    tables_to_load,
)
from podium.sinks.store import JdbcStore, ParquetStore, TableStore, computed_once, default_store
from podium.sources import pages
from podium.sources.extracts import read_extracts, table_path
from podium.streaming import crawl_stream


def _store(spark: SparkSession, store: TableStore | None, job: str) -> TableStore:
    """The caller's store, else a default store of the job's own, so jobs never share tables by accident."""
    return store if store is not None else default_store(spark, job)


def _clean(spark: SparkSession, base_dir: str, cfg: ScoringConfig = AS_CODED) -> BaseTables:
    return clean_extracts(read_extracts(spark, base_dir), cfg)


# --- cleaning steps -------------------------------------------------------------


def explode_team(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean.explode_team(read_extracts(spark, base_dir).event_standings)


def drop_blank_members(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean.drop_blank_members(explode_team(spark, base_dir))


def select_rename(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean.select_rename(drop_blank_members(spark, base_dir))


def dedupe_keep_first(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean.dedupe_keep_first(drop_blank_members(spark, base_dir))


def attach_ruleset(spark: SparkSession, base_dir: str) -> DataFrame:
    x = read_extracts(spark, base_dir)
    return clean.attach_ruleset(x.tournament_index, x.event_rulesets)


def drop_blank_rulesets(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean.drop_blank_rulesets(attach_ruleset(spark, base_dir))


def map_ruleset(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean.rulesets_to_formats(read_extracts(spark, base_dir).event_rulesets)


def event_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean.event_urls(read_extracts(spark, base_dir).tournament_index)


def clean_tournaments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean tournaments; a NULL or repeated event_id stops the job."""
    tournaments = _clean(spark, base_dir).tournaments
    quality.assert_keys({"tournaments": (tournaments, schemas.TOURNAMENTS_KEY)})
    return tournaments


def clean_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean catalog; a NULL or repeated pokemon_id stops the job."""
    catalog = _clean(spark, base_dir).catalog
    quality.assert_keys({"catalog": (catalog, schemas.CATALOG_KEY)})
    return catalog


def sort_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_catalog(spark, base_dir).orderBy("pokemon_id")


def conform_schema(spark: SparkSession, base_dir: str) -> DataFrame:
    x = read_extracts(spark, base_dir)
    return quality.conform_schema(x.tournament_index, x.event_standings)


def key_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.key_violations(_clean(spark, base_dir).standings, schemas.STANDINGS_KEY)


# --- stored tables ------------------------------------------------------------------


def load_extracts(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Validated full refresh of tournaments, standings and catalog; returns standings."""
    return refresh_from_extracts(_store(spark, store, "load_extracts"), read_extracts(spark, base_dir)).standings


def full_refresh(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Two refreshes in a row; returns the tournaments table read back after the second."""
    target = _store(spark, store, "full_refresh")
    refresh_from_extracts(target, read_extracts(spark, base_dir))
    return refresh_from_extracts(target, read_extracts(spark, base_dir)).tournaments


def table_append(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Append the clean tournaments twice, by column name, and read the table back.

    Rows of a caller's table stay; the job's own table starts empty.
    """
    target = _store(spark, store, "table_append")
    if store is None or not target.exists("tournaments"):
        target.overwrite("tournaments", spark.createDataFrame([], schemas.TOURNAMENTS))
    rows = clean_tournaments(spark, base_dir)
    # Columns deliberately out of the table's order: the append matches names.
    shuffled = rows.select(*reversed(rows.columns))
    target.append("tournaments", shuffled)
    target.append("tournaments", shuffled)
    return target.read("tournaments")


# --- scoring steps --------------------------------------------------------------


def classify_tier(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.classify_tier(read_extracts(spark, base_dir).tournament_index)


def bucket_placement(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.bucket_placement(_clean(spark, base_dir).standings)


def join_standings_tournaments(spark: SparkSession, base_dir: str) -> DataFrame:
    x = read_extracts(spark, base_dir)
    t = clean_extracts(replace(x, event_standings=clean.dealt_by_event(x.event_standings)))
    return scoring.join_standings_tournaments(t.standings, t.tournaments).select(
        "event_id", "placement", "player_name", "pokemon_name", "placement_type", "event_type", "format"
    )


def longevity(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.longevity(join_standings_tournaments(spark, base_dir))


def attach_longevity(spark: SparkSession, base_dir: str) -> DataFrame:
    joined = join_standings_tournaments(spark, base_dir)
    return scoring.attach_longevity(joined, scoring.longevity(joined))


def appearance_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.appearance_counts(join_standings_tournaments(spark, base_dir))


def assign_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.assign_weights(appearance_counts(spark, base_dir))


def weighted_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.weighted_score(assign_weights(spark, base_dir))


def score_by_name(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.score_by_name(weighted_score(spark, base_dir))


def drop_unscored(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.drop_unscored(score_by_name(spark, base_dir))


def lookup_catalog_exact(spark: SparkSession, base_dir: str) -> DataFrame:
    return matching.lookup_catalog_exact(drop_unscored(spark, base_dir), clean_catalog(spark, base_dir))


def affix_name_join(spark: SparkSession, base_dir: str) -> DataFrame:
    x = read_extracts(spark, base_dir)
    return matching.affix_name_join(clean.member_names(x.event_standings), clean.clean_catalog(x.species))


def score_by_species(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.score_by_species(lookup_catalog_exact(spark, base_dir), clean_catalog(spark, base_dir))


def drop_unresolved(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.drop_unresolved(score_by_species(spark, base_dir))


def wins_by_tier(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.wins_by_tier(join_standings_tournaments(spark, base_dir))


def pivot_wins(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.pivot_wins(wins_by_tier(spark, base_dir))


def wins_by_species(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.wins_by_species(pivot_wins(spark, base_dir), clean_catalog(spark, base_dir))


def attach_wins(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.attach_wins(score_by_species(spark, base_dir), wins_by_species(spark, base_dir))


def fill_zero_wins(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.fill_zero_wins(attach_wins(spark, base_dir))


def bucket_generation(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.bucket_generation(clean_catalog(spark, base_dir))


def attach_image(spark: SparkSession, base_dir: str) -> DataFrame:
    return scoring.attach_image(drop_unresolved(spark, base_dir), clean_catalog(spark, base_dir))


# --- the leaderboard ------------------------------------------------------------


def rank_stored(store: TableStore, base: BaseTables, cfg: ScoringConfig = AS_CODED) -> DataFrame:
    """Compute the ranking from stored base tables, overwrite the ranking table, read it back in order."""
    ranking = fused.leaderboard(base.standings, base.tournaments, base.catalog, cfg)
    publish(store, {"ranking": ranking}, {"ranking": schemas.RANKING_KEY})
    return scoring.sort_leaderboard(store.read("ranking"))


def species_leaderboard(
    spark: SparkSession, base_dir: str, store: TableStore | None = None, cfg: ScoringConfig | None = None
) -> DataFrame:
    """Refresh the base tables from the extracts, then rank species; returns the ranking.

    Without ``cfg``, the session setting ``spark.podium.scoring.preset`` names the preset.
    """
    cfg = cfg or preset(spark.conf.get("spark.podium.scoring.preset", AS_CODED.name))
    target = _store(spark, store, "leaderboard_" + cfg.name)
    base = refresh_from_extracts(target, read_extracts(spark, base_dir), cfg)
    return rank_stored(target, base, cfg)


def species_leaderboard_documented(
    spark: SparkSession, base_dir: str, store: TableStore | None = None
) -> DataFrame:
    """The leaderboard under the documented weights and un-swapped win columns."""
    return species_leaderboard(spark, base_dir, store, AS_DOCUMENTED)


def sort_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    return species_leaderboard(spark, base_dir, default_store(spark, "sort_leaderboard"))


# --- crawl jobs ---------------------------------------------------------------------


def _crawl(spark: SparkSession, base_dir: str, name: str = "crawl_pages") -> DataFrame:
    return pages.read_crawl(spark, table_path(base_dir, name))


def _parsed(spark: SparkSession, base_dir: str, *kinds: str) -> DataFrame:
    """The parsed pages of the given kinds; others are not parsed."""
    return pages.parse_pages(pages.page_scan(_crawl(spark, base_dir)).where(F.col("kind").isin(*kinds)))


def page_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    return pages.page_scan(_crawl(spark, base_dir))


def pages_to_refetch(spark: SparkSession, base_dir: str) -> DataFrame:
    return pages.pages_to_refetch(_crawl(spark, base_dir))


def id_from_url(spark: SparkSession, base_dir: str) -> DataFrame:
    return pages.id_from_url(_crawl(spark, base_dir))


def html_table_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return pages.html_table_rows(_parsed(spark, base_dir, "index", "detail"))


def extract_tournaments(spark: SparkSession, base_dir: str) -> DataFrame:
    return pages.extract_tournaments(_parsed(spark, base_dir, "index"))


def extract_standings(spark: SparkSession, base_dir: str) -> DataFrame:
    return pages.extract_standings(_parsed(spark, base_dir, "detail"))


def extract_ruleset(spark: SparkSession, base_dir: str) -> DataFrame:
    return pages.extract_ruleset(_parsed(spark, base_dir, "detail"))


def extract_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return pages.extract_catalog(_parsed(spark, base_dir, "species"))


def crawl_missing_detail_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Indexed events of the crawl whose detail page has no usable fetch.

    Only index pages are parsed; the detail pages are looked up by URL.
    """
    chosen = pages.page_scan(_crawl(spark, base_dir))
    index_rows = pages.extract_tournaments(pages.parse_pages(chosen.where(F.col("kind") == "index")))
    return pages.missing_detail_pages(index_rows, chosen)


def union_standings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The extracted standings followed by the standings of a crawl, duplicates kept."""
    return clean.union_standings(
        read_extracts(spark, base_dir).event_standings, pages.extract_standings(_parsed(spark, base_dir, "detail"))
    )


def ingest_crawl(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Validated full refresh of the base tables from the crawl; returns standings."""
    target = _store(spark, store, "ingest_crawl")
    return crawl.ingest_crawl(target, _crawl(spark, base_dir)).standings


def crawl_leaderboard(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Crawl -> tournaments, standings, catalog and ranking tables; returns the ranking."""
    target = _store(spark, store, "crawl_leaderboard")
    return crawl.crawl_leaderboard(target, _crawl(spark, base_dir))


def incremental_crawl_upsert(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Load the extracts, then merge the crawl into them; returns merged standings."""
    target = _store(spark, store, "incremental_crawl_upsert")
    refresh_from_extracts(target, read_extracts(spark, base_dir))
    return crawl.incremental_crawl_upsert(target, _crawl(spark, base_dir)).standings


def crawl_defects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Everything in the crawl that would make its ingest fail."""
    return crawl_checks.crawl_defects(crawl.parsed_once(_crawl(spark, base_dir)))


def crawl_event_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """What merging the newest crawl would change in the standings, for review before it is merged."""
    return crawl.crawl_event_changes(tables_to_load(read_extracts(spark, base_dir)).standings, _crawl(spark, base_dir, "recrawl_pages"))


def leaderboard_refresh(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Merge the newest crawl into the extracted tables, rank the species anew and report how each one moved.

    Nothing is written unless the extracts, the merge and the ranking all pass their checks.
    """
    x = tables_to_load(read_extracts(spark, base_dir))
    tables = materialise({"tournaments": x.tournaments, "standings": x.standings, "catalog": x.catalog})
    quality.assert_keys({name: (df, BASE_KEYS[name]) for name, df in tables.items()})
    stored = BaseTables(tables["tournaments"], tables["standings"].drop(quality.KEY_COLLISION), tables["catalog"])
    return crawl.refresh_leaderboard(_store(spark, store, "leaderboard_refresh"), stored, _crawl(spark, base_dir, "recrawl_pages"))


def standings_history(spark: SparkSession, base_dir: str, store: TableStore | None = None) -> DataFrame:
    """Every version of each event's results, from the extracted standings through both crawls."""
    crawls = [_crawl(spark, base_dir, name) for name in ("crawl_pages", "recrawl_pages")]
    return crawl.standings_history(_store(spark, store, "standings_history"), read_extracts(spark, base_dir).event_standings, *crawls)


# --- usage statistics and reports ---------------------------------------------------


def _entry_species(spark: SparkSession, base_dir: str) -> DataFrame:
    x = read_extracts(spark, base_dir)
    t = clean_extracts(x)
    return analytics.entry_species(x.event_standings, t.tournaments, t.catalog)


def species_usage_share_by_format(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.species_usage_share_by_format(_entry_species(spark, base_dir))


def top_species_per_format(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    usage = species_usage_share_by_format(spark, base_dir)
    return analytics.top_species_per_format(usage, _clean(spark, base_dir).catalog, k)


def species_pair_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.species_pair_cooccurrence(_entry_species(spark, base_dir))


def species_strength(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much each species raises a team's odds of a top 8, given its teammates and the event."""
    return strength.species_strength(_entry_species(spark, base_dir))


def approx_distinct_players_by_species(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _clean(spark, base_dir)
    return analytics.approx_distinct_players_by_species(t.standings, t.catalog)


def approx_event_size_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.approx_event_size_quantiles(_clean(spark, base_dir).tournaments)


def event_size_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _clean(spark, base_dir)
    return analytics.event_size_mismatch(t.tournaments, t.standings)


def winner_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    x = read_extracts(spark, base_dir)
    return analytics.winner_mismatch(x.tournament_index, x.event_standings)


def unmatched_team_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.unmatched_team_names(drop_unscored(spark, base_dir), clean_catalog(spark, base_dir))


def team_name_repairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The species that unmatched team-member names were probably meant to name."""
    return repairs.team_name_repairs(unmatched_team_names(spark, base_dir), clean_catalog(spark, base_dir))


def duplicate_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of events that share most of their results."""
    return duplicates.duplicate_events(read_extracts(spark, base_dir).event_standings)


def multi_species_names(spark: SparkSession, base_dir: str) -> DataFrame:
    x = read_extracts(spark, base_dir)
    return analytics.multi_species_names(clean.member_names(x.event_standings), clean.clean_catalog(x.species))


def orphan_standings(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _clean(spark, base_dir)
    return analytics.orphan_standings(t.standings, t.tournaments, read_extracts(spark, base_dir).tournament_index)


def catalog_duplicate_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return analytics.catalog_duplicate_names(clean_catalog(spark, base_dir))


def species_credit_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _clean(spark, base_dir)
    return analytics.species_credit_breakdown(fused.name_totals(t.standings, t.tournaments), t.catalog)


def species_appearances_by_format(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _clean(spark, base_dir)
    return analytics.species_appearances_by_format(t.standings, t.tournaments, t.catalog)


def species_longevity_by_format(spark: SparkSession, base_dir: str) -> DataFrame:
    """The formats behind each ranked species' longevity bonus."""
    t = _clean(spark, base_dir)
    return analytics.species_longevity_by_format(t.standings, t.tournaments, t.catalog)


def leaderboard_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The species ranking as it stood at the end of each year."""
    t = _clean(spark, base_dir)
    return history.leaderboard_history(t.standings, t.tournaments, t.catalog, read_extracts(spark, base_dir).tournament_index)


def leaderboard_preset_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both presets over the same cleaned tables, compared species by species."""
    t = _clean(spark, base_dir)
    # both presets tell placements and tiers apart in the same way, and only weigh them differently
    counted = computed_once(fused.appearances(t.standings, t.tournaments, AS_CODED))
    coded = fused.ranking(fused.totals(counted, AS_CODED), t.catalog, AS_CODED)
    documented = fused.ranking(fused.totals(counted, AS_DOCUMENTED), t.catalog, AS_DOCUMENTED)
    return analytics.leaderboard_preset_diff(coded, documented)


# --- streaming and database export ---------------------------------------------------


def _stream_store(spark: SparkSession, base_dir: str, kind: str) -> tuple[ParquetStore, str]:
    """Store and stream checkpoint of one input folder, so different inputs never share progress.

    When crawl files that were read have been replaced, the next store starts over.
    """
    tag = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]
    stores = (default_store(spark, f"{kind}/{tag}-{start}") for start in itertools.count())
    store = next(s for s in stores if not crawl_stream.files_replaced(s, table_path(base_dir, "crawl_pages")))
    return store, f"{store.root}/_stream_checkpoint"


def stream_crawl_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the crawl's files into the base tables; returns the standings table."""
    store, checkpoint = _stream_store(spark, base_dir, "stream_ingest")
    crawl_stream.run_crawl_stream(spark, table_path(base_dir, "crawl_pages"), store, checkpoint)
    return store.read("standings")


def stream_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the crawl's files, keeping base tables and ranking current; returns the ranking."""
    store, checkpoint = _stream_store(spark, base_dir, "stream_ranking")
    crawl_stream.run_crawl_stream(spark, table_path(base_dir, "crawl_pages"), store, checkpoint, with_ranking=True)
    return scoring.sort_leaderboard(store.read("ranking"))


# Session settings a caller uses to name the database the ranking is exported to.
JDBC_URL_SETTING = "spark.podium.jdbc.url"
JDBC_PROPERTY_PREFIX = "spark.podium.jdbc.property."
EMBEDDED_JDBC_URL = "jdbc:derby:memory:podium;create=true"


def jdbc_target(spark: SparkSession) -> JdbcStore:
    """The JDBC store named by the session settings, else an in-process embedded database."""
    url = spark.conf.get(JDBC_URL_SETTING, None) or EMBEDDED_JDBC_URL
    props = {
        k[len(JDBC_PROPERTY_PREFIX):]: v
        for k, v in spark.sparkContext.getConf().getAll()
        if k.startswith(JDBC_PROPERTY_PREFIX)
    }
    return JdbcStore(spark, url, props)


def export_leaderboard_jdbc(
    spark: SparkSession, base_dir: str, target: JdbcStore | None = None, table: str = "ranking"
) -> DataFrame:
    """Rank species, replace the database table's rows with the ranking, and read it back."""
    db = target if target is not None else jdbc_target(spark)
    ranking = species_leaderboard(spark, base_dir, default_store(spark, "export_leaderboard_jdbc"))
    db.overwrite(table, ranking)
    back = db.read(table)
    return scoring.sort_leaderboard(
        back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.RANKING.fields])
    )


def player_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per player: events entered, wins, top-8 finishes, best placement and formats played."""
    t = _clean(spark, base_dir)
    return analytics.player_results(t.standings, t.tournaments)

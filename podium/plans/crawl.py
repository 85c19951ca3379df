"""Jobs over fetched pages: ingest a crawl, rank from it, merge it into stored tables."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium import schemas
from podium.config import AS_CODED, ScoringConfig
from podium.functions.columns import detail_event_id
from podium.operators.clean import SOURCE_ROW, clean_catalog, clean_tournaments, standings_table
from podium.operators.analytics import positions
from podium.operators.crawl_checks import crawl_defects
from podium.operators.quality import KEY_COLLISION, ValidationError, assert_keys
from podium.plans.leaderboard import leaderboard
from podium.plans.refresh import BASE_KEYS, BaseTables, materialise, publish
from podium.sinks.store import TableStore
from podium.sources import pages as P
from podium.sources.extracts import Extracts


def check_detail_pages(index_rows: DataFrame, pages: DataFrame, examples: int = 5) -> None:
    """Fail, naming URLs, if an indexed event has no usable detail page."""
    bad = P.missing_detail_pages(index_rows, pages).limit(examples).collect()
    if bad:
        urls = ", ".join(r["url"] for r in bad)
        raise ValidationError(f"indexed events without a usable detail page: {urls}")


def tables_from_parsed(parsed: DataFrame, cfg: ScoringConfig = AS_CODED, strict: bool = True) -> BaseTables:
    """The three clean tables from parsed pages.

    ``strict`` fails, naming URLs, when an indexed event has no usable detail
    page. Otherwise such events are held back until their detail page is seen
    (the streaming ingest relies on this while pages are still arriving).
    """
    x = Extracts(
        tournament_index=P.extract_tournaments(parsed, P.row_label().alias(SOURCE_ROW)),
        event_rulesets=P.extract_ruleset(parsed),
        event_standings=P.extract_standings(parsed),
        species=P.extract_catalog(parsed),
    )
    index_rows = x.tournament_index
    if strict:
        check_detail_pages(index_rows, parsed.select("url", "kind"))
    else:
        index_rows = index_rows.join(x.event_rulesets.select("event_id"), "event_id", "left_semi")
    return BaseTables(
        tournaments=clean_tournaments(index_rows, x.event_rulesets, cfg),
        standings=standings_table(x.event_standings),
        catalog=clean_catalog(x.species),
    )


def parsed_once(crawl: DataFrame) -> DataFrame:
    """The parsed pages of a crawl, computed once for all that is read from them."""
    return materialise({"parsed": P.parse_pages(P.page_scan(crawl))})["parsed"]


def clean_crawl(crawl: DataFrame, cfg: ScoringConfig = AS_CODED, strict: bool = True) -> BaseTables:
    """The three clean tables of a crawl; if ``strict``, fails where an indexed event lacks its detail page."""
    return tables_from_parsed(parsed_once(crawl), cfg, strict)


@contextmanager
def naming_places(parsed: DataFrame, cfg: ScoringConfig = AS_CODED, examples: int = 5) -> Iterator[None]:
    """Let a failed key check also name the pages and rows that the keys come from."""
    try:
        yield
    except ValidationError as broken:
        places = crawl_defects(parsed, cfg).where("defect = 'key'").orderBy("url", "row_pos").limit(examples).collect()
        named = ", ".join(r.url if r.row_pos is None else f"{r.url} row {r.row_pos}" for r in places)
        raise ValidationError(f"{broken} (read from {named})") from broken


def ingest_crawl(store: TableStore, crawl: DataFrame, cfg: ScoringConfig = AS_CODED) -> BaseTables:
    """Validated full refresh of the base tables from a crawl."""
    parsed = parsed_once(crawl)
    t = tables_from_parsed(parsed, cfg)
    with naming_places(parsed, cfg):
        written = publish(
            store, {"tournaments": t.tournaments, "standings": t.standings, "catalog": t.catalog}, BASE_KEYS
        )
    return BaseTables(written["tournaments"], written["standings"], written["catalog"])


def crawl_leaderboard(store: TableStore, crawl: DataFrame, cfg: ScoringConfig = AS_CODED) -> DataFrame:
    """Crawl -> validated base tables and ranking, all four validated before any write."""
    t = clean_crawl(crawl, cfg)
    tables = {"tournaments": t.tournaments, "standings": t.standings, "catalog": t.catalog}
    staged = {name: store.stage(name, df) for name, df in tables.items()}
    ranking = leaderboard(staged["standings"], staged["tournaments"], staged["catalog"], cfg)
    written = publish(
        store,
        {**staged, "ranking": ranking},
        {**BASE_KEYS, "ranking": schemas.RANKING_KEY},
        already_staged=list(staged),
    )
    return written["ranking"].orderBy(F.col("greatness_metric").desc(), F.col("pokemon_id"))


def events_of(tables: BaseTables) -> DataFrame:
    """The events that have a tournament or standings."""
    return tables.tournaments.select("event_id").unionByName(tables.standings.select("event_id")).distinct()


def merge_base_tables(stored: BaseTables, fresh: BaseTables) -> BaseTables:
    """Upsert ``fresh`` into ``stored``.

    Tournaments are replaced by event_id; standings are replaced per event
    for every event the fresh side has a tournament or standings for;
    catalog rows are replaced by pokemon_id. All three are anti-joins on a
    key plus a union, so each side is shuffled once by its key.
    """
    tournaments = stored.tournaments.join(fresh.tournaments.select("event_id"), "event_id", "left_anti").unionByName(
        fresh.tournaments
    )
    kept = stored.standings.join(events_of(fresh), "event_id", "left_anti")
    if KEY_COLLISION in fresh.standings.columns and KEY_COLLISION not in kept.columns:
        # Stored events and fresh events are disjoint here, so stored rows cannot collide.
        kept = kept.withColumn(KEY_COLLISION, F.lit(False))
    standings = kept.unionByName(fresh.standings)
    catalog = stored.catalog.join(fresh.catalog.select("pokemon_id"), "pokemon_id", "left_anti").unionByName(
        fresh.catalog
    )
    return BaseTables(tournaments, standings, catalog)


def stage_standings(store: TableStore, events: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stage the standings with all rows of ``events`` replaced by the ``fresh`` ones; returns what was written.

    Only the buckets of these events are read and written again.
    """

    def replaced(stored: DataFrame | None) -> DataFrame:
        if stored is None:
            return fresh
        # stored and fresh rows are of different events, so stored rows can't collide
        kept = stored.join(events, "event_id", "left_anti").withColumn(KEY_COLLISION, F.lit(False))
        return kept.unionByName(fresh)

    return store.stage_changed("standings", "event_id", events, replaced)


def incremental_crawl_upsert(store: TableStore, crawl: DataFrame, cfg: ScoringConfig = AS_CODED) -> BaseTables:
    """Merge a crawl into the stored base tables; validated before anything is written.

    The merged tables are written beside the stored ones they are read from, and
    of the standings only the buckets of the crawl's events. Merging the same crawl
    again changes nothing.
    """
    fresh = clean_crawl(crawl, cfg)
    stored = BaseTables(store.read("tournaments"), store.read("standings"), store.read("catalog"))
    merged = merge_base_tables(stored, fresh)
    events = materialise({"events": events_of(fresh)})["events"]
    tables = {
        "tournaments": merged.tournaments,
        "standings": stage_standings(store, events, fresh.standings),
        "catalog": merged.catalog,
    }
    written = publish(store, tables, BASE_KEYS, already_staged=["standings"])
    return BaseTables(written["tournaments"], written["standings"], written["catalog"])


def crawl_event_changes(stored: DataFrame, crawl: DataFrame, cfg: ScoringConfig = AS_CODED) -> DataFrame:
    """The standings rows that merging a crawl would add, remove or change, for the events it covers.

    ``stored`` are the clean standings. Rows are compared by their key; one whose
    player's country differs is changed. Applied to the stored standings, the
    changes give the merged ones. Events whose detail page is missing are left
    out; broken keys on either side stop the job, as they would stop the merge.
    """
    fresh = clean_crawl(crawl, cfg, strict=False)
    sides = materialise({"stored": stored, "crawl": fresh.standings})
    keys = list(schemas.STANDINGS_KEY)
    assert_keys({name: (df, keys) for name, df in sides.items()} | {"tournaments": (fresh.tournaments, schemas.TOURNAMENTS_KEY)})
    known = sides["stored"].join(events_of(BaseTables(fresh.tournaments, sides["crawl"], fresh.catalog)), "event_id", "left_semi")
    before = known.select(*keys, F.col("player_country").alias("stored_country"), F.lit(True).alias("_stored"))
    after = sides["crawl"].select(*keys, F.col("player_country").alias("crawl_country"), F.lit(True).alias("_crawl"))
    change = (
        F.when(F.col("_stored").isNull(), "added")
        .when(F.col("_crawl").isNull(), "removed")
        .when(~F.col("stored_country").eqNullSafe(F.col("crawl_country")), "changed")
    )
    return (
        before.join(after, keys, "full")
        .withColumn("change", change)
        .where("change is not null")
        .select(*keys, "change", "stored_country", "crawl_country")
    )


def standings_history(store: TableStore, event_standings: DataFrame, *crawls: DataFrame) -> DataFrame:
    """Write the history table: every standings row with the time from and until which it was valid.

    An event's first version is its extracted rows (if any), and each usable fetch
    of its detail page is another. Every version is cleaned and checked alone
    before anything is written. A row whose player's country changes ends there
    and begins anew. NULL stands for the extracted version in valid_from, and
    for no end in valid_to.
    """
    fetches = reduce(DataFrame.unionByName, crawls)
    details = P.usable(fetches).withColumn("kind", P.page_kind()).where("kind = 'detail'").select("url", "kind", "fetched_at", "html").distinct()
    by_time = Window.partitionBy("event_id").orderBy("fetched_at", F.xxhash64("html"), "html")
    numbered = details.withColumn("event_id", detail_event_id("url")).withColumn("version", F.row_number().over(by_time))
    # the number goes through the parser as the end of the URL
    marked = numbered.withColumn("url", F.concat("url", F.lit("#"), F.col("version").cast("string")))
    version = F.substring_index("url", "#", -1).cast("int").alias("version")
    parsed = materialise({"parsed": P.parse_pages(marked)})["parsed"]
    seen = parsed.select(detail_event_id("url").alias("event_id"), version, "fetched_at")

    raw = event_standings.withColumn("version", F.lit(0)).unionByName(P.extract_standings(parsed, version))
    keys = list(schemas.STANDINGS_KEY)
    rows = materialise({"rows": standings_table(raw, "version")})["rows"]
    assert_keys({"standings": (rows, ["version", *keys])})
    order = Window.partitionBy(*keys).orderBy("version")
    before = F.lag(F.struct("version", "player_country")).over(order)
    goes_on = before.eqNullSafe(F.struct((F.col("version") - 1).alias("version"), "player_country"))
    runs = (
        rows.withColumn("_opens", (~goes_on).cast("int"))
        .withColumn("_run", F.sum("_opens").over(order))
        .groupBy(*keys, "player_country", "_run")
        .agg(F.min("version").alias("_first"), (F.max("version") + 1).alias("_next"))
    )
    first = seen.select("event_id", F.col("version").alias("_first"), F.col("fetched_at").alias("valid_from"))
    following = seen.select("event_id", F.col("version").alias("_next"), F.col("fetched_at").alias("valid_to"))
    history = runs.join(first, ["event_id", "_first"], "left").join(following, ["event_id", "_next"], "left")
    return publish(store, {"history": history.select(*keys, "player_country", "valid_from", "valid_to")}, {})["history"]


def _ranked(ranking: DataFrame, when: str) -> DataFrame:
    order = [F.col("greatness_metric").desc(), F.col("pokemon_id").asc()]
    placed = positions(ranking.select("pokemon_id", "greatness_metric"), order, f"rank_{when}")
    return placed.withColumnRenamed("greatness_metric", f"greatness_{when}")


def refresh_leaderboard(store: TableStore, stored: BaseTables, crawl: DataFrame, cfg: ScoringConfig = AS_CODED) -> DataFrame:
    """Merge a crawl into ``stored`` tables, rank the species anew and say how each one moved.

    The three merged tables and the new ranking are validated and then switched
    to together; when anything fails, all four stay as they were.
    """
    merged = merge_base_tables(stored, clean_crawl(crawl, cfg))
    tables = {"tournaments": merged.tournaments, "standings": merged.standings, "catalog": merged.catalog}
    staged = {name: store.stage(name, df) for name, df in tables.items()}
    before = _ranked(leaderboard(stored.standings, stored.tournaments, stored.catalog, cfg), "before")
    ranking = leaderboard(staged["standings"], staged["tournaments"], staged["catalog"], cfg)
    written = publish(store, {**staged, "ranking": ranking}, {**BASE_KEYS, "ranking": schemas.RANKING_KEY}, already_staged=list(staged))
    return (
        before.join(_ranked(written["ranking"], "after"), "pokemon_id", "full")
        .join(written["catalog"].select("pokemon_id", "pokemon_name"), "pokemon_id", "left")
        .select(
            "pokemon_id", "pokemon_name", "greatness_before", "greatness_after", "rank_before", "rank_after",
            (F.col("rank_before") - F.col("rank_after")).alias("rank_change"),
        )
    )

"""Everything in a crawl that would make its ingest fail, as rows instead of as the first error."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.config import AS_CODED, ScoringConfig
from podium.functions.columns import detail_event_id, event_url, not_equal_null_safe, parse_int
from podium.operators.clean import with_members
from podium.sources import pages as P


def _rows(parsed: DataFrame, kind: str) -> DataFrame:
    """The results rows of the pages that have a table."""
    pages = parsed.where((F.col("kind") == kind) & F.col("table_error").isNull())
    return pages.select("url", F.explode("table_rows").alias("r")).select("url", "r.row_pos", "r.cells")


def _report(rows: DataFrame, defect: str, row_pos: Column | None = None) -> DataFrame:
    position = F.lit(None) if row_pos is None else row_pos
    return rows.select("url", position.cast("int").alias("row_pos"), F.lit(defect).alias("defect"))


def _repeated(rows: DataFrame, key: list[str]) -> DataFrame:
    """The rows whose key has a NULL or is held by several rows. Keys are counted before they are joined to rows."""
    missing = F.exists(F.array(*[F.col(part).isNull() for part in key]), lambda part: part)
    often = rows.where(~missing).groupBy(*key).count().where("count > 1").drop("count")
    return rows.where(missing).unionByName(rows.join(often, key, "left_semi"))


def crawl_defects(parsed: DataFrame, cfg: ScoringConfig = AS_CODED) -> DataFrame:
    """One row (url, row_pos, defect) for each thing that would stop the ingest of parsed pages.

    missing: an indexed event has no detail page. page: a page lacks its results
    table, or the ruleset link. row: a row isn't a tournament or an entry, and is
    not checked further. ruleset: an unknown label. number: a player count or
    placement that is no integer. key: rows that would share a primary key, or
    have none. Player counts and event keys are checked where a ruleset isn't
    known to be blank, since only those events are kept. row_pos is NULL where a
    defect concerns a whole page. The ingest succeeds exactly when there are no rows.
    """
    details = parsed.where("kind = 'detail'").select("url", detail_event_id("url").alias("event_id"), "ruleset", "ruleset_error", "table_error")
    index = _rows(parsed, "index").withColumn("problem", P.index_row_problem())
    events = index.where("problem is null").select("url", "row_pos", *P.index_row_columns())
    entries = _rows(parsed, "detail").withColumn("problem", P.standings_row_problem())

    broken = parsed.where("kind in ('index', 'detail') and (table_error is not null or ruleset_error is not null)")
    labels = [label for label, _ in cfg.ruleset_formats]
    unknown = details.where(F.col("ruleset_error").isNull() & ~F.coalesce(F.col("ruleset").isin("", *labels), F.lit(False)))
    rules = details.select("event_id", "ruleset")
    kept = events.join(rules, "event_id", "left").where(not_equal_null_safe("ruleset", ""))

    played = with_members(entries.where("problem is null").select("url", *P.standings_row_columns())).withColumn("place", parse_int("placement"))
    member = F.posexplode_outer("team").alias("slot_pos", "member")
    # the first row of each entry and member is the one that is stored
    stored = (
        played.where("place is not null")
        .select("url", "event_id", "row_pos", "placement", "place", "player", member)
        .where(not_equal_null_safe("member", ""))
        .groupBy("event_id", "placement", "place", "player", "member")
        .agg(F.min(F.struct("row_pos", "url")).alias("first"))
        .select("event_id", "place", "player", "member", "first.*")
    )
    species = P.catalog_rows(parsed).select("url", "pokemon_id")
    found = [
        _report(P.missing_detail_pages(events, parsed.select("url", "kind")), "missing"),
        _report(broken, "page"),
        _report(index.where("problem is not null").unionByName(entries.where("problem is not null")), "row", F.col("row_pos")),
        _report(unknown.join(events, "event_id", "left_semi"), "ruleset"),
        _report(kept.where(parse_int("num_players").isNull()), "number", F.col("row_pos")),
        _report(played.where("place is null"), "number", F.col("row_pos")),
        _report(_repeated(kept, ["event_id"]), "key", F.col("row_pos")),
        _report(_repeated(stored, ["event_id", "place", "player", "member"]), "key", F.col("row_pos")),
        _report(_repeated(species, ["pokemon_id"]), "key"),
    ]
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every.distinct()

"""Cleaning steps: extracted rows -> the stored tournaments, standings and catalog.

Text is never trimmed or case-folded except where a step says so; the steps
that turn text into integers or formats stop the job on a value they cannot
read, naming it, instead of producing NULLs silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.config import AS_CODED, ScoringConfig
from podium.operators.quality import KEY_COLLISION
from podium.functions.columns import (
    DETAIL_URL_PREFIX,
    event_url,
    fail_if,
    lookup_or_fail,
    not_an_integer,
    not_equal_null_safe,
    parse_int,
    with_strict_int,
)

#: Optional column of tournament rows that names the page and row they were read from.
SOURCE_ROW = "_source_row"
#: Optional column of standings: which part of its event a row belongs to. All rows of a player are in one part.
EVENT_PART = "_event_part"
#: Parts of each event. A very large event is spread over so many tasks.
EVENT_PARTS = 16


# --- standings ---------------------------------------------------------------


def standings_row() -> Column:
    """The detail page and row that a raw standings row stands for."""
    return F.concat(event_url(), F.lit(" row "), F.coalesce(F.col("row_pos").cast("string"), F.lit("NULL")))


def _event_part(standings: DataFrame) -> list[str]:
    return [EVENT_PART] if EVENT_PART in standings.columns else []


def dealt_by_event(event_standings: DataFrame) -> DataFrame:
    """Raw standings dealt out by event and ``EVENT_PART``, while their teams are still whole.

    De-duplication and a join by event and part then take place where the rows
    are, so the exploded members, several times as large, are never exchanged.
    """
    part = F.pmod(F.xxhash64("player"), F.lit(EVENT_PARTS)).cast("int")
    return event_standings.withColumn(EVENT_PART, part).repartition("event_id", EVENT_PART)


def explode_team(event_standings: DataFrame) -> DataFrame:
    """One row per team member, with its slot in the team.

    An empty or NULL team yields one row whose member and slot are NULL, so
    that the player's entry is not lost before validation. ``EVENT_PART`` is kept.
    """
    return event_standings.select(
        "event_id",
        "row_pos",
        F.posexplode_outer("team").alias("slot_pos", "member"),
        "placement",
        "player",
        "country",
        *_event_part(event_standings),
    ).select("event_id", "row_pos", "slot_pos", "placement", "player", "country", "member", *_event_part(event_standings))


def drop_blank_members(members: DataFrame) -> DataFrame:
    """Drop members that are exactly ""; NULL and white-space members stay."""
    return members.where(not_equal_null_safe("member", ""))


def select_rename(members: DataFrame) -> DataFrame:
    """The stored standings' column names and order (placement still text)."""
    return members.select(
        "event_id",
        "placement",
        F.col("player").alias("player_name"),
        F.col("country").alias("player_country"),
        F.col("member").alias("pokemon_name"),
    )


def dedupe_keep_first(members: DataFrame) -> DataFrame:
    """One row per (event, placement text, player, member): the first in page order.

    Written as an aggregation rather than a window so that Spark combines
    repeats map-side before the shuffle; the group key includes player and
    member, so one very large event still spreads over many tasks.
    """
    first = F.min(F.struct("row_pos", "slot_pos", "country")).alias("first")
    return (
        members.groupBy("event_id", *_event_part(members), "placement", "player", "member")
        .agg(first)
        .select(
            "event_id",
            "placement",
            F.col("player").alias("player_name"),
            F.col("first.country").alias("player_country"),
            F.col("member").alias("pokemon_name"),
            *_event_part(members),
        )
    )


def cast_placement(standings_text: DataFrame) -> DataFrame:
    """placement text -> int; any other text stops the job naming the value."""
    return with_strict_int(standings_text, "placement", "placement", "placement", unless=F.col("pokemon_name").eqNullSafe(""))


def clean_standings_text(event_standings: DataFrame) -> DataFrame:
    """Explode, drop blanks and de-duplicate, keeping placement as text."""
    return dedupe_keep_first(drop_blank_members(explode_team(event_standings)))


def clean_standings(event_standings: DataFrame) -> DataFrame:
    """The standings table: event_id, placement int, player_name, player_country, pokemon_name."""
    return cast_placement(clean_standings_text(event_standings))


def with_members(event_standings: DataFrame) -> DataFrame:
    """Entries that keep a member once blank ones are dropped; an empty or NULL team keeps a NULL one."""
    kept = F.exists("team", lambda member: not_equal_null_safe(member, ""))
    return event_standings.where(F.coalesce(F.size("team") < 1, F.lit(True)) | kept)


def standings_table(event_standings: DataFrame, *version: str) -> DataFrame:
    """The standings table in a single aggregation, ready for validation.

    Columns named in ``version`` tell apart several versions of an event's
    standings: each is cleaned alone, and they come first in the result.

    Rows are grouped by the stored key, with placement read as an integer.
    Such a group is exactly one keep-first group unless several placement
    texts ('5' and ' 5') read as the same integer; those groups would break
    the primary key, and carry ``KEY_COLLISION`` = true. De-duplication and the
    key check therefore cost one shuffle of the exploded standings instead of
    two. Its rows equal ``clean_standings`` whenever the key holds.
    """
    typed = with_strict_int(with_members(event_standings), "placement", "_placement", "placement", standings_row())
    members = typed.select(
        *version,
        "event_id",
        "row_pos",
        F.posexplode_outer("team").alias("slot_pos", "member"),
        "placement",
        "_placement",
        "player",
        "country",
    ).where(not_equal_null_safe("member", ""))
    return (
        members.groupBy(*version, "event_id", "_placement", "player", "member")
        .agg(
            F.min(F.struct("row_pos", "slot_pos", "country")).alias("first"),
            (F.min("placement") != F.max("placement")).alias(KEY_COLLISION),
        )
        .select(
            *version,
            "event_id",
            F.col("_placement").alias("placement"),
            F.col("player").alias("player_name"),
            F.col("first.country").alias("player_country"),
            F.col("member").alias("pokemon_name"),
            KEY_COLLISION,
        )
    )


def readable_entries(event_standings: DataFrame) -> DataFrame:
    """The raw rows that yield standings; placement text that is no integer stops the job."""
    bad = not_an_integer("placement", "placement", standings_row())
    return with_members(event_standings).where(
        F.when(parse_int("placement").isNull(), F.raise_error(bad)).otherwise(F.lit(True))
    )


def member_names(event_standings: DataFrame) -> DataFrame:
    """Distinct non-NULL member names of the clean standings, as raw_name.

    Keep-first de-duplication never removes a name, so the names are taken
    straight from the exploded rows (one map-side-combined aggregation);
    placement texts are still checked, as loading the standings would.
    """
    return (
        readable_entries(event_standings)
        .select(F.explode("team").alias("raw_name"))
        .where(F.col("raw_name").isNotNull() & (F.col("raw_name") != ""))
        .distinct()
    )


def union_standings(*batches: DataFrame) -> DataFrame:
    """Concatenate raw standings batches by column name, keeping duplicates."""
    cols = ["event_id", "placement", "player", "country", "team", "row_pos"]
    out = None
    for b in batches:
        b = b.select(*cols)
        out = b if out is None else out.unionByName(b)
    if out is None:
        raise ValueError("union_standings needs at least one batch")
    return out


# --- tournaments -------------------------------------------------------------


def event_urls(tournament_index: DataFrame, prefix: str = DETAIL_URL_PREFIX) -> DataFrame:
    """Detail-page URL of every indexed event: prefix + id + '/'."""
    return tournament_index.select(
        "event_id", F.concat(F.lit(prefix), F.col("event_id").cast("string"), F.lit("/")).alias("url")
    )


def attach_ruleset(tournament_index: DataFrame, event_rulesets: DataFrame) -> DataFrame:
    """Each indexed tournament with the ruleset of its detail page.

    A tournament without a ruleset row stops the job, naming the event.
    """
    rules = event_rulesets.select("event_id", "ruleset", F.lit(True).alias("_has_ruleset"))
    joined = tournament_index.join(rules, "event_id", "left")
    return joined.select(
        *[c for c in tournament_index.columns],
        fail_if(
            F.col("_has_ruleset").isNull(),
            F.concat(F.lit("no ruleset for event_id "), F.col("event_id").cast("string")),
            F.col("ruleset"),
        ).alias("ruleset"),
    )


def drop_blank_rulesets(with_ruleset: DataFrame) -> DataFrame:
    """Drop tournaments whose ruleset is exactly ""; their standings are untouched."""
    return with_ruleset.where(not_equal_null_safe("ruleset", ""))


def map_ruleset(with_ruleset: DataFrame, cfg: ScoringConfig = AS_CODED) -> DataFrame:
    """Add format from the exact label table; an unknown or NULL label stops the job."""
    mapped = with_ruleset.withColumn("format", lookup_or_fail("ruleset", cfg.ruleset_formats, "ruleset label", event_url()))
    # as a filter the check also runs where the format is not used
    return mapped.where(F.col("format").isNotNull())


def rulesets_to_formats(event_rulesets: DataFrame, cfg: ScoringConfig = AS_CODED) -> DataFrame:
    return map_ruleset(drop_blank_rulesets(event_rulesets), cfg).select("event_id", "ruleset", "format")


def clean_tournaments(
    tournament_index: DataFrame, event_rulesets: DataFrame, cfg: ScoringConfig = AS_CODED
) -> DataFrame:
    """Indexed events with a ruleset, their format and a typed player count."""
    kept = map_ruleset(drop_blank_rulesets(attach_ruleset(tournament_index, event_rulesets)), cfg)
    where = F.col(SOURCE_ROW) if SOURCE_ROW in kept.columns else event_url()
    typed = with_strict_int(kept, "num_players", "num_players", "num_players", where, unless=F.col("ruleset").eqNullSafe(""))
    return typed.select("event_id", "event_date", "event_country", "event_name", "num_players", "winner", "format")


# --- catalog -------------------------------------------------------------------


def clean_catalog(species: DataFrame) -> DataFrame:
    """The catalog table, ordered by species number; names kept exactly as extracted."""
    return species.select(
        "pokemon_id",
        F.col("name").alias("pokemon_name"),
        "type_1",
        "type_2",
        "img_url",
    ).orderBy("pokemon_id")

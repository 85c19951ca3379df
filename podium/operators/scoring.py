"""Step-by-step leaderboard operators.

Each function is one step of the scoring as a plain DataFrame transformation
over the stored tables (tournaments, standings, catalog). ``podium.plans.
leaderboard`` fuses them into one plan with a single aggregation per raw
name; these steps remain the readable definition it is tested against.

Scores are exact: a score is always a whole number of tenths, so it is built
as weight x points x count x (10 + longevity) and divided by ten only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.config import AS_CODED, WIN_COLUMNS, ScoringConfig
from podium.functions.columns import (
    generation_of,
    placement_points_of,
    placement_type_of,
    tenths_to_score,
    tier_of,
    tier_weight_of,
)
from podium.operators.clean import EVENT_PART, EVENT_PARTS
from podium.operators.matching import (
    affix_pairs,
    catalog_name_counts,
    lookup_catalog_exact,
)
from podium.schemas import SCORE
from podium.sinks.store import computed_once

KEY_COLUMNS = ["event_id", "placement", "player_name", "pokemon_name"]


def classify_tier(tournaments: DataFrame, cfg: ScoringConfig = AS_CODED) -> DataFrame:
    """event_id, event_name and the event's tier from keywords in its name."""
    return tournaments.select("event_id", "event_name", tier_of("event_name", cfg).alias("event_type"))


def bucket_placement(standings: DataFrame, cfg: ScoringConfig = AS_CODED) -> DataFrame:
    """Standings keys plus placement_type (winner, runner-up, top8, other)."""
    return standings.select(*KEY_COLUMNS, placement_type_of("placement", cfg).alias("placement_type"))


def event_tiers(tournaments: DataFrame, cfg: ScoringConfig = AS_CODED) -> DataFrame:
    """event_id -> (event_type, format), classified before any join so orphans stay NULL."""
    return tournaments.select("event_id", tier_of("event_name", cfg).alias("event_type"), "format")


def join_standings_tournaments(
    standings: DataFrame, tournaments: DataFrame, cfg: ScoringConfig = AS_CODED
) -> DataFrame:
    """Every standings row with its event's tier and format; NULL for orphan events.

    Standings that were dealt out by event and part are joined where they are: the
    few columns of each tournament go to all parts of its event. These are hashed, so
    the far more numerous members need no sorting, which would fill a task's memory.
    """
    tiers = event_tiers(tournaments, cfg)
    if EVENT_PART not in standings.columns:
        return bucket_placement(standings, cfg).join(tiers, "event_id", "left")
    placed = standings.select(*KEY_COLUMNS, EVENT_PART, placement_type_of("placement", cfg).alias("placement_type"))
    everywhere = tiers.withColumn(EVENT_PART, F.explode(F.sequence(F.lit(0), F.lit(EVENT_PARTS - 1))))
    return placed.join(everywhere.hint("shuffle_hash"), ["event_id", EVENT_PART], "left").drop(EVENT_PART)


def longevity(joined: DataFrame) -> DataFrame:
    """Distinct non-NULL formats of each raw name's top-8 finishes (0 if all orphans)."""
    return (
        joined.where(F.col("placement_type") != "other")
        .groupBy("pokemon_name")
        .agg(F.count_distinct("format").alias("longevity"))
    )


def attach_longevity(joined: DataFrame, longevity_df: DataFrame) -> DataFrame:
    """Each appearance with its raw name's longevity (NULL if it never placed top 8)."""
    return joined.join(computed_once(longevity_df), "pokemon_name", "left").select(
        "event_id", "placement", "player_name", "pokemon_name", "placement_type", "event_type", "format", "longevity"
    )


def appearance_counts(joined: DataFrame) -> DataFrame:
    """Rows per (raw name, placement type, tier, format), with the name's longevity; NULLs group together.

    The rows are counted first: longevity follows from the few groups of a name,
    so the appearances are read once. NULL names have no longevity.
    """
    counts = joined.groupBy("pokemon_name", "placement_type", "event_type", "format").agg(F.count(F.lit(1)).alias("n"))
    groups, top = Window.partitionBy("pokemon_name"), F.col("placement_type") != "other"
    formats = F.size(F.collect_set(F.when(top, F.col("format"))).over(groups)).cast("bigint")
    known = F.col("pokemon_name").isNotNull() & F.max(top).over(groups)
    return counts.withColumn("longevity", F.when(known, formats)).select(
        "pokemon_name", "placement_type", "event_type", "format", "longevity", "n"
    )


def assign_weights(counts: DataFrame, cfg: ScoringConfig = AS_CODED) -> DataFrame:
    """Adds the tier multiplier and the placement points of each appearance group."""
    return counts.select(
        "pokemon_name",
        "placement_type",
        "event_type",
        "format",
        "longevity",
        "n",
        tier_weight_of("event_type", cfg).alias("event_type_multiplier"),
        placement_points_of("placement_type", cfg).alias("placement_type_points"),
    )


def _group_tenths() -> F.Column:
    return (
        F.col("event_type_multiplier").cast("bigint")
        * F.col("placement_type_points")
        * F.col("n")
        * (F.lit(10) + F.col("longevity"))
    )


def weighted_score(weighted: DataFrame) -> DataFrame:
    """multiplier x points x n x (1 + longevity/10) per group, exact; NULL without longevity."""
    return weighted.select(
        "pokemon_name",
        "placement_type",
        "event_type",
        "format",
        tenths_to_score(_group_tenths()).alias("greatness_metric"),
        "longevity",
    )


def score_by_name(scored_groups: DataFrame) -> DataFrame:
    """Total score and longevity per raw name (NULL names form one group)."""
    return scored_groups.groupBy("pokemon_name").agg(
        F.sum("greatness_metric").cast(SCORE).alias("greatness_metric"),
        F.min("longevity").alias("longevity"),
    )


def drop_unscored(by_name: DataFrame) -> DataFrame:
    """Raw names that ever placed eighth or better."""
    return by_name.where(F.col("greatness_metric").isNotNull())


def wins_by_tier(joined: DataFrame) -> DataFrame:
    """Wins (placement 1) per raw name and tier; orphan events form the NULL tier."""
    return (
        joined.where(F.col("placement") == 1)
        .groupBy("pokemon_name", "event_type")
        .agg(F.count(F.lit(1)).alias("times_won"))
    )


def win_column_tiers(cfg: ScoringConfig) -> dict[str, list[str]]:
    out: dict[str, list[str]] = {c: [] for c in WIN_COLUMNS}
    for tier, column in cfg.win_columns:
        out[column].append(tier)
    return out


def pivot_wins(wins: DataFrame, cfg: ScoringConfig = AS_CODED) -> DataFrame:
    """Five win columns per raw name; tiers map to columns as the config says."""
    aggs = [
        F.sum(F.when(F.col("event_type").isin(tiers), F.col("times_won")).otherwise(F.lit(0)))
        .cast("bigint")
        .alias(column)
        for column, tiers in win_column_tiers(cfg).items()
    ]
    return wins.groupBy("pokemon_name").agg(*aggs)


def score_by_species(lookup: DataFrame, catalog: DataFrame) -> DataFrame:
    """Scores of the raw names credited to each species; unmatched names form a NULL row.

    ``lookup`` is the exact-name lookup, so a raw name held by k catalog rows
    arrives k times and is credited k times.
    """
    lookup = computed_once(lookup)
    names = lookup.select(F.col("pokemon_name").alias("raw_name")).distinct()
    pairs = affix_pairs(names, catalog)
    species = catalog.select("pokemon_id", "pokemon_name", "type_1", "type_2")
    credited = (
        lookup.select(F.col("pokemon_name").alias("raw_name"), "greatness_metric", "longevity")
        .join(pairs, "raw_name", "left")
        .join(species, "pokemon_id", "left")
    )
    return credited.groupBy("pokemon_id", "pokemon_name", "type_1", "type_2").agg(
        F.sum("greatness_metric").cast(SCORE).alias("greatness_metric"),
        F.max("longevity").alias("longevity"),
    )


def drop_unresolved(species_scores: DataFrame) -> DataFrame:
    return species_scores.where(F.col("pokemon_id").isNotNull())


def wins_by_species(pivoted: DataFrame, catalog: DataFrame) -> DataFrame:
    """Win columns summed over the raw names credited to each species (no name multiplicity)."""
    pivoted = computed_once(pivoted)
    names = pivoted.select(F.col("pokemon_name").alias("raw_name"))
    pairs = affix_pairs(names, catalog)
    credited = pivoted.withColumnRenamed("pokemon_name", "raw_name").join(pairs, "raw_name", "left")
    return credited.groupBy("pokemon_id", F.col("species_name").alias("pokemon_name")).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in WIN_COLUMNS]
    )


def attach_wins(species_scores: DataFrame, species_wins: DataFrame) -> DataFrame:
    """Species scores plus their win columns (NULL where a species has no win row)."""
    wins = species_wins.where(F.col("pokemon_id").isNotNull()).select("pokemon_id", *WIN_COLUMNS)
    return species_scores.join(wins, "pokemon_id", "left").select(
        "pokemon_id", "pokemon_name", "type_1", "type_2", "greatness_metric", "longevity", *WIN_COLUMNS
    )


def fill_zero_wins(with_wins: DataFrame) -> DataFrame:
    return with_wins.fillna(0, subset=list(WIN_COLUMNS))


def bucket_generation(catalog: DataFrame, cfg: ScoringConfig = AS_CODED) -> DataFrame:
    return catalog.select("pokemon_id", generation_of("pokemon_id", cfg).alias("gen"))


def attach_image(ranked: DataFrame, catalog: DataFrame) -> DataFrame:
    images = catalog.select("pokemon_id", "img_url")
    return ranked.join(images, "pokemon_id", "left").select("pokemon_id", "pokemon_name", "img_url")


def sort_leaderboard(ranking: DataFrame) -> DataFrame:
    """Highest score first; equal scores by ascending species number."""
    return ranking.orderBy(F.col("greatness_metric").desc(), F.col("pokemon_id").asc())


# --- the composed leaderboard -------------------------------------------------


def scored_names_stepwise(standings: DataFrame, tournaments: DataFrame, cfg: ScoringConfig) -> tuple[DataFrame, DataFrame]:
    """(drop_unscored, pivot_wins) built step by step."""
    joined = join_standings_tournaments(standings, tournaments, cfg)
    by_name = score_by_name(weighted_score(assign_weights(appearance_counts(joined), cfg)))
    return drop_unscored(by_name), pivot_wins(wins_by_tier(joined), cfg)


def leaderboard_stepwise(
    standings: DataFrame, tournaments: DataFrame, catalog: DataFrame, cfg: ScoringConfig = AS_CODED
) -> DataFrame:
    """The ranking, one step after another."""
    scored, pivoted = scored_names_stepwise(standings, tournaments, cfg)
    species_scores = score_by_species(lookup_catalog_exact(scored, catalog), catalog)
    filled = fill_zero_wins(attach_wins(species_scores, wins_by_species(pivoted, catalog)))
    ranked = drop_unresolved(filled.withColumn("gen", generation_of("pokemon_id", cfg)))
    images = catalog.select("pokemon_id", "img_url")
    out = ranked.join(images, "pokemon_id", "left").select(
        "pokemon_id",
        "pokemon_name",
        "type_1",
        "type_2",
        "greatness_metric",
        "gen",
        "longevity",
        *WIN_COLUMNS,
        "img_url",
    )
    return sort_leaderboard(out)


def name_multiplicity(names: DataFrame, catalog: DataFrame, name_col: str = "raw_name") -> DataFrame:
    """max(1, catalog rows holding exactly the name) for each name, as name_factor."""
    counts = catalog_name_counts(catalog).withColumnRenamed("pokemon_name", name_col)
    return names.join(counts, name_col, "left").withColumn(
        "name_factor", F.greatest(F.coalesce(F.col("name_rows"), F.lit(0)), F.lit(1))
    ).drop("name_rows")

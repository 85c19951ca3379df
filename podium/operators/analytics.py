"""Usage statistics and data-quality reports over the stored tables.

All of them follow the same pattern as the leaderboard: reduce the large
standings table by its own keys first (combined map-side), resolve names to
species on the reduced rows, and only then aggregate per species.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.config import AS_CODED, ScoringConfig
from podium.functions.columns import parse_int, tenths_to_score, tier_of
from podium.operators.clean import member_names, readable_entries
from podium.operators.matching import affix_pairs, credit_species
from podium.sinks.store import computed_once, ensure_checkpoint_dir
from podium.operators.scoring import event_tiers, name_multiplicity

# Relative standard deviation of the distinct-player sketches (about 1 %,
# so results stay well within a 5 % error).
PLAYER_SKETCH_LG_K = 14


def name_pairs(rows: DataFrame, catalog: DataFrame, name_col: str = "pokemon_name") -> DataFrame:
    """(raw_name, pokemon_id) for every distinct non-NULL name of ``rows`` that matches a species."""
    names = rows.select(F.col(name_col).alias("raw_name")).where(F.col("raw_name").isNotNull()).distinct()
    return affix_pairs(names, catalog).select("raw_name", "pokemon_id")


def _entries(standings: DataFrame, tournaments: DataFrame, cfg: ScoringConfig) -> DataFrame:
    """Standings rows of events with a known format: format, event_id, player_name, pokemon_name."""
    tiers = event_tiers(tournaments, cfg).where(F.col("format").isNotNull()).select("event_id", "format")
    return standings.select("event_id", "player_name", "pokemon_name", "placement").join(tiers, "event_id", "inner")


def entry_species(
    event_standings: DataFrame, tournaments: DataFrame, catalog: DataFrame, cfg: ScoringConfig = AS_CODED
) -> DataFrame:
    """One row per player entry (format, event_id, player) with the sorted ids of the species its members credit, and its best placement.

    Entries that credit none have an empty list; those of orphan events are left
    out. Each distinct name is resolved once, and the members of an entry are
    combined where its row is read, so that one shuffle moves one row per entry.
    """
    formats = event_tiers(tournaments, cfg).where(F.col("format").isNotNull()).select("event_id", "format")
    credited = affix_pairs(member_names(event_standings), catalog).groupBy("raw_name").agg(F.collect_set("pokemon_id").alias("ids"))
    return (
        readable_entries(event_standings)
        .join(formats, "event_id")
        .select("format", "event_id", "player", parse_int("placement").alias("placement"), F.explode_outer("team").alias("raw_name"))
        .join(computed_once(credited), "raw_name", "left")
        .groupBy("format", "event_id", "player")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("ids")))).alias("ids"), F.min("placement").alias("placement"))
    )


def species_usage_share_by_format(entries: DataFrame) -> DataFrame:
    """Share of each format's player entries (``entry_species``) whose team credits each species.

    Every entry is also counted under a NULL species, which gives the format's
    total in the same pass. A window partition is one format's species.
    """
    counts = (
        entries.select("format", F.explode(F.array_append("ids", F.lit(None))).alias("pokemon_id"))
        .groupBy("format", "pokemon_id")
        .agg(F.count(F.lit(1)).alias("using"))
    )
    total = F.max(F.when(F.col("pokemon_id").isNull(), F.col("using"))).over(Window.partitionBy("format"))
    return (
        counts.withColumn("entries", total)
        .where(F.col("pokemon_id").isNotNull())
        .withColumn("usage_share", F.col("using") / F.col("entries"))
    )


def top_species_per_format(usage: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """Species whose rank by usage within their format is at most k (ties share a rank).

    Each window partition is one format's species, so it is bounded by the
    catalog's size.
    """
    by_use = Window.partitionBy("format").orderBy(F.col("using").desc())
    ranked = usage.withColumn("rank", F.rank().over(by_use).cast("int")).where(F.col("rank") <= k)
    names = catalog.select("pokemon_id", "pokemon_name")
    return ranked.join(names, "pokemon_id", "left").select(
        "format", "rank", "pokemon_id", "pokemon_name", "using", "usage_share"
    )


def species_pair_cooccurrence(entries: DataFrame, min_together: int = 20) -> DataFrame:
    """Pairs of species credited on the same team, per format, with lift.

    Pairs are formed inside one entry's list of credited species (``entry_species``),
    which is as small as a team. A species paired with itself counts the entries
    that use it, and a pair of NULLs counts all entries, so one aggregation gives
    everything that lift needs. Rare pairs are dropped before the windows.
    """
    ids = F.col("ids")
    pairs = F.flatten(
        F.transform(ids, lambda a, i: F.transform(F.slice(ids, i + 1, F.size(ids)), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    )
    every = F.struct(F.lit(None).cast("int").alias("a"), F.lit(None).cast("int").alias("b"))
    a, b, n = F.col("pair.a"), F.col("pair.b"), F.col("together")
    counts = (
        entries.select("format", F.explode(F.array_append(pairs, every)).alias("pair"))
        .groupBy("format", "pair")
        .agg(F.count(F.lit(1)).alias("together"))
        .where(a.eqNullSafe(b) | (n >= min_together))
    )

    def using(species: Column) -> Column:
        return F.max(F.when(a == b, n)).over(Window.partitionBy("format", species))

    lift = n.cast("double") * F.col("entries") / (F.col("using_a").cast("double") * F.col("using_b"))
    return (
        counts.withColumn("entries", F.max(F.when(a.isNull(), n)).over(Window.partitionBy("format")))
        .withColumn("using_a", using(a))
        .withColumn("using_b", using(b))
        .where(a < b)
        .select("format", a.alias("pokemon_id_a"), b.alias("pokemon_id_b"), "together", lift.alias("lift"))
    )


def approx_distinct_players_by_species(standings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Approximate distinct players per credited species, and the exact credited row count.

    Each raw name is first reduced to a mergeable HyperLogLog sketch of its
    players; the sketches of the names crediting a species are then unioned,
    so no species' rows are ever gathered in one place.
    """
    per_name = (
        standings.where(F.col("pokemon_name").isNotNull())
        .groupBy("pokemon_name")
        .agg(
            F.hll_sketch_agg("player_name", PLAYER_SKETCH_LG_K).alias("sketch"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
    credited = credit_species(per_name, catalog)
    return credited.groupBy("pokemon_id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("players"),
        F.sum("rows").alias("rows"),
    )


def approx_event_size_quantiles(tournaments: DataFrame, cfg: ScoringConfig = AS_CODED, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of the printed player count per tier and format."""
    return (
        tournaments.select(tier_of("event_name", cfg).alias("event_type"), "format", "num_players")
        .groupBy("event_type", "format")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.percentile_approx("num_players", 0.5, accuracy).cast("int").alias("p50"),
            F.percentile_approx("num_players", 0.9, accuracy).cast("int").alias("p90"),
        )
    )


def event_size_mismatch(tournaments: DataFrame, standings: DataFrame) -> DataFrame:
    """Events whose printed player count differs from their distinct players listed."""
    listed = standings.groupBy("event_id").agg(F.count_distinct("player_name").alias("listed"))
    return (
        tournaments.select("event_id", F.col("num_players").alias("printed"))
        .join(listed, "event_id", "left")
        .select("event_id", "printed", F.coalesce(F.col("listed"), F.lit(0)).cast("bigint").alias("listed"))
        .where(F.col("printed") != F.col("listed"))
    )


def winner_mismatch(tournament_index: DataFrame, event_standings: DataFrame) -> DataFrame:
    """Events whose printed winner is none of the players placed first on their standings."""
    firsts = (
        event_standings.where(parse_int("placement") == 1)
        .groupBy("event_id")
        .agg(F.array_sort(F.collect_set("player")).alias("first_players"))
    )
    joined = tournament_index.select("event_id", "winner").join(firsts, "event_id", "left")
    players = F.coalesce(F.col("first_players"), F.array().cast("array<string>"))
    return joined.select("event_id", "winner", players.alias("first_players")).where(
        ~F.coalesce(F.array_contains(F.col("first_players"), F.col("winner")), F.lit(False))
    )


def unmatched_team_names(scored: DataFrame, catalog: DataFrame) -> DataFrame:
    """Scored raw names that resolve to no species."""
    scored = computed_once(scored)
    pairs = name_pairs(scored, catalog).select(F.col("raw_name").alias("pokemon_name")).distinct()
    return scored.join(pairs, "pokemon_name", "left_anti").select("pokemon_name", "greatness_metric", "longevity")


def multi_species_names(raw_names: DataFrame, catalog: DataFrame, name_col: str = "raw_name") -> DataFrame:
    """Raw names that credit two or more species, with their sorted ids."""
    names = raw_names.select(F.col(name_col).alias("raw_name")).where(F.col("raw_name").isNotNull()).distinct()
    return (
        affix_pairs(names, catalog)
        .groupBy("raw_name")
        .agg(F.count(F.lit(1)).alias("n_species"), F.array_sort(F.collect_set("pokemon_id")).alias("pokemon_ids"))
        .where(F.col("n_species") >= 2)
    )


def orphan_standings(standings: DataFrame, tournaments: DataFrame, tournament_index: DataFrame) -> DataFrame:
    """Standings of events missing from the tournaments table, per event."""
    per_event = standings.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(F.col("placement") == 1, 1).otherwise(0)).cast("bigint").alias("n_winner_rows"),
    )
    indexed = tournament_index.select("event_id").distinct().withColumn("has_index_row", F.lit(True))
    return (
        per_event.join(tournaments.select("event_id"), "event_id", "left_anti")
        .join(indexed, "event_id", "left")
        .select("event_id", "n_rows", "n_winner_rows", F.coalesce("has_index_row", F.lit(False)).alias("has_index_row"))
    )


def catalog_duplicate_names(catalog: DataFrame) -> DataFrame:
    """Species names held by several catalog rows, with their ids."""
    return (
        catalog.where(F.col("pokemon_name").isNotNull())
        .groupBy("pokemon_name")
        .agg(F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_list("pokemon_id")).alias("pokemon_ids"))
        .where(F.col("n") >= 2)
    )


def species_credit_breakdown(name_totals: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each (species, raw name) credit with the name's contribution to the species' score.

    ``name_totals`` is the per-name result of the leaderboard (score_tenths,
    longevity), so contributions sum exactly to the ranked scores.
    """
    named = name_totals.select(F.col("pokemon_name").alias("raw_name"), "score_tenths", "longevity")
    weighted = name_multiplicity(named, catalog)
    return credit_species(weighted, catalog, "raw_name").select(
        "pokemon_id",
        "raw_name",
        tenths_to_score(F.col("score_tenths") * F.col("name_factor")).alias("contribution"),
        "longevity",
    )


def species_appearances_by_format(
    standings: DataFrame, tournaments: DataFrame, catalog: DataFrame, cfg: ScoringConfig = AS_CODED
) -> DataFrame:
    """Team appearances and top-8 appearances of each species per format."""
    per_name = (
        _entries(standings, tournaments, cfg)
        .where(F.col("pokemon_name").isNotNull())
        .groupBy("pokemon_name", "format")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.when(F.col("placement") <= cfg.top_placement, 1).otherwise(0)).alias("n_top"),
        )
    )
    return (
        credit_species(per_name, catalog)
        .groupBy("pokemon_id", "format")
        .agg(
            F.sum("n").cast("bigint").alias("appearances"),
            F.sum("n_top").cast("bigint").alias("top8_appearances"),
        )
    )


def species_longevity_by_format(
    standings: DataFrame, tournaments: DataFrame, catalog: DataFrame, cfg: ScoringConfig = AS_CODED
) -> DataFrame:
    """Per ranked species and format: whether it reached a top 8, and whether that counts for its longevity.

    Longevity is counted per raw name and a species has that of its best name
    (``longevity_name``, the smallest of equals), so a top 8 of another name is
    reached but not counted. Events without a format make nothing true.
    """
    formats = sorted({fmt for _, fmt in cfg.ruleset_formats})
    top = standings.where((F.col("placement") <= cfg.top_placement) & F.col("pokemon_name").isNotNull())
    per_name = (
        top.select("event_id", "pokemon_name")
        .join(tournaments.select("event_id", "format"), "event_id", "left")
        .groupBy("pokemon_name")
        .agg(F.collect_set("format").alias("formats"))
    )
    per_species = (
        credit_species(per_name, catalog)
        .groupBy("pokemon_id")
        .agg(
            F.min(F.struct((-F.size("formats")).alias("fewer"), "pokemon_name", "formats")).alias("best"),
            F.flatten(F.collect_set("formats")).alias("reached"),
        )
    )
    return per_species.withColumn("format", F.explode(F.array(*map(F.lit, formats)))).select(
        "pokemon_id",
        "format",
        F.array_contains("reached", F.col("format")).alias("reached_top8"),
        F.col("best.pokemon_name").alias("longevity_name"),
        F.array_contains("best.formats", F.col("format")).alias("counted"),
    )


def positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add 1-based positions in ``order`` without gathering the rows in one task.

    The rows are range-partitioned by the order; each partition numbers its
    own rows, and a tiny table of per-partition counts gives the offsets. Both
    read one materialised copy, since a second run may cut the ranges elsewhere.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_part", "inner")
        .withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("int"))
        .drop("_part", "_local", "_offset")
    )


def leaderboard_preset_diff(coded: DataFrame, documented: DataFrame) -> DataFrame:
    """Species by species: score and position under both presets, and whether wins differ."""
    order = [F.col("greatness_metric").desc(), F.col("pokemon_id").asc()]
    wins = ["times_won_world", "times_won_international", "times_won_national", "times_won_regional", "times_won_other"]
    a = positions(coded, order, "rank_coded").select(
        "pokemon_id", F.col("greatness_metric").alias("greatness_coded"), "rank_coded", *[F.col(w).alias("a_" + w) for w in wins]
    )
    b = positions(documented, order, "rank_documented").select(
        "pokemon_id",
        F.col("greatness_metric").alias("greatness_documented"),
        "rank_documented",
        *[F.col(w).alias("b_" + w) for w in wins],
    )
    changed = F.lit(False)
    for w in wins:
        changed = changed | ~F.col("a_" + w).eqNullSafe(F.col("b_" + w))
    return a.join(b, "pokemon_id", "full").select(
        "pokemon_id", "greatness_coded", "greatness_documented", "rank_coded", "rank_documented", changed.alias("wins_changed")
    )


def player_results(standings: DataFrame, tournaments: DataFrame, cfg: ScoringConfig = AS_CODED) -> DataFrame:
    """Per player name: events entered, events won, top-8 finishes, best placement, formats played.

    Standings hold one row per team member, so each (event, player) pair is
    first reduced to one entry (map-side combined), and the per-player counts
    are then plain sums over entries. Orphan events count as entries without
    a format.
    """
    formats = tournaments.select("event_id", "format")
    entries = (
        standings.groupBy("event_id", "player_name")
        .agg(F.min("placement").alias("placement"))
        .join(formats, "event_id", "left")
    )
    return entries.groupBy("player_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum(F.when(F.col("placement") == 1, 1).otherwise(0)).cast("bigint").alias("wins"),
        F.sum(F.when(F.col("placement") <= cfg.top_placement, 1).otherwise(0)).cast("bigint").alias("top8"),
        F.min("placement").alias("best_placement"),
        F.count_distinct("format").alias("formats"),
    )

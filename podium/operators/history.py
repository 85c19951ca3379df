"""The species ranking as it stood at the end of each year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.config import AS_CODED, ScoringConfig
from podium.functions.columns import appearance_points_of, col, tenths_to_score
from podium.operators.matching import credit_species
from podium.operators.scoring import event_tiers, name_multiplicity

MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")


def event_year(event_date: str | Column = "event_date") -> Column:
    """The year of a printed date such as '7 Mar 16' (2016); NULL where the text is no such date.

    Case and surrounding white space don't matter.
    """
    parts = F.split(F.regexp_replace(F.lower(col(event_date)), r"^\s+|\s+$", ""), " ")
    month = F.array_position(F.array(*map(F.lit, MONTHS)), F.get(parts, 1)).cast("string")
    numbers = F.concat_ws("-", F.concat(F.lit("20"), F.get(parts, 2)), month, F.get(parts, 0))
    plain = F.array_join(parts, " ").rlike("^[0-9]{1,2} [a-z]{3} [0-9]{2}$")
    return F.when(plain, F.year(F.try_to_timestamp(numbers, F.lit("yyyy-M-d"))))


def leaderboard_history(
    standings: DataFrame, tournaments: DataFrame, catalog: DataFrame, tournament_index: DataFrame, cfg: ScoringConfig = AS_CODED
) -> DataFrame:
    """Every species' score, longevity and position at the end of each year.

    Years run up to the latest readable date of the index; a year without events
    repeats the one before. The standings are read once and reduced to one row per raw name, year and
    format; a name's points and formats up to a year follow from these few rows.
    Names are matched to species before the years are laid out. Standings
    whose event has no readable date are left out; those of events without a
    ruleset count without a format.
    """
    dated = tournament_index.select("event_id", event_year().alias("year")).where("year is not null")
    last = dated.agg(F.max("year")).first()[0]
    rows = standings.join(dated, "event_id").join(event_tiers(tournaments, cfg), "event_id", "left")
    top = F.coalesce(F.col("placement") <= cfg.top_placement, F.lit(False))
    yearly = rows.groupBy("pokemon_name", "year", "format").agg(F.sum(appearance_points_of("event_type", "placement", cfg)).alias("points"), F.max(top).alias("top"))
    names = (
        yearly.groupBy(F.col("pokemon_name").alias("raw_name"))
        .agg(F.collect_list(F.struct("year", "format", "points", "top")).alias("seen"), F.min(F.when(F.col("top"), F.col("year"))).alias("ranked_from"))
        .where("ranked_from is not null")
    )
    until = F.filter("seen", lambda one: one.year <= F.col("year"))
    formats = F.array_compact(F.transform(F.filter("until", lambda one: one.top), lambda one: one.format))
    by_year = (
        credit_species(name_multiplicity(names, catalog), catalog, "raw_name")
        .withColumn("year", F.explode(F.sequence("ranked_from", F.lit(last).cast("int"))))
        .withColumn("until", until)
        .withColumn("longevity", F.size(F.array_distinct(formats)).cast("long"))
        .withColumn("points", F.aggregate("until", F.lit(0).cast("long"), lambda total, one: total + one.points))
        .groupBy("year", "pokemon_id")
        .agg(
            F.sum(F.col("points") * (10 + F.col("longevity")) * F.col("name_factor")).alias("tenths"),
            F.max("longevity").alias("longevity"),
        )
    )
    # a window partition is one year's species
    place = F.row_number().over(Window.partitionBy("year").orderBy(F.col("tenths").desc(), "pokemon_id"))
    return by_year.select("year", "pokemon_id", place.alias("position"), tenths_to_score("tenths").alias("greatness_metric"), "longevity")

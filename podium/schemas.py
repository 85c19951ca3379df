"""Declared schemas of the inputs and of the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

# --- extracted inputs -------------------------------------------------------

SPECIES = T.StructType(
    [
        T.StructField("pokemon_id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("type_1", T.StringType()),
        T.StructField("type_2", T.StringType()),
        T.StructField("img_url", T.StringType()),
    ]
)

TOURNAMENT_INDEX = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_date", T.StringType()),
        T.StructField("event_country", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("num_players", T.StringType()),
        T.StructField("winner", T.StringType()),
    ]
)

EVENT_RULESETS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ruleset", T.StringType()),
    ]
)

EVENT_STANDINGS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("placement", T.StringType()),
        T.StructField("player", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("team", T.ArrayType(T.StringType())),
        T.StructField("row_pos", T.IntegerType()),
    ]
)

CRAWL_PAGES = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("html", T.StringType()),
    ]
)

# --- parsed HTML ------------------------------------------------------------

CELL = T.StructType(
    [
        T.StructField("text", T.StringType()),
        T.StructField("span_titles", T.ArrayType(T.StringType())),
        T.StructField("href", T.StringType()),
        T.StructField("img_src", T.StringType()),
    ]
)

# --- stored tables ----------------------------------------------------------

TOURNAMENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_date", T.StringType()),
        T.StructField("event_country", T.StringType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("num_players", T.IntegerType()),
        T.StructField("winner", T.StringType()),
        T.StructField("format", T.StringType()),
    ]
)

STANDINGS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("placement", T.IntegerType()),
        T.StructField("player_name", T.StringType()),
        T.StructField("player_country", T.StringType()),
        T.StructField("pokemon_name", T.StringType()),
    ]
)

CATALOG = T.StructType(
    [
        T.StructField("pokemon_id", T.IntegerType()),
        T.StructField("pokemon_name", T.StringType()),
        T.StructField("type_1", T.StringType()),
        T.StructField("type_2", T.StringType()),
        T.StructField("img_url", T.StringType()),
    ]
)

SCORE = T.DecimalType(20, 2)

RANKING = T.StructType(
    [
        T.StructField("pokemon_id", T.IntegerType()),
        T.StructField("pokemon_name", T.StringType()),
        T.StructField("type_1", T.StringType()),
        T.StructField("type_2", T.StringType()),
        T.StructField("greatness_metric", SCORE),
        T.StructField("gen", T.IntegerType()),
        T.StructField("longevity", T.LongType()),
        T.StructField("times_won_world", T.LongType()),
        T.StructField("times_won_international", T.LongType()),
        T.StructField("times_won_national", T.LongType()),
        T.StructField("times_won_regional", T.LongType()),
        T.StructField("times_won_other", T.LongType()),
        T.StructField("img_url", T.StringType()),
    ]
)

# Primary keys of the stored tables.
TOURNAMENTS_KEY = ("event_id",)
STANDINGS_KEY = ("event_id", "placement", "player_name", "pokemon_name")
CATALOG_KEY = ("pokemon_id",)
RANKING_KEY = ("pokemon_id",)

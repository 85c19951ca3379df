"""Readers for the tables extracted from the results and species sites.

Each table is one Parquet dataset named after it inside a base folder, and is
read with its declared schema so that a changed file fails loudly instead of
silently changing types.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from podium import schemas

EXTRACT_SCHEMAS: dict[str, T.StructType] = {
    "species": schemas.SPECIES,
    "tournament_index": schemas.TOURNAMENT_INDEX,
    "event_rulesets": schemas.EVENT_RULESETS,
    "event_standings": schemas.EVENT_STANDINGS,
    "crawl_pages": schemas.CRAWL_PAGES,
    "recrawl_pages": schemas.CRAWL_PAGES,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table of ``base_dir`` with its declared schema."""
    return spark.read.schema(EXTRACT_SCHEMAS[name]).parquet(table_path(base_dir, name))


@dataclass(frozen=True)
class Extracts:
    """The four extracted tables one leaderboard run starts from."""

    tournament_index: DataFrame
    event_rulesets: DataFrame
    event_standings: DataFrame
    species: DataFrame


def read_extracts(spark: SparkSession, base_dir: str) -> Extracts:
    return Extracts(
        tournament_index=read_table(spark, base_dir, "tournament_index"),
        event_rulesets=read_table(spark, base_dir, "event_rulesets"),
        event_standings=read_table(spark, base_dir, "event_standings"),
        species=read_table(spark, base_dir, "species"),
    )

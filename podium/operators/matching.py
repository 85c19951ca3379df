"""Resolve raw team-member names to catalog species.

A raw name credits a species when it equals the species name, ends with a
space and that name, or starts with that name and a space. Instead of testing
every (name, species) pair, each distinct raw name is expanded into the runs
of its space-separated words that start at its first word or end at its last
one; a species matches exactly when its name is one of those runs, so the
match becomes an equi-join on the run text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.columns import col


def affix_keys(name: str | Column) -> Column:
    """Distinct word runs of a name that begin at its first word or end at its last.

    Words are split on U+0020 only and empty words are kept, so 'Arbo ' yields
    'Arbo', 'Arbo ' and ''. Explode them in the expression that builds them: the
    optimizer filters the rows of a generator over a column, and would build the
    keys once more for that below the aggregation that makes the names distinct.
    """
    words = F.split(col(name), " ", -1)
    n = F.size(words)
    positions = F.sequence(F.lit(1), n)
    prefixes = F.transform(positions, lambda i: F.array_join(F.slice(words, 1, i), " "))
    suffixes = F.transform(positions, lambda i: F.array_join(F.slice(words, i, n - i + 1), " "))
    return F.array_distinct(F.concat(prefixes, suffixes))


def affix_pairs(raw_names: DataFrame, catalog: DataFrame, name_col: str = "raw_name") -> DataFrame:
    """Matching (raw name, species) pairs only: raw_name, pokemon_id, species_name.

    ``raw_names`` must hold each name once; NULL names and NULL species names
    match nothing.
    """
    keys = (
        raw_names.where(F.col(name_col).isNotNull())
        .withColumn("_key", F.explode(affix_keys(name_col)))
        .select(F.col(name_col).alias("raw_name"), "_key")
    )
    species = (
        catalog.where(F.col("pokemon_name").isNotNull()).select(
            "pokemon_id", F.col("pokemon_name").alias("species_name")
        )
    )
    return keys.join(species, keys["_key"] == species["species_name"], "inner").select(
        "raw_name", "pokemon_id", "species_name"
    )


def credit_species(rows: DataFrame, catalog: DataFrame, name_col: str = "pokemon_name") -> DataFrame:
    """``rows`` with one row per species its name credits (pokemon_id, species_name); inner.

    The affix keys are built on the rows themselves, so when ``rows`` is
    already one row per name (an aggregate) the match needs no second pass
    over its input. Rows whose name credits nothing are dropped.
    """
    species = (
        catalog.where(F.col("pokemon_name").isNotNull()).select(
            "pokemon_id", F.col("pokemon_name").alias("species_name")
        )
    )
    keyed = rows.where(F.col(name_col).isNotNull()).withColumn("_key", F.explode(affix_keys(name_col)))
    return keyed.join(species, keyed["_key"] == species["species_name"], "inner").drop("_key")


def affix_name_join(raw_names: DataFrame, catalog: DataFrame, name_col: str = "raw_name") -> DataFrame:
    """Every raw name with each species it matches; unmatched names get one NULL row."""
    names = raw_names.select(F.col(name_col).alias("raw_name")).where(F.col("raw_name").isNotNull()).distinct()
    pairs = affix_pairs(names, catalog)
    return names.join(pairs, "raw_name", "left").select("raw_name", "pokemon_id", "species_name")


def catalog_name_counts(catalog: DataFrame) -> DataFrame:
    """How many catalog rows hold each exact name: pokemon_name, name_rows."""
    return (
        catalog.where(F.col("pokemon_name").isNotNull())
        .groupBy("pokemon_name")
        .agg(F.count(F.lit(1)).alias("name_rows"))
    )


def lookup_catalog_exact(scored: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each scored raw name with every catalog row of exactly its name (or one NULL row)."""
    c = catalog.select("pokemon_id", "pokemon_name", "type_1", "type_2")
    return scored.join(c, "pokemon_name", "left").select(
        "pokemon_id", "pokemon_name", "greatness_metric", "type_1", "type_2", "longevity"
    )

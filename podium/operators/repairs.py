"""Which species an unmatched team-member name was meant to name."""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from podium.operators.matching import affix_keys
from podium.sinks.store import computed_once

# the task carries its code, so that executors need no installed package
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Names without accents, case and extra white space. Spark has no function for Unicode decomposition."""

    def plain(name: str) -> str:
        bare = "".join(c for c in unicodedata.normalize("NFD", name) if not unicodedata.category(c).startswith("M"))
        return re.sub(r"\s+", " ", bare.lower()).strip()

    return names.map(plain, na_action="ignore")


def with_fewer_characters(text: Column, most: int) -> Column:
    """The text and all that is left of it when up to ``most`` of its characters are deleted."""
    found = F.array(text)
    for _ in range(most):
        shorter = F.transform(
            found,
            lambda one: F.transform(F.sequence(F.lit(0), F.length(one)), lambda i: F.concat(F.substr(one, F.lit(1), i), F.substr(one, i + 2))),
        )
        found = F.array_distinct(F.concat(found, F.flatten(shorter)))
    return found


def team_name_repairs(unmatched: DataFrame, catalog: DataFrame, most: int = 1) -> DataFrame:
    """The catalog rows nearest to each unmatched name, if they are at most ``most`` edits away.

    A name is compared by the runs of its words that begin at its first or end at
    its last one. Two texts so many edits apart have a text in common once each
    has lost as many characters, so candidates come from an equi-join and only
    they are measured. A name without a species near enough has one row of NULLs.
    """
    names = computed_once(unmatched.select(F.col("pokemon_name").alias("raw_name"), "greatness_metric"))
    parts = names.select("raw_name", plain_name("raw_name").alias("_plain")).select("raw_name", F.explode(affix_keys("_plain")).alias("part"))
    species = catalog.select("pokemon_id", F.col("pokemon_name").alias("species_name"), plain_name("pokemon_name").alias("plain"))
    left = parts.select("raw_name", "part", F.explode(with_fewer_characters(F.col("part"), most)).alias("_key"))
    right = species.where("plain is not null").select("*", F.explode(with_fewer_characters(F.col("plain"), most)).alias("_key"))
    near = (
        left.join(right, "_key")
        .groupBy("raw_name", "pokemon_id", "species_name")
        .agg(F.min(F.levenshtein("part", "plain")).alias("distance"))
        .where(F.col("distance") <= most)
    )
    least = near.groupBy("raw_name").agg(F.min("distance").alias("distance"))
    return names.join(near.join(least, ["raw_name", "distance"]), "raw_name", "left").select(
        "raw_name", "pokemon_id", "species_name", "distance", "greatness_metric"
    )

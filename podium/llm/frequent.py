"""Joins on keys of which a few may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key that holds more than one in so many rows is frequent, so there are fewer such keys than this.
SHARES = 500


def join_frequent(rows: DataFrame, per_key: DataFrame, key: list[str]) -> DataFrame:
    """Join ``rows`` with what is known of each key; rows whose key is missing there are left out.

    ``per_key`` has one row per key, whose column n says how many rows hold it.
    Rows of the frequent keys stay where they are and look their key up in a
    table of at most ``SHARES`` rows; only the others are dealt out by key. Both
    inputs are read twice, so they should be stored.
    """
    total = per_key.agg(F.sum("n")).first()[0] or 0
    often = F.broadcast(per_key.where(F.col("n") * SHARES > total).drop("n"))
    seldom = per_key.where(F.col("n") * SHARES <= total).drop("n")
    usual = rows.join(often.select(*key), key, "left_anti").join(seldom, key)
    return usual.unionByName(rows.join(often, key))

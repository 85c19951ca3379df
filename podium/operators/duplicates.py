"""Tournaments that were reported twice under different ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.functions.columns import with_strict_int
from podium.operators.clean import standings_row

RESULT = ["placement", "player"]


def duplicate_events(event_standings: DataFrame, least_percent: int = 80) -> DataFrame:
    """Pairs of events of whose results ``least_percent`` or more are shared, with their similarity.

    A result is a (placement, player) pair; repeated rows count once. Results
    that one event alone has are counted out first: an event with too many of
    them has no duplicate, and few events are left. Of these, two that are
    similar enough share one of the rarest results of each, so pairs are formed on
    those few results only and then compared in full.
    """
    read = with_strict_int(event_standings, "placement", "_place", "placement", standings_row())
    results = read.select("event_id", F.col("_place").alias("placement"), "player").distinct()
    holders = results.groupBy(*RESULT).agg(F.count("*").alias("events"))
    rated = results.join(holders, RESULT)
    enough = F.sum(F.when(F.col("events") > 1, 1).otherwise(0)) * 100 >= F.count("*") * least_percent
    sizes = rated.groupBy("event_id").agg(F.count("*").alias("size"), enough.alias("enough")).where("enough").drop("enough")
    left = rated.join(sizes, "event_id")

    rarest = Window.partitionBy("event_id").orderBy("events", *RESULT)
    # an event that shares so many results misses at most size - needed, so one of size - needed + 1 is shared
    needed = F.ceil(F.col("size") * least_percent / 100)
    looked_up = left.withColumn("_rank", F.row_number().over(rarest)).where(F.col("_rank") <= F.col("size") - needed + 1)
    a, b = (looked_up.select(*RESULT, F.col("event_id").alias(f"event_id_{side}"), F.col("size").alias(f"size_{side}")) for side in "ab")
    fits = F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * least_percent
    pairs = a.join(b, RESULT).where((F.col("event_id_a") < F.col("event_id_b")) & fits).drop(*RESULT).distinct()

    of_a = left.select(F.col("event_id").alias("event_id_a"), *RESULT)
    of_b = left.select(F.col("event_id").alias("event_id_b"), *RESULT)
    union = F.col("size_a") + F.col("size_b") - F.col("shared")
    return (
        pairs.join(of_a, "event_id_a")
        .join(of_b, ["event_id_b", *RESULT])
        .groupBy("event_id_a", "event_id_b", "size_a", "size_b")
        .agg(F.count("*").alias("shared"))
        .where(F.col("shared") * 100 >= union * least_percent)
        .select("event_id_a", "event_id_b", "shared", (F.col("shared") / union).alias("similarity"))
    )

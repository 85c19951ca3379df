"""Global positions stay complete whatever the number of rows and partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from podium.operators.analytics import positions


def test_every_position_once_on_many_rows(spark):
    n = 500_000
    rows = spark.range(n).select("id", (F.xxhash64("id") % 1000).alias("score"))
    found = positions(rows, [F.col("score").desc(), F.col("id").asc()])
    summary = found.agg(F.count("*"), F.count_distinct("position"), F.min("position"), F.max("position")).first()
    assert tuple(summary) == (n, n, 1, n)

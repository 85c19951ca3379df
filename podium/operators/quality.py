"""Data-quality checks run before anything is written."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.functions.columns import event_url, parse_int


# Name of a boolean column a cleaning step may add to flag rows whose key is
# held by several source rows; such tables are validated row by row.
KEY_COLLISION = "_key_collision"


class ValidationError(ValueError):
    """A table breaks its primary key or holds text its column type cannot take."""


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that contain a NULL or are held by more than one row, with their count n.

    NULLs compare equal to each other here, so all rows with the same NULL
    pattern form one reported key.
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), F.max(any_null).alias("_null_key"))
        .where((F.col("n") > 1) | F.col("_null_key"))
        .drop("_null_key")
    )


def int_conversion_failures(
    df: DataFrame, table_name: str, column_name: str, event_id: str | None, row_pos: str | None
) -> DataFrame:
    """Rows whose text in ``column_name`` is not a plain integer within int range."""
    return df.where(parse_int(column_name).isNull()).select(
        F.lit(table_name).alias("table_name"),
        F.lit(column_name).alias("column_name"),
        (F.col(event_id) if event_id else F.lit(None)).cast("bigint").alias("event_id"),
        (F.col(row_pos) if row_pos else F.lit(None)).cast("int").alias("row_pos"),
        F.col(column_name).alias("value"),
    )


def conform_schema(tournament_index: DataFrame, event_standings: DataFrame) -> DataFrame:
    """Every text value that cannot be read as the integer its stored column requires."""
    return int_conversion_failures(
        tournament_index, "tournament_index", "num_players", "event_id", None
    ).unionByName(int_conversion_failures(event_standings, "event_standings", "placement", "event_id", "row_pos"))


def row_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows flagged by ``KEY_COLLISION`` or holding a NULL key part (no shuffle needed)."""
    bad = F.col(KEY_COLLISION)
    for k in keys:
        bad = bad | F.col(k).isNull()
    return df.where(bad).select(*keys)


def assert_keys(tables: Mapping[str, tuple[DataFrame, Sequence[str]]], examples: int = 5) -> None:
    """Raise ``ValidationError`` if any table breaks its key.

    Tables carrying a ``KEY_COLLISION`` column were already grouped by their
    key and are checked row by row; others are grouped by their key here. Only
    a handful of offending keys are brought back to the driver, with the event's
    URL where the key has one.
    """
    problems = []
    for name, (df, keys) in tables.items():
        if KEY_COLLISION in df.columns:
            bad = row_key_violations(df, keys)
        else:
            bad = key_violations(df, keys)
        if "event_id" in keys:
            bad = bad.withColumn("url", event_url())
        bad = bad.limit(examples).collect()
        if bad:
            shown = "; ".join(str(r.asDict()) for r in bad)
            problems.append(f"{name}: key ({', '.join(keys)}) violated, e.g. {shown}")
    if problems:
        raise ValidationError(" | ".join(problems))

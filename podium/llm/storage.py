"""Intermediate tables that outlive the executors that computed them."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder all executors share: the session's ``spark.checkpoint.dir``.

    Only a local session may do without the setting; it gets a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        named = context.getConf().get("spark.checkpoint.dir")
        if named is None and not context.master.startswith("local["):
            raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
        context.setCheckpointDir(named or tempfile.mkdtemp(prefix="llm-checkpoints-"))
    return context.getCheckpointDir()


def stored(table: DataFrame) -> DataFrame:
    """Compute ``table`` once, keep its rows in the shared folder and read them from there."""
    shared_folder(table.sparkSession)
    return table.checkpoint()


def written(table: DataFrame) -> DataFrame:
    """Like ``stored``, for loops that derive a table from itself.

    A checkpoint keeps what the planner has concluded about its columns, which
    doubles with every turn of such a loop; a Parquet table starts afresh.
    """
    folder = f"{shared_folder(table.sparkSession)}/table-{uuid.uuid4()}"
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)

"""From raw documents to packed training sequences.

``STAGES`` lists the stages in order. Each takes the documents its predecessor
kept and returns those it keeps, with the same columns; the last returns the
pieces of the training sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm import languages, lines, mixing, near_duplicates, packing
from podium.llm.storage import shared_folder

#: A document whose main language holds a smaller share of its letters has no clear language.
LEAST_LANGUAGE_SHARE = 0.5
#: Documents of this similarity, in percent, or more are copies of each other.
LEAST_COPY_PERCENT = 80


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, or without a main language."""
    found = languages.identify(docs, languages.train(docs))
    return found.where((F.col("lang_pred") != languages.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SHARE)).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of repeated line runs, and documents of which nothing is left."""
    left = lines.deduplicated(docs).where("n_deleted < n_lines or n_lines = 0")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates.

    Rows are one document when both doc_id and text are equal: different texts
    that share a doc_id, or have none, are grouped and kept each on their own.
    """
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    found = near_duplicates.near_duplicates(keyed.select(F.col("_row").alias("doc_id"), "text"), LEAST_COPY_PERCENT)
    groups = found.select(F.col("doc_id").alias("_row"), "component_id").distinct()
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = keyed.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(F.min(order).alias("first"))
    return keyed.join(first.select("first._row"), "_row", "left_semi").dropDuplicates(["_row"]).select(*docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Use documents less often where their domain has more than its target share, and none twice."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return mixing.mixed(docs, mixing.mixing_rates(docs, labels, most=1.0))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training sequences, piece by piece with their token ids."""
    return packing.pack(docs)


STAGES = [
    ("languages", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written once and read by the next."""
    folder = f"{shared_folder(spark)}/pipeline-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs

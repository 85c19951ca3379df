"""Corpus jobs: each reads its tables from a folder of Parquet datasets and returns its result."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from podium.llm import alignment, archives, fingerprints, languages, licenses, lines, mixing, near_duplicates, packing, personal_data, quality, simhash
from podium.llm.storage import shared_folder


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def find_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Identifiers, and terms that reveal them, in every document."""
    return personal_data.personal_data_report(_table(spark, base_dir, "documents"))


def judge_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality.quality_report(_table(spark, base_dir, "documents"))


def mix_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often to use each document so that good, poor and toxic text reach their target shares."""
    return mixing.mixing_rates(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def scan_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License phrases and notices in every document."""
    return licenses.license_report(_table(spark, base_dir, "documents"))


def fingerprint_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited form of it, and how alike they are."""
    return fingerprints.fingerprint_report(_table(spark, base_dir, "documents"))


def pack_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences."""
    return packing.pack(_table(spark, base_dir, "documents"), with_ids=False)


def deduplicate_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without later copies of repeated line runs."""
    return lines.deduplicated(_table(spark, base_dir, "documents"))


def group_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(_table(spark, base_dir, "documents"), least_percent=85)


def identify_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from four in five of them."""
    return languages.predict_languages(_table(spark, base_dir, "documents"))


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages into a new folder of WARC archives and report what they hold."""
    folder = f"{shared_folder(spark)}/archives-{uuid.uuid4()}"
    archives.write_archives(_table(spark, base_dir, "pages"), folder)
    return archives.resolved(archives.read_archives(spark, folder))


def align_vocabularies(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    return alignment.alignment_report(_table(spark, base_dir, "documents"))


def group_similar_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group that it belongs to."""
    return simhash.simhash_groups(_table(spark, base_dir, "documents"))

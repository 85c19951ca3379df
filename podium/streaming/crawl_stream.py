"""Continuous ingest of fetched pages with Structured Streaming.

Fetches arrive as new files of a crawl table. Each micro-batch:

1. keeps the latest usable fetch of each URL in the batch and parses those
   pages (each page is parsed once, when it arrives);
2. merges them into the parsed pages so far, a table in buckets of the URL: only
   the buckets the batch touches are read and written again, and a newer fetch of
   a URL replaces the older one while an older, late-arriving fetch is ignored;
3. recomputes the standings of the events whose detail page changed, again in
   the buckets of these events only, rebuilds tournaments and catalog from
   all index and species pages, and switches to all new versions together
   (validated before). Events whose detail page has not arrived yet are held back
   instead of failing the stream.

Progress lives in the stream's checkpoint folder, and a batch adds nothing to
tables that hold its pages already, so a batch replayed after a failure, a stop or a
restart leaves the same tables. Once every page has been read, the tables equal
those of a one-shot ingest of the same crawl.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium import schemas
from podium.config import AS_CODED, ScoringConfig
from podium.functions.columns import detail_event_id
from podium.operators.clean import standings_table
from podium.plans.crawl import stage_standings, tables_from_parsed
from podium.plans.leaderboard import leaderboard
from podium.plans.refresh import BASE_KEYS, materialise, publish
from podium.sinks.store import ParquetStore
from podium.sources import pages as P

STATE_TABLE = "crawl_parsed"
FILES_TABLE = "crawl_files"


def read_crawl_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of a crawl table with its declared schema.

    ``path`` may be a folder of Parquet files or a single Parquet file (then
    its folder is watched for that file name).
    """
    reader = spark.readStream.schema(schemas.CRAWL_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, name = path.rstrip("/").rsplit("/", 1)
    files = spark.read.schema(schemas.CRAWL_PAGES).parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + name):
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _files(spark: SparkSession, path: str) -> DataFrame:
    """Path, size and modification time of every file of the crawl; no contents are read."""
    found = spark.read.format("binaryFile").load(path)
    return found.select(F.col("path").alias("file"), F.col("length").alias("size"), F.col("modificationTime").alias("changed_at"))


def _files_read(store: ParquetStore) -> DataFrame | None:
    """The files that the store's stream was started on so far, as they were then."""
    try:
        return store.spark.read.parquet(f"{store.root}/{FILES_TABLE}")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def files_replaced(store: ParquetStore, path: str) -> bool:
    """Whether a crawl file that the store's stream has read was changed or removed since.

    A stream reads every file once, so its tables then no longer stand for the
    crawl; a new store and checkpoint have to start over.
    """
    read = _files_read(store)
    return read is not None and not read.join(_files(store.spark, path), ["file", "size", "changed_at"], "left_anti").isEmpty()


def _note_files(store: ParquetStore, path: str) -> None:
    files, read = _files(store.spark, path), _files_read(store)
    if read is not None:
        files = files.join(read, "file", "left_anti")
    if not files.isEmpty():
        files.write.mode("append").parquet(f"{store.root}/{FILES_TABLE}")


def newest_pages(stored: DataFrame | None, parsed: DataFrame) -> DataFrame:
    """The latest fetch of each URL; of equally late ones, the newly parsed."""
    pages = parsed.withColumn("_new", F.lit(True))
    if stored is not None:
        pages = pages.unionByName(stored.withColumn("_new", F.lit(False)))
    latest = Window.partitionBy("url").orderBy(F.col("fetched_at").desc(), F.col("_new").desc())
    return pages.withColumn("_rank", F.row_number().over(latest)).where("_rank = 1").drop("_rank", "_new")


def process_batch(
    store: ParquetStore, batch: DataFrame, cfg: ScoringConfig = AS_CODED, with_ranking: bool = False
) -> None:
    """One micro-batch: parse the batch's pages, merge them, republish the tables.

    The parsed pages and all tables switch to their new versions together, so a
    stop at any point leaves the state of the batch before.
    """
    parsed = materialise({"parsed": P.parse_pages(P.page_scan(batch))})["parsed"]
    if parsed.isEmpty():
        return
    merged = store.stage_changed(STATE_TABLE, "url", parsed, lambda stored: newest_pages(stored, parsed))
    accepted = merged.join(parsed.select("url", "fetched_at"), ["url", "fetched_at"], "left_semi")
    t = tables_from_parsed(store.staged(STATE_TABLE), cfg, strict=False)
    # an event's standings depend on its detail page alone
    changed = accepted.where("kind = 'detail'")
    events = materialise({"events": changed.select(detail_event_id("url").alias("event_id"))})["events"]
    staged = {
        STATE_TABLE: merged,
        "tournaments": store.stage("tournaments", t.tournaments),
        "standings": stage_standings(store, events, standings_table(P.extract_standings(changed))),
        "catalog": store.stage("catalog", t.catalog),
    }
    tables, keys = dict(staged), dict(BASE_KEYS)
    if with_ranking:
        tables["ranking"] = leaderboard(store.staged("standings"), staged["tournaments"], staged["catalog"], cfg)
        keys["ranking"] = schemas.RANKING_KEY
    publish(store, tables, keys, already_staged=list(staged))


def run_crawl_stream(
    spark: SparkSession,
    crawl_path: str,
    store: ParquetStore,
    checkpoint: str,
    cfg: ScoringConfig = AS_CODED,
    with_ranking: bool = False,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every crawl file not yet seen by ``checkpoint`` and stop (available-now trigger).

    A file that was read before is not read again, even if it was replaced;
    ``files_replaced`` tells so beforehand.
    """
    _note_files(store, crawl_path)
    stream = read_crawl_stream(spark, crawl_path, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(lambda df, _batch_id: process_batch(store, df, cfg, with_ranking))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()

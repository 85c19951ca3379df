"""Streaming ingest ends with the one-shot ingest's tables, whatever the batches and restarts."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from golden import extracts
from pages_render import render_crawl

from podium.plans import jobs
from podium.plans.crawl import crawl_leaderboard, ingest_crawl
from podium.sinks.store import ParquetStore
from podium.sources.pages import read_crawl
from podium.streaming.crawl_stream import process_batch, run_crawl_stream


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _split_crawl(spark, source: str, folder: str, parts: int) -> list[str]:
    """Write the crawl as ``parts`` files in fetch-time order; returns their paths."""
    crawl = read_crawl(spark, source).withColumn("_part", F.ntile(parts).over(Window.orderBy("fetched_at", "url")))
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/batch-{i:03d}"
        crawl.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_stream_in_batches_with_restart_equals_one_shot(spark, data_dir, scratch):
    source = str(data_dir / "sf0.001" / "crawl_pages.parquet")
    incoming = tempfile.mkdtemp(prefix="incoming-", dir=scratch)
    staged = tempfile.mkdtemp(prefix="staged-", dir=scratch)
    parts = _split_crawl(spark, source, staged, 4)
    store = ParquetStore(spark, tempfile.mkdtemp(prefix="stream-", dir=scratch))
    checkpoint = f"{store.root}/_checkpoint"

    # First two files arrive, the stream runs and stops; then the rest arrive and it restarts.
    for i, part in enumerate(parts):
        spark.read.parquet(part).write.parquet(f"{incoming}/file-{i:03d}")
        if i in (1, 3):
            run_crawl_stream(spark, incoming + "/*", store, checkpoint, with_ranking=True, max_files_per_trigger=1)

    one_shot = ParquetStore(spark, tempfile.mkdtemp(prefix="oneshot-", dir=scratch))
    expected = ingest_crawl(one_shot, read_crawl(spark, source))
    want = {name: _bag(getattr(expected, name)) for name in ("standings", "tournaments", "catalog")}
    for name, rows in want.items():
        assert _bag(store.read(name)) == rows, name
    ranking = _bag(crawl_leaderboard(one_shot, read_crawl(spark, source)))
    assert _bag(store.read("ranking")) == ranking

    # A restart with nothing new changes nothing.
    run_crawl_stream(spark, incoming + "/*", store, checkpoint, with_ranking=True)
    assert _bag(store.read("standings")) == want["standings"]
    assert _bag(store.read("ranking")) == ranking


def test_a_stop_while_a_batch_is_written_loses_no_pages(spark, scratch, monkeypatch):
    """The pages are made up for the test."""
    store = ParquetStore(spark, tempfile.mkdtemp(prefix="stopped-", dir=scratch))

    def crawl(player: str, *events: int):
        rows = [(e, "1", player, ["Coro"]) for e in events]
        return render_crawl(spark, extracts(spark, events=[(e, "Lima Open", "VGC 2016") for e in events], standings=rows))

    def players() -> dict[int, str]:
        return {r.event_id: r.player_name for r in store.read("standings").collect()}

    process_batch(store, crawl("Ann", *range(1, 40)))
    later = crawl("Bob", 3, 50).withColumn("fetched_at", F.expr("fetched_at + interval 1 day"))
    for moment in ("stage", "switch"):
        with monkeypatch.context() as stopped:
            stopped.setattr(store, moment, lambda *a: (_ for _ in ()).throw(KeyboardInterrupt))
            with pytest.raises(KeyboardInterrupt):
                process_batch(store, later)
        assert players() == {e: "Ann" for e in range(1, 40)}
    process_batch(store, later)
    process_batch(store, crawl("Late", 3))
    assert players() == {e: "Ann" for e in range(1, 40)} | {3: "Bob", 50: "Bob"}


def test_a_replaced_crawl_is_read_anew(spark, scratch):
    """The pages are made up for the test."""
    base = tempfile.mkdtemp(prefix="replaced-", dir=scratch)

    def streamed(player: str) -> list[str]:
        crawl = render_crawl(spark, extracts(spark, events=[(1, "Lima Open", "VGC 2016")], standings=[(1, "1", player, ["Coro"])]))
        crawl.write.mode("overwrite").parquet(f"{base}/crawl_pages.parquet")
        return [r["player_name"] for r in jobs.stream_crawl_ingest(spark, base).collect()]

    assert streamed("Ann") == ["Ann"]
    assert [r["player_name"] for r in jobs.stream_crawl_ingest(spark, base).collect()] == ["Ann"]
    assert streamed("Bob") == ["Bob"]

"""Parquet, catalog and JDBC stores; validated refresh leaves old tables on failure."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections import Counter
from types import SimpleNamespace

import pytest
from golden import extracts

from pyspark.sql import functions as F

from podium import schemas
from podium.operators.quality import ValidationError
from podium.plans.refresh import clean_extracts, load_extracts, publish
from podium.sinks.store import CatalogStore, JdbcStore, ParquetStore, default_table_root


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _stores(spark, scratch):
    name = uuid.uuid4().hex[:8]
    return [
        ParquetStore(spark, tempfile.mkdtemp(prefix="store-", dir=scratch)),
        CatalogStore(spark, f"podium_test_{name}"),
        JdbcStore(spark, f"jdbc:derby:memory:podium_{name};create=true"),
    ]


def test_append_matches_columns_by_name_and_keeps_duplicates(spark, scratch):
    rows = clean_extracts(extracts(spark)).tournaments
    for store in _stores(spark, scratch):
        store.overwrite("tournaments", spark.createDataFrame([], schemas.TOURNAMENTS))
        reordered = rows.select(*reversed(rows.columns))
        store.append("tournaments", reordered)
        store.append("tournaments", reordered)
        back = store.read("tournaments").select(*[f.name for f in schemas.TOURNAMENTS.fields])
        want = Counter({k: 2 * v for k, v in _bag(rows).items()})
        assert _bag(back) == want, store


def test_refresh_twice_gives_the_same_tables(spark, tmp_store):
    first = {k: _bag(v) for k, v in vars(load_extracts(tmp_store, extracts(spark))).items()}
    second = {k: _bag(v) for k, v in vars(load_extracts(tmp_store, extracts(spark))).items()}
    assert first == second
    assert sum(first["tournaments"].values()) == 6


def test_failed_validation_leaves_old_tables(spark, tmp_store):
    load_extracts(tmp_store, extracts(spark))
    before = _bag(tmp_store.read("standings"))
    broken = extracts(spark, standings=[(1, "1", "p1", ["Arbo"]), (1, "01", "p1", ["Arbo"])])
    with pytest.raises(ValidationError):
        load_extracts(tmp_store, broken)
    assert _bag(tmp_store.read("standings")) == before


def test_failed_cast_leaves_old_tables(spark, tmp_store):
    load_extracts(tmp_store, extracts(spark))
    before = _bag(tmp_store.read("tournaments"))
    broken = extracts(spark, standings=[(1, "1st", "p1", ["Arbo"])])
    with pytest.raises(Exception, match="1st"):
        load_extracts(tmp_store, broken)
    assert _bag(tmp_store.read("tournaments")) == before


def test_jdbc_round_trip_keeps_null_types(spark):
    store = JdbcStore(spark, f"jdbc:derby:memory:podium_{uuid.uuid4().hex[:8]};create=true")
    catalog = clean_extracts(extracts(spark)).catalog
    store.overwrite("catalog", catalog)
    store.overwrite("catalog", catalog)
    back = store.read("catalog")
    assert _bag(back) == _bag(catalog)


def test_a_failed_export_leaves_the_databases_rows(spark):
    store = JdbcStore(spark, f"jdbc:derby:memory:podium_{uuid.uuid4().hex[:8]};create=true")
    store.overwrite("numbers", spark.range(5))
    broken = spark.range(3).select(F.when(F.col("id") == 2, F.raise_error(F.lit("stop")).cast("long")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stop"):
        store.overwrite("numbers", broken)
    assert sorted(row.id for row in store.read("numbers").collect()) == [0, 1, 2, 3, 4]


def test_the_exported_ranking_equals_the_leaderboard(spark, tmp_store, data_dir):
    from podium.plans import jobs

    folder = str(data_dir / "sf0.001")
    database = JdbcStore(spark, f"jdbc:derby:memory:podium_{uuid.uuid4().hex[:8]};create=true")
    wanted = jobs.species_leaderboard(spark, folder, tmp_store)
    for _ in range(2):  # a rerun replaces the rows
        exported = jobs.export_leaderboard_jdbc(spark, folder, database, "best_species")
        assert exported.schema.simpleString() == wanted.schema.simpleString()
        assert _bag(exported) == _bag(wanted)


def test_a_failed_write_leaves_the_stored_tables(spark, tmp_store):
    tmp_store.overwrite("numbers", spark.range(5))
    before = tmp_store.read("numbers")
    broken = spark.range(3).select(F.raise_error(F.lit("stop")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stop"):
        publish(tmp_store, {"numbers": spark.range(9), "others": broken}, {})
    assert tmp_store.read("numbers").count() == 5 and not tmp_store.exists("others")
    publish(tmp_store, {"numbers": spark.range(9)}, {})
    assert tmp_store.read("numbers").count() == 9 and before.count() == 5


def test_appending_keeps_a_callers_rows(spark, tmp_store, data_dir):
    from podium.plans import jobs

    folder = str(data_dir / "sf0.001")
    once = jobs.table_append(spark, folder, tmp_store).count()
    assert jobs.table_append(spark, folder, tmp_store).count() == 2 * once


def _folders(store, name):
    return set(store.version(name).folders.items())


def test_a_change_by_key_rewrites_its_bucket_only(spark, tmp_store):
    rows = spark.range(1000).selectExpr("id as key", "0 as value")
    store = tmp_store

    def changed(keys, value):
        some = spark.createDataFrame([(k,) for k in keys], "key long")
        new = some.selectExpr("key", f"{value} as value")

        def change(stored):
            return rows if stored is None else stored.join(some, "key", "left_anti").unionByName(new)

        publish(store, {"numbers": store.stage_changed("numbers", "key", some, change)}, {"numbers": ["key"]}, already_staged=["numbers"])

    changed([], 0)
    before = _folders(store, "numbers")
    changed([7], 5)
    assert len(before - _folders(store, "numbers")) == 1
    changed([2000], 6)
    assert _bag(store.read("numbers")) == Counter([(i, 5 if i == 7 else 0) for i in range(1000)] + [(2000, 6)])


def test_storage_stays_bounded_and_recent_frames_valid(spark, tmp_store):
    frames = []
    for n in range(20):
        publish(tmp_store, {"numbers": spark.range(n)}, {})
        frames.append(tmp_store.read("numbers"))
    assert [frame.count() for frame in frames[-tmp_store.keep :]] == [17, 18, 19]
    assert len(os.listdir(f"{tmp_store.root}/numbers")) == tmp_store.keep


def test_another_stores_versions_are_left_alone(spark, tmp_store):
    tmp_store.overwrite("numbers", spark.range(5))
    before, other = tmp_store.read("numbers"), ParquetStore(spark, tmp_store.root)
    for n in range(6):
        other.overwrite("numbers", spark.range(n))
    assert before.count() == 5


def test_a_cluster_keeps_its_tables_in_a_mounted_warehouse():
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "file:/mnt/warehouse/"}, sparkContext=SimpleNamespace(master="spark://host:7077")
    )
    assert default_table_root(session) == "file:/mnt/warehouse/podium"

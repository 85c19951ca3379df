"""Table stores: where the tournaments, standings, catalog and ranking tables live.

Three kinds are supported, all through the ordinary DataFrame reader and
writer: a folder of Parquet datasets, tables of the session catalog, and a
JDBC database. Appends match columns by name; overwrites replace the whole
table.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators.quality import KEY_COLLISION


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


class TableStore:
    """Read, overwrite and append named tables."""

    spark: SparkSession

    def read(self, name: str) -> DataFrame:
        raise NotImplementedError

    def overwrite(self, name: str, df: DataFrame) -> None:
        raise NotImplementedError

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        """Compute a new version of a table without touching the current one; returns it."""
        ensure_checkpoint_dir(df.sparkSession)
        return df.checkpoint(eager=True)

    def stage_changed(self, name: str, key: str, changed: DataFrame, change: Callable[[DataFrame | None], DataFrame]) -> DataFrame:
        """Stage a version in which only rows with the ``changed`` values of ``key`` differ.

        ``change`` turns the stored rows (None without a table) into the new ones.
        Stores that can't keep a part of a table compute and return all rows.
        """
        return self.stage(name, change(self.read(name) if self.exists(name) else None))

    def discard(self) -> None:
        """Give up what was staged and not switched to."""

    def switch(self, staged: Mapping[str, DataFrame]) -> None:
        """Put staged tables in the place of the current ones."""
        for name, df in staged.items():
            self.overwrite(name, df.drop(KEY_COLLISION))

    def append(self, name: str, df: DataFrame) -> None:
        raise NotImplementedError

    def exists(self, name: str) -> bool:
        raise NotImplementedError

    def _by_name(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` with its columns in the stored table's order (appends match by name)."""
        target = self.read(name).columns
        given = {c.lower() for c in df.columns}
        missing = [c for c in target if c.lower() not in given]
        if missing:
            raise ValueError(f"cannot write to {name}: columns {missing} are missing")
        return df.select(*target)


class Version(NamedTuple):
    """Where the rows of a table are: one folder for each bucket of ``key``, or a single one without a key."""

    key: str | None
    buckets: int
    #: Folders by bucket; the folder of a table without buckets has the number -1.
    folders: dict[int, str]


class ParquetStore(TableStore):
    """Each version of a table is a set of Parquet folders under ``<root>/<name>``.

    ``<root>/_versions`` lists every switch to new versions, one file for all
    tables that switch together. A write that fails leaves no entry there, so
    the current versions stay current. A table that is changed by key
    (``stage_changed``) is kept in buckets, and a new version shares the folders
    of all buckets that did not change.

    After each switch, folders that this store object wrote are removed once
    none of the table's last ``keep`` versions uses them; frames read from these
    versions stay valid. What others wrote is never removed.
    """

    SWITCHES = "name string, key string, buckets int, bucket int, folder string, at long"

    def __init__(self, spark: SparkSession, root: str, keep: int = 3):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keep = keep
        self._staged: dict[str, Version] = {}
        #: Folders written by this object, and the latest versions seen by it, by table.
        self._written: dict[str, set[str]] = {}
        self._recent: dict[str, list[Version]] = {}

    def version(self, name: str) -> Version | None:
        """The table's current version; None if there is none."""
        try:
            switches = self.spark.read.schema(self.SWITCHES).parquet(f"{self.root}/_versions").where(F.col("name") == name)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        latest = switches.groupBy("at").agg(F.collect_list(F.struct("key", "buckets", "bucket", "folder")).alias("rows"))
        found = latest.agg(F.max_by("rows", "at")).first()[0]
        return found and Version(found[0].key, found[0].buckets, {row.bucket: row.folder for row in found if row.folder})

    def _frame(self, name: str, version: Version) -> DataFrame:
        return self.spark.read.parquet(*(f"{self.root}/{name}/{folder}" for folder in version.folders.values()))

    def read(self, name: str) -> DataFrame:
        version = self.version(name)
        if version is None:
            raise ValueError(f"{self!r} has no table {name}")
        return self._frame(name, version).drop(KEY_COLLISION)

    def exists(self, name: str) -> bool:
        return self.version(name) is not None

    def stage(self, name: str, df: DataFrame) -> DataFrame:
        folder = self._new_folder(name)
        df.write.parquet(f"{self.root}/{name}/{folder}")
        self._staged[name] = Version(None, 0, {-1: folder})
        return self.staged(name)

    def staged(self, name: str) -> DataFrame:
        """The whole table as it will be after the switch."""
        return self._frame(name, self._staged[name])

    def stage_changed(self, name: str, key: str, changed: DataFrame, change: Callable[[DataFrame | None], DataFrame]) -> DataFrame:
        """Stage a version in which only rows with the ``changed`` values of ``key`` differ; returns the rows written.

        ``change`` gets the stored rows of all buckets that hold such a value (None
        without a table) and returns what to keep there. Other buckets are not read.
        A table that isn't in buckets of this key yet is written anew; it
        gets as many buckets as the session has shuffle partitions.
        """
        current = self.version(name)
        if current is None or current.key != key:
            buckets, touched = int(self.spark.conf.get("spark.sql.shuffle.partitions")), None
            rows = change(None if current is None else self._frame(name, current))
        else:
            buckets = current.buckets
            own = changed.select(_bucket(key, buckets).alias("bucket")).distinct().collect()
            touched = {row.bucket for row in own}
            part = Version(key, buckets, {bucket: folder for bucket, folder in current.folders.items() if bucket in touched})
            stored = self._frame(name, part) if part.folders else self._frame(name, current).limit(0)
            rows = change(stored)
        folder = self._new_folder(name)
        # a bucket whose rows are many is split into several files, and small ones share a task
        dealt = rows.withColumn("_bucket", _bucket(key, buckets)).hint("rebalance", "_bucket")
        dealt.write.partitionBy("_bucket").parquet(f"{self.root}/{name}/{folder}")
        folders = {} if touched is None else {bucket: old for bucket, old in current.folders.items() if bucket not in touched}
        written = {int(part.rpartition("=")[2]): f"{folder}/{part}" for part in self._parts(f"{self.root}/{name}/{folder}")}
        if not folders and not written:  # an empty table keeps its columns
            return self.stage(name, rows)
        self._staged[name] = Version(key, buckets, folders | written)
        return self._frame(name, Version(key, buckets, written)) if written else rows.limit(0)

    def switch(self, staged: Mapping[str, DataFrame]) -> None:
        versions = {name: self._staged.pop(name) for name in staged}
        at = time.time_ns()
        rows = [(name, v.key, v.buckets, bucket, folder, at) for name, v in versions.items() for bucket, folder in v.folders.items()]
        self.spark.createDataFrame(rows, self.SWITCHES).coalesce(1).write.mode("append").parquet(f"{self.root}/_versions")
        for name, version in versions.items():
            self._recent[name] = [*self._recent.get(name, []), version][-self.keep :]
            self._remove(name, {folder for recent in self._recent[name] for folder in recent.folders.values()})

    def discard(self) -> None:
        """Give up what was staged and not switched to."""
        for name in list(self._staged):
            del self._staged[name]
            if name in self._recent:
                self._remove(name, {folder for recent in self._recent[name] for folder in recent.folders.values()})

    def overwrite(self, name: str, df: DataFrame) -> None:
        self.switch({name: self.stage(name, df)})

    def append(self, name: str, df: DataFrame) -> None:
        version = self.version(name)
        if version is None:
            self.overwrite(name, df)
            return
        folder = self._new_folder(name)
        self._by_name(name, df).write.parquet(f"{self.root}/{name}/{folder}")
        # rows of any key may be in the new folder, so the table is in no buckets any more
        self._staged[name] = Version(None, 0, dict(enumerate([*version.folders.values(), folder])))
        self.switch({name: df})

    def _new_folder(self, name: str) -> str:
        folder = uuid.uuid4().hex
        self._written.setdefault(name, set()).add(folder)
        return folder

    def _hadoop(self, path: str):
        """The file system that holds a path, and the path as it names it."""
        jvm = self.spark.sparkContext._jvm
        place = jvm.org.apache.hadoop.fs.Path(path)
        return place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), place

    def _parts(self, path: str) -> list[str]:
        files, place = self._hadoop(path)
        return [part.getPath().getName() for part in files.listStatus(place) if part.isDirectory()]

    def _remove(self, name: str, used: set[str]) -> None:
        """Remove folders written by this object that are neither used nor staged."""
        used = {folder.partition("/")[0] for folder in used | set(self._staged[name].folders.values() if name in self._staged else ())}
        for folder in self._written.get(name, set()) - used:
            files, place = self._hadoop(f"{self.root}/{name}/{folder}")
            files.delete(place, True)
            self._written[name].discard(folder)

    def __repr__(self) -> str:
        return f"ParquetStore({self.root!r})"


class CatalogStore(TableStore):
    """Tables ``<database>.<name>`` of the session catalog."""

    def __init__(self, spark: SparkSession, database: str):
        self.spark = spark
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    def table(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.table(name))

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def overwrite(self, name: str, df: DataFrame) -> None:
        if self.exists(name):
            df.select(*self.read(name).columns).write.insertInto(self.table(name), overwrite=True)
        else:
            df.write.mode("overwrite").format("parquet").saveAsTable(self.table(name))

    def append(self, name: str, df: DataFrame) -> None:
        df.write.mode("append").format("parquet").saveAsTable(self.table(name))

    def __repr__(self) -> str:
        return f"CatalogStore({self.database!r})"


class JdbcStore(TableStore):
    """Tables of a relational database reached over JDBC.

    Connection settings and credentials come from the caller through
    ``properties`` (user, password, driver, ...). An overwrite fills a table of
    its own first and then exchanges the rows in one transaction, so the old rows
    stay if it fails, and so do the table's declared keys and types. The database
    must know ``CREATE TABLE ... AS ... WITH NO DATA``.
    """

    #: A query that any reachable database answers.
    ANSWERS = "(VALUES (1)) AS answers(one)"

    def __init__(self, spark: SparkSession, url: str, properties: Mapping[str, str] | None = None):
        self.spark = spark
        self.url = url
        self.properties = dict(properties or {})

    def read(self, name: str) -> DataFrame:
        return self.spark.read.jdbc(self.url, name, properties=self.properties)

    def exists(self, name: str) -> bool:
        try:
            self.spark.read.jdbc(self.url, name, properties=self.properties).schema
            return True
        except Exception:
            # a refused connection fails here too, and is not a missing table
            self.spark.read.jdbc(self.url, self.ANSWERS, properties=self.properties).schema
            return False

    def _transact(self, *statements: str) -> None:
        """Run statements that take effect together or not at all."""
        jvm = self.spark.sparkContext._jvm
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(self.url, "none", jvm.PythonUtils.toScalaMap(self.properties))
        connection = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url).createConnectionFactory(options).apply(-1)
        try:
            connection.setAutoCommit(False)
            statement = connection.createStatement()
            for sql in statements:
                statement.executeUpdate(sql)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()

    def overwrite(self, name: str, df: DataFrame) -> None:
        if not self.exists(name):
            df.limit(0).write.jdbc(self.url, name, properties=self.properties)
        df, incoming = self._by_name(name, df), f"{name}_{uuid.uuid4().hex[:12]}"
        self._transact(f"CREATE TABLE {incoming} AS SELECT * FROM {name} WITH NO DATA")
        try:
            df.write.mode("append").jdbc(self.url, incoming, properties=self.properties)
            self._transact(f"DELETE FROM {name}", f"INSERT INTO {name} SELECT * FROM {incoming}")
        finally:
            self._transact(f"DROP TABLE {incoming}")

    def append(self, name: str, df: DataFrame) -> None:
        if self.exists(name):
            df = self._by_name(name, df)
        df.write.mode("append").jdbc(self.url, name, properties=self.properties)

    def __repr__(self) -> str:
        return f"JdbcStore({self.url!r})"


def default_table_root(spark: SparkSession) -> str:
    """Where jobs keep their tables when the caller names no store.

    The session setting ``spark.podium.table.root`` wins; otherwise a ``podium``
    folder inside the session's warehouse directory, which the executors share as
    they do for Spark's own tables (a ``file:`` one can be a mounted folder).
    """
    root = spark.conf.get("spark.podium.table.root", None)
    if root:
        return root
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/podium"


def default_store(spark: SparkSession, name: str = "tables") -> ParquetStore:
    return ParquetStore(spark, f"{default_table_root(spark)}/{name}")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``).

    When the session names none, a ``_checkpoints`` folder beside the default
    table root is set, so that ``checkpoint()`` writes to the same shared
    storage as the tables.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    target = conf or default_table_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


def computed_once(table: DataFrame) -> DataFrame:
    """The rows of a small table, written beside the checkpoints for plans that read them more than once.

    The planner knows the size of what was written, and so how to join it.
    """
    folder = f"{ensure_checkpoint_dir(table.sparkSession)}/table-{uuid.uuid4().hex}"
    table.write.parquet(folder)
    return table.sparkSession.read.schema(table.schema).parquet(folder)

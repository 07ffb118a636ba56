"""Reading the stored tables of the model, and a writable, layered table store.

A ``TableStore`` keeps each table as a folder of loads under a root folder;
every load is written once, into its own sub-folder named by the load id, so a
retried load replaces only its own partial output and a finished load is never
written twice. A store may sit on top of a read-only base folder holding
earlier tables as ``<name>.parquet``; reads return the base rows plus every
load, and writes only ever go to the root.

Rows change through ``upsert``. It keeps the table in hash buckets of its key and
writes only the buckets that change, into a new folder. A version, one small file
that says where each bucket lies, then takes effect in one step; until it is
written to the end, readers see the version before. Loads appended later are read
besides the buckets, and the next upsert takes them in.
"""

from __future__ import annotations

import logging
import tempfile
import uuid
from math import ceil

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewise.operators.cleaning import conform
from ridewise.schemas import CORE_SCHEMAS, OTHER_SCHEMAS, RAW_FEED_SCHEMA

log = logging.getLogger("ridewise")

#: Rows of a bucket of an upserted table, on average, when its buckets are first laid out.
BUCKET_ROWS = 2_000_000

VERSION_SCHEMA = "buckets int, folders map<int,string>, loads array<string>"

TABLE_SCHEMAS: dict[str, T.StructType] = {**CORE_SCHEMAS, **OTHER_SCHEMAS, "ride_feed": RAW_FEED_SCHEMA}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table ``<tables_dir>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, asked through Spark's own file listing."""
    try:
        spark.read.format("binaryFile").option("pathGlobFilter", "_never_matches_").load(path)
        return True
    except Exception as exc:
        text = str(exc)
        if "PATH_NOT_FOUND" in text or "does not exist" in text:
            return False
        raise


def work_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables: the session's checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` must name a shared folder. Only a
    local session without one gets a fresh private folder, set as its
    checkpoint folder too.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    if spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ridewise-"))
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError("Set spark.checkpoint.dir to a shared folder for intermediate tables")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A folder of its own under the work root for one run."""
    return f"{work_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared work folder and read back, so that later steps do not repeat its work."""
    folder = new_work_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


class TableStore:
    """Tables as folders of once-written loads, optionally layered over a base folder."""

    def __init__(self, spark: SparkSession, root: str, base_dir: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_dir = base_dir
        self._base_paths: dict[str, list[str]] = {}

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def load_dir(self, name: str, load_id: str) -> str:
        return f"{self.table_dir(name)}/{load_id}"

    def _matching(self, pattern: str) -> list[str]:
        """Files and folders that match a pattern, on whatever file system it names."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(pattern)
        found = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(path)
        return [f.getPath().toString() for f in found or []]

    def _finished(self, folder: str) -> list[str]:
        """Sub-folders of ``folder`` that were written to the end; what a broken write left is not among them."""
        return [mark.rsplit("/", 1)[0] for mark in self._matching(f"{folder}/*/_SUCCESS")]

    def finished_loads(self, name: str) -> list[str]:
        """Folders of the table's finished loads."""
        return self._finished(self.table_dir(name))

    def schema(self, name: str) -> T.StructType:
        return TABLE_SCHEMAS[name]

    def _version(self, name: str) -> tuple[int, Row | None]:
        """Number and content of the table's latest version; 0 and None for a table that was never upserted."""
        versions = {int(f.rsplit("/", 1)[1]): f for f in self._finished(f"{self.root}/{name}.versions")}
        if not versions:
            return 0, None
        return max(versions), self.spark.read.schema(VERSION_SCHEMA).parquet(versions[max(versions)]).first()

    def _fresh_paths(self, name: str, version: Row | None) -> list[str]:
        """What the version does not hold yet: later loads, or without a version the base table and all loads."""
        if version is not None:
            return [f for f in self.finished_loads(name) if f.rsplit("/", 1)[1] not in version.loads]
        return self._base_path(name) + self.finished_loads(name)

    def _base_path(self, name: str) -> list[str]:
        """Where the base folder holds the table, if it does; looked up once, since the base never changes."""
        if name not in self._base_paths:
            base = [table_path(self.base_dir, name)] if self.base_dir is not None else []
            self._base_paths[name] = [b for b in base if path_exists(self.spark, b)]
        return self._base_paths[name]

    def _read_paths(self, name: str, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema(name))
        return self.spark.read.schema(self.schema(name)).parquet(*paths)

    def read(self, name: str) -> DataFrame:
        """The table as it stands: its latest version, or else the base rows, and every later load."""
        _, version = self._version(name)
        buckets = list(version.folders.values()) if version else []
        return self._read_paths(name, buckets + self._fresh_paths(name, version))

    def upsert(self, name: str, rows: DataFrame, key: str) -> int:
        """Replace the stored rows that share a ``key`` with ``rows``, and add the rest of ``rows``.

        ``rows`` must be stored data (it is read more than once) with all new rows of each key and no
        NULL key. Returns how many buckets were written: none without rows. One change of a
        table may run at a time. Folders of earlier versions stay, for readers still at work.
        """
        return self._rewrite(name, rows.select(key), key, conform(rows, self.schema(name)))

    def delete(self, name: str, keys: DataFrame, key: str) -> int:
        """Remove the stored rows whose ``key`` is in ``keys``, which must be stored data; otherwise like ``upsert``."""
        return self._rewrite(name, keys.select(key), key, None)

    def _rewrite(self, name: str, keys: DataFrame, key: str, rows: DataFrame | None) -> int:
        if keys.isEmpty():
            return 0
        number, version = self._version(name)
        loads = [f.rsplit("/", 1)[1] for f in self.finished_loads(name)]
        fresh = self._read_paths(name, self._fresh_paths(name, version))
        # A table that is empty or small so far is laid out for the rows it now gets.
        count = version.buckets if version else max(
            1, ceil(max(fresh.count(), 0 if rows is None else rows.count()) / BUCKET_ROWS))
        bucket = F.pmod(F.xxhash64(key), F.lit(count)).cast("int").alias("bucket")
        # One number per bucket reaches the driver.
        touched = {r.bucket for r in keys.select(bucket).union(fresh.select(bucket)).distinct().collect()}
        old = dict(version.folders) if version else {}
        stored = self._read_paths(name, [f for b, f in old.items() if b in touched]).unionByName(fresh)
        merged = stored.join(keys, key, "left_anti").select(*self.schema(name).fieldNames())
        if rows is not None:
            merged = merged.unionByName(rows)
        folder = f"{self.root}/{name}.buckets/{uuid.uuid4().hex}"
        merged.withColumn("bucket", bucket).repartition(len(touched), "bucket").write.partitionBy("bucket").parquet(folder)
        written_buckets = {int(f.rsplit("=", 1)[1]): f for f in self._matching(f"{folder}/bucket=*")}
        folders = {b: f for b, f in old.items() if b not in touched} | written_buckets
        self.spark.createDataFrame([(count, folders, loads)], VERSION_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            f"{self.root}/{name}.versions/{number + 1}")
        return len(touched)

    def read_except(self, name: str, load_id: str) -> DataFrame:
        """The table without load ``load_id``: what earlier loads left, for a retried load."""
        df = self.read(name)
        if not df.inputFiles():
            return df
        return df.where(~F.col("_metadata.file_path").contains(f"/{load_id}/")).select(*self.schema(name).fieldNames())

    def read_load(self, name: str, load_id: str) -> DataFrame:
        return self.spark.read.schema(self.schema(name)).parquet(self.load_dir(name, load_id))

    def has_load(self, name: str, load_id: str) -> bool:
        mark = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.load_dir(name, load_id)}/_SUCCESS")
        return mark.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(mark)

    def append(self, name: str, df: DataFrame, load_id: str) -> bool:
        """Write ``df`` as load ``load_id`` of the table unless that load already finished.

        Returns True when it wrote. Rows are conformed to the table's schema first:
        absent columns load as NULL, extra columns are dropped and values are
        cast leniently. Columns match by their exact name; a frame that shares none
        with the table is left out with a warning. The write replaces any partial
        output of an earlier failed attempt at the same load.
        """
        if self.has_load(name, load_id):
            return False
        if not set(df.columns) & set(self.schema(name).fieldNames()):
            log.warning("No column matches table %s, nothing appended: %s", name, ", ".join(df.columns))
            return False
        conform(df, self.schema(name)).write.mode("overwrite").parquet(self.load_dir(name, load_id))
        return True

"""Where jobs keep what they write, and how they replace it safely.

Stored results are Parquet folders under the shared folder the cluster
names in ``spark.checkpoint.dir`` (the warehouse folder when that is unset),
so they outlive the session and need no metastore.

A table is a folder of versions. A write goes to a new version folder and
counts only once Spark's job commit has written its ``_SUCCESS`` marker;
readers take the newest committed version. A job stopped midway therefore
leaves the previous version in place, and a job may read a table while
writing its next version.

A history is a folder with one such table for each snapshot.
"""

from __future__ import annotations

import posixpath
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

#: The database of the loaded input tables.
INPUT_DATABASE = "runoff_inputs"


def storage_root(spark: SparkSession) -> str:
    """The shared folder for stored results: ``spark.checkpoint.dir``, or in a local session the warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root


def state_path(spark: SparkSession, *parts: str) -> str:
    """A folder under ``storage_root`` for this library's tables and state."""
    return posixpath.join(storage_root(spark), "runoff", *parts)


def table_root(spark: SparkSession, name: str) -> str:
    return state_path(spark, "tables", name)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def committed_versions(spark: SparkSession, name: str) -> list[str]:
    """Committed version folders of table ``name``, oldest first."""
    root = table_root(spark, name)
    return [
        v
        for v in list_folders(spark, root)
        if v.startswith("v") and exists(spark, posixpath.join(root, v, "_SUCCESS"))
    ]


def read_latest(spark: SparkSession, name: str, schema: StructType | None = None) -> DataFrame | None:
    """The newest committed version of table ``name``; None (or empty ``schema`` rows) if none."""
    versions = committed_versions(spark, name)
    if not versions:
        return None if schema is None else spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(posixpath.join(table_root(spark, name), versions[-1]))


def replace_table(spark: SparkSession, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Writes ``df`` as the next version of table ``name`` and returns what was written."""
    version = f"v{time.time_ns():020d}"
    path = posixpath.join(table_root(spark, name), version)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ensure_database(spark: SparkSession, name: str) -> None:
    """Creates database ``name`` for managed tables unless the catalog has it.

    A catalog that lives only as long as its session knows nothing of folders
    that earlier sessions left, and Spark makes no table where files lie. So
    a new database gets a folder of its own.
    """
    if not spark.catalog.databaseExists(name):
        location = state_path(spark, "databases", f"{name}-{uuid.uuid4().hex}")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")


def history_root(spark: SparkSession, name: str) -> str:
    return state_path(spark, "history", name)


def write_snapshot(df: DataFrame, path: str, key: str) -> None:
    """Replaces the rows of snapshot ``key`` in the history at ``path``, also with none.

    They go to a new folder, which counts from Spark's commit marker on.
    """
    df.write.parquet(posixpath.join(path, key, f"v{time.time_ns():020d}"))


def snapshot_folders(spark: SparkSession, path: str) -> dict[str, str]:
    """Newest committed folder of each snapshot in the history at ``path``."""
    found = {}
    for key in list_folders(spark, path):
        for version in reversed(list_folders(spark, posixpath.join(path, key))):
            folder = posixpath.join(path, key, version)
            if exists(spark, posixpath.join(folder, "_SUCCESS")):
                found[key] = folder
                break
    return found


def has_snapshot(spark: SparkSession, path: str, key: str) -> bool:
    """Whether snapshot ``key`` was ever committed to the history at ``path``; lists no other."""
    root = posixpath.join(path, key)
    return any(exists(spark, posixpath.join(root, v, "_SUCCESS")) for v in list_folders(spark, root))


def read_snapshots(spark: SparkSession, path: str, schema: StructType | str, keys: list[str] | None = None) -> DataFrame:
    """Rows of the given snapshots, by default of all; those that don't exist add none."""
    folders = [folder for key, folder in snapshot_folders(spark, path).items() if keys is None or key in keys]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)

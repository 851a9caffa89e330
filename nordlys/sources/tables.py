"""Where jobs keep their durable output, and how a table is replaced atomically.

A written table is a folder of immutable versions::

    <table_dir>/v<utc-millis>-<run-id>/part-*.parquet   (plus Spark's _SUCCESS marker)

Spark writes ``_SUCCESS`` only when the whole job has committed, so a reader that picks
the newest version holding that marker never sees a half-written table: a run that fails
part-way leaves the previous version readable, and a rerun simply adds a newer version.
Older versions are left in place for the storage's own retention policy; this library
never deletes data it did not create in the same run.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHECKPOINT_CONF = "spark.checkpoint.dir"
_SUCCESS = "_SUCCESS"


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet file or folder ``name`` inside a folder of input tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for durable job output.

    This is the folder named by ``spark.checkpoint.dir`` (the SparkContext's checkpoint
    folder wins when it was set at runtime). Jobs write their tables, stream checkpoints
    and lineage cuts below it, so every executor and a restarted driver can reach them.
    When no checkpoint folder is configured, Spark's table location
    (``spark.sql.warehouse.dir``) is used instead, and it also becomes the checkpoint
    folder, so ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or sc.getConf().get(CHECKPOINT_CONF, None)
    if folder:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(folder)
        return folder.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if not sc.master.startswith("local") and warehouse.startswith("file:"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that every executor reaches")
    sc.setCheckpointDir(f"{warehouse}/_checkpoints")
    return warehouse


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's durable output below the shared folder."""
    return "/".join([shared_dir(spark), "nordlys", *parts])


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def committed_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Committed versions of a table, oldest first."""
    fs, jpath = _jvm_fs(spark, table_dir)
    if not fs.exists(jpath):
        return []
    names = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v"):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), _SUCCESS)
            if fs.exists(marker):
                names.append(name)
    return sorted(names)


def write_table(
    df: DataFrame,
    table_dir: str,
    partition_by: list[str] | None = None,
) -> str:
    """Write ``df`` as a new version of the table at ``table_dir``; return its path.

    Readers switch to the new version only once Spark has committed it.
    """
    path = _new_version(table_dir)
    _write(df, path, partition_by)
    return path


def _write(df: DataFrame, path: str, partition_by: list[str] | None) -> None:
    if partition_by:
        # Few files for each partition value, while Spark still splits a large one.
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    writer = df.write.mode("errorifexists").option("compression", "zstd")
    (writer.partitionBy(*partition_by) if partition_by else writer).parquet(path)


def read_back(df: DataFrame, path: str) -> DataFrame:
    """The table that ``df`` was written to, with its columns even when it has no rows."""
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def _new_version(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def begin_table_set(root: str) -> str:
    """A new, not yet committed version folder for a set of tables below ``root``."""
    return _new_version(root)


def write_into_set(df: DataFrame, version: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write table ``name`` into an uncommitted set version; return its path."""
    path = f"{version}/{name}"
    _write(df, path, partition_by)
    return path


def commit_table_set(spark: SparkSession, version: str) -> None:
    """Make a set version visible to readers, all tables at once."""
    fs, jpath = _jvm_fs(spark, f"{version}/{_SUCCESS}")
    fs.create(jpath, False).close()


def read_table(spark: SparkSession, table_dir: str, name: str | None = None) -> DataFrame:
    """The newest committed version of a table written by :func:`write_table`, or table
    ``name`` of the newest set made visible by :func:`commit_table_set`."""
    versions = committed_versions(spark, table_dir)
    if not versions:
        raise FileNotFoundError(f"no committed version of the table at {table_dir}")
    path = f"{table_dir.rstrip('/')}/{versions[-1]}"
    return spark.read.parquet(f"{path}/{name}" if name else path)


def read_latest_partitions(
    spark: SparkSession, table_dir: str, column: str, since: str | None = None, schema: StructType | None = None
) -> DataFrame:
    """A table written by :func:`write_table` partitioned by ``column``, where each
    partition value is taken from the newest committed version that holds it.

    A job can therefore replace just some partitions (say, the seasons touched by late
    data) by committing a version that holds only those; the others keep being read from
    the versions that wrote them. ``since`` (a version path or name returned by
    :func:`write_table`) ignores older versions, so a full rebuild starts a new table.
    A table without rows has no partition yet; it is read as empty when ``schema`` is given.
    """
    fs, _ = _jvm_fs(spark, table_dir)
    jvm = spark.sparkContext._jvm
    first = since.rstrip("/").rsplit("/", 1)[-1] if since else ""
    newest: dict[str, str] = {}
    for version in committed_versions(spark, table_dir):
        if version < first:
            continue
        vpath = jvm.org.apache.hadoop.fs.Path(f"{table_dir.rstrip('/')}/{version}")
        for status in fs.listStatus(vpath):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith(f"{column}="):
                newest[name] = version
    if not newest:
        if schema is None:
            raise FileNotFoundError(f"no committed partition of the table at {table_dir}")
        return spark.createDataFrame([], schema)
    by_version: dict[str, list[str]] = {}
    for part, version in sorted(newest.items()):
        by_version.setdefault(version, []).append(part)
    frames = []
    for version, parts in sorted(by_version.items()):
        base = f"{table_dir.rstrip('/')}/{version}"
        frames.append((spark.read.schema(schema) if schema else spark.read).option("basePath", base).parquet(*[f"{base}/{p}" for p in parts]))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder below the shared folder, for one run's stream state."""
    return job_dir(spark, *parts, f"run-{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}")


__all__ = [
    "CHECKPOINT_CONF",
    "committed_versions",
    "fresh_dir",
    "job_dir",
    "read_back",
    "read_latest_partitions",
    "read_table",
    "shared_dir",
    "table_path",
    "begin_table_set",
    "commit_table_set",
    "write_into_set",
    "write_table",
]

"""Intermediate tables of one operator run, kept in the shared folder.

Operators that read a result more than once write it as Parquet below the folder that
``spark.checkpoint.dir`` names and read it again. That cuts the lineage: a lost executor
costs only the tasks it ran, and every reader sees the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nordlys.sources.tables import fresh_dir


class Workspace:
    """A new folder for the tables of one run; a table can be dropped once it is used up."""

    def __init__(self, spark: SparkSession, name: str):
        self._spark = spark
        self._folder = fresh_dir(spark, "llm", name)

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return the written table."""
        path = f"{self._folder}/{name}"
        df.write.option("compression", "zstd").parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Remove a table that this run wrote and no longer reads."""
        path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{name}")
        path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name

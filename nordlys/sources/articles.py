"""Article text, one row per line, tagged with the language of its folder."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nordlys.sources.tables import table_path

ARTICLE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("lang", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("text", T.StringType()),
    ]
)


def read_article_lines(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a table of article lines (``lang``, ``text`` and friends)."""
    df = spark.read.schema(ARTICLE_LINES_SCHEMA).parquet(path)
    return df.select(*(columns or ["lang", "text"]))


def read_article_lines_from(
    spark: SparkSession, tables: str | Mapping[str, str], columns: list[str] | None = None
) -> DataFrame:
    """Article lines of a folder of tables, or of one plain-text folder per language tag
    (these have ``lang`` and ``text`` only)."""
    if isinstance(tables, Mapping):
        return read_text_folders(spark, tables).select(*(columns or ["lang", "text"]))
    return read_article_lines(spark, table_path(tables, "article_lines"), columns)


def read_text_folders(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Read plain-text folders, one per language, as rows of ``lang`` and ``text``.

    ``folders`` maps a language tag (``en``) to a path or glob; every line of every file
    becomes one row, empty lines included. Only a newline ends a line.
    """
    parts = [
        spark.read.text(path, lineSep="\n").select(F.lit(lang).alias("lang"), F.col("value").alias("text"))
        for lang, path in folders.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out

"""The video game sales export: one row per title and platform.

``Year`` arrives as text (``2004``, `` 2004``, ``2004.0``, ``N/A``, empty or null) and is
typed here; everything else passes through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nordlys.sources.tables import table_path

RAW_SALES_SCHEMA = T.StructType(
    [
        T.StructField("Rank", T.LongType()),
        T.StructField("Name", T.StringType()),
        T.StructField("Platform", T.StringType()),
        T.StructField("Year", T.StringType()),
        T.StructField("Genre", T.StringType()),
        T.StructField("Publisher", T.StringType()),
        T.StructField("NA_Sales", T.DoubleType()),
        T.StructField("EU_Sales", T.DoubleType()),
        T.StructField("JP_Sales", T.DoubleType()),
        T.StructField("Other_Sales", T.DoubleType()),
        T.StructField("Global_Sales", T.DoubleType()),
    ]
)

SALES_COLUMNS = [f.name for f in RAW_SALES_SCHEMA.fields]
MEASURES = ["NA_Sales", "EU_Sales", "JP_Sales", "Other_Sales", "Global_Sales"]


def read_sales_export(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Read the raw export under its declared schema; no schema inference.

    ``fmt`` may be ``parquet`` or ``csv`` (a header row is expected for CSV, and a quote
    within a quoted field is doubled).
    """
    reader = spark.read.schema(RAW_SALES_SCHEMA)
    if fmt == "csv":
        return reader.options(**{"header": "true", "escape": '"'} | options).csv(path)
    return reader.options(**options).format(fmt).load(path)


def read_sales_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The export in a folder of tables, or the CSV file that the path names itself."""
    if tables_dir.lower().endswith((".csv", ".csv.gz")):
        return read_sales_export(spark, tables_dir, "csv")
    return read_sales_export(spark, table_path(tables_dir, "game_sales"))


def parse_year(year: Column) -> Column:
    """An integer year when the text, trimmed of spaces, is one or more ASCII digits.

    Anything else (null, empty, ``N/A``, ``2004.0``, letters) gives null, and so does a
    digit string too long for an integer.
    """
    trimmed = F.btrim(year, F.lit(" "))
    return F.when(trimmed.rlike(r"\A[0-9]+\z"), trimmed.try_cast("int"))


def typed_sales(raw: DataFrame) -> DataFrame:
    """Every raw row with ``Year`` as an integer; repeated rows are kept."""
    return raw.withColumn("Year", parse_year(F.col("Year"))).select(*SALES_COLUMNS)


def unreadable_year_count(raw: DataFrame) -> DataFrame:
    """One row: rows whose non-null ``Year`` is not an integer (``unreadable_years``) and
    rows without a usable year at all, nulls included (``missing_years``)."""
    parsed = parse_year(F.col("Year"))
    return raw.agg(
        F.count_if(F.col("Year").isNotNull() & parsed.isNull()).alias("unreadable_years"),
        F.count_if(parsed.isNull()).alias("missing_years"),
    )

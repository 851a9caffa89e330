"""Sales jobs over the ``game_sales`` export.

``tables_dir`` is a folder of tables, or the path of one CSV file with a header row.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from nordlys.operators import sales as S
from nordlys.sources.sales import SALES_COLUMNS, read_sales_from, typed_sales, unreadable_year_count

log = logging.getLogger(__name__)


def _log_unreadable_years(raw: DataFrame) -> int:
    row = unreadable_year_count(raw).first()
    log.info(
        "sales export: %d rows carry a Year that is not an integer; %d rows have no usable year",
        row["unreadable_years"],
        row["missing_years"],
    )
    return row["unreadable_years"]


def sales_typed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every export row with an integer Year; the count of unreadable years is logged."""
    raw = read_sales_from(spark, tables_dir)
    _log_unreadable_years(raw)
    return typed_sales(raw)


def sales_in_year_range(spark: SparkSession, tables_dir: str, low: int = 2000, high: int = 2009) -> DataFrame:
    """Export rows whose readable year lies in the inclusive range, repeats kept."""
    typed = typed_sales(read_sales_from(spark, tables_dir))
    return S.in_year_range(typed, (low, high)).select(*SALES_COLUMNS)


def sales_top_publisher(
    spark: SparkSession, tables_dir: str, years: tuple[int, int] = S.DEFAULT_YEARS, measure: str = "EU_Sales"
) -> DataFrame:
    """The publisher with the largest European total over a year range, as one row."""
    return S.top_publisher(typed_sales(read_sales_from(spark, tables_dir)), years, measure)


def sales_leader_by_year(
    spark: SparkSession,
    tables_dir: str,
    publisher: str | None = None,
    years: tuple[int, int] = S.DEFAULT_YEARS,
) -> DataFrame:
    """Yearly totals of ``publisher``; by default the top European publisher of the range."""
    typed = typed_sales(read_sales_from(spark, tables_dir))
    if publisher is None:
        return S.leader_yearly_report(typed, years).select("Year", "EU_Total", "Global_Total")
    return S.leader_by_year(typed, publisher, years)


def sales_publisher_year_totals(
    spark: SparkSession, tables_dir: str, years: tuple[int, int] = S.DEFAULT_YEARS
) -> DataFrame:
    """Row count and cent-rounded totals of every sales region per publisher and year."""
    typed = typed_sales(read_sales_from(spark, tables_dir))
    return S.rounded(S.publisher_year_totals(typed, years)).select(
        "Publisher", "Year", "titles", *[S.total_name(m) for m in S.MEASURES]
    )


def sales_region_leaders(spark: SparkSession, tables_dir: str, years: tuple[int, int] = S.DEFAULT_YEARS) -> DataFrame:
    """For each sales region, the publisher with the largest total over a year range."""
    return S.region_leaders(typed_sales(read_sales_from(spark, tables_dir)), years)


def sales_genre_leaders(spark: SparkSession, tables_dir: str, years: tuple[int, int] = S.DEFAULT_YEARS) -> DataFrame:
    """The leading publisher of every genre by global sales over a year range."""
    return S.genre_leaders(typed_sales(read_sales_from(spark, tables_dir)), years)


def sales_leader_yearly_report(
    spark: SparkSession, tables_dir: str, years: tuple[int, int] = S.DEFAULT_YEARS, measure: str = "EU_Sales"
) -> DataFrame:
    """The leading European publisher of the range and its yearly European and global
    totals; the count of rows with an unreadable Year is logged."""
    raw = read_sales_from(spark, tables_dir)
    _log_unreadable_years(raw)
    return S.leader_yearly_report(typed_sales(raw), years, measure)


# ---------------------------------------------------------------------------------------
# Reference SQL (DuckDB) over a view named ``game_sales``.

TYPED_SALES_SQL = """
SELECT Rank, Name, Platform,
  CASE WHEN regexp_full_match(trim(Year, ' '), '[0-9]+') THEN TRY_CAST(trim(Year, ' ') AS INTEGER) END AS Year,
  Genre, Publisher, NA_Sales, EU_Sales, JP_Sales, Other_Sales, Global_Sales
FROM game_sales
"""

SALES_IN_YEAR_RANGE_SQL = f"SELECT * FROM ({TYPED_SALES_SQL}) WHERE Year BETWEEN 2000 AND 2009"

_CENTS = "round(sum({c}::DECIMAL(38,10)), 2)::DOUBLE"

SALES_PUBLISHER_YEAR_TOTALS_SQL = f"""
SELECT Publisher, Year, count(*)::BIGINT AS titles,
  {_CENTS.format(c="NA_Sales")} AS NA_Total, {_CENTS.format(c="EU_Sales")} AS EU_Total,
  {_CENTS.format(c="JP_Sales")} AS JP_Total, {_CENTS.format(c="Other_Sales")} AS Other_Total,
  {_CENTS.format(c="Global_Sales")} AS Global_Total
FROM ({SALES_IN_YEAR_RANGE_SQL}) WHERE Publisher IS NOT NULL
GROUP BY Publisher, Year
"""

SALES_TOP_PUBLISHER_SQL = f"""
SELECT Publisher, {_CENTS.format(c="EU_Sales")} AS EU_Total
FROM ({SALES_IN_YEAR_RANGE_SQL}) WHERE Publisher IS NOT NULL
GROUP BY Publisher
ORDER BY sum(EU_Sales::DECIMAL(38,10)) DESC NULLS LAST, Publisher ASC LIMIT 1
"""

SALES_LEADER_BY_YEAR_SQL = f"""
SELECT Year, {_CENTS.format(c="EU_Sales")} AS EU_Total, {_CENTS.format(c="Global_Sales")} AS Global_Total
FROM ({SALES_IN_YEAR_RANGE_SQL})
WHERE Publisher = (SELECT Publisher FROM ({SALES_TOP_PUBLISHER_SQL}))
GROUP BY Year
"""

SALES_LEADER_YEARLY_REPORT_SQL = f"""
SELECT Publisher, Year, {_CENTS.format(c="EU_Sales")} AS EU_Total, {_CENTS.format(c="Global_Sales")} AS Global_Total
FROM ({SALES_IN_YEAR_RANGE_SQL})
WHERE Publisher = (SELECT Publisher FROM ({SALES_TOP_PUBLISHER_SQL}))
GROUP BY Publisher, Year
"""

SALES_REGION_LEADERS_SQL = f"""
WITH r AS (SELECT * FROM ({SALES_IN_YEAR_RANGE_SQL}) WHERE Publisher IS NOT NULL),
t AS (
  SELECT 'NA_Sales' AS measure, Publisher, sum(NA_Sales::DECIMAL(38,10)) AS total FROM r GROUP BY Publisher
  UNION ALL SELECT 'EU_Sales', Publisher, sum(EU_Sales::DECIMAL(38,10)) FROM r GROUP BY Publisher
  UNION ALL SELECT 'JP_Sales', Publisher, sum(JP_Sales::DECIMAL(38,10)) FROM r GROUP BY Publisher
  UNION ALL SELECT 'Other_Sales', Publisher, sum(Other_Sales::DECIMAL(38,10)) FROM r GROUP BY Publisher
  UNION ALL SELECT 'Global_Sales', Publisher, sum(Global_Sales::DECIMAL(38,10)) FROM r GROUP BY Publisher),
best AS (
  SELECT measure, Publisher, total,
    row_number() OVER (PARTITION BY measure ORDER BY total DESC NULLS LAST, Publisher ASC) AS n
  FROM t WHERE total IS NOT NULL)
SELECT m.measure, best.Publisher, round(best.total, 2)::DOUBLE AS total
FROM (VALUES ('NA_Sales'), ('EU_Sales'), ('JP_Sales'), ('Other_Sales'), ('Global_Sales')) m(measure)
LEFT JOIN best ON best.measure = m.measure AND best.n = 1
"""

SALES_GENRE_LEADERS_SQL = f"""
SELECT Genre, Publisher, round(total, 2)::DOUBLE AS Global_Total FROM (
  SELECT Genre, Publisher, total,
    row_number() OVER (PARTITION BY Genre ORDER BY total DESC, Publisher ASC) AS n
  FROM (SELECT Genre, Publisher, sum(Global_Sales::DECIMAL(38,10)) AS total
        FROM ({SALES_IN_YEAR_RANGE_SQL})
        WHERE Publisher IS NOT NULL AND Genre IS NOT NULL
        GROUP BY Genre, Publisher)
  WHERE total IS NOT NULL)
WHERE n = 1
"""

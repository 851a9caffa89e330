"""Sales leaders: totals per publisher and year, and the leading publisher of a period.

Totals are exact decimal sums rounded half up to cents (see ``functions.numeric``), so
rankings and ties do not depend on summation order. Publishers are compared as exact
text: a trailing space or another case makes another publisher.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nordlys.functions.numeric import exact_sum_decimal
from nordlys.operators.relational import first_row
from nordlys.sources.sales import MEASURES

DEFAULT_YEARS = (2000, 2009)


def total_name(measure: str) -> str:
    """``EU_Sales`` -> ``EU_Total``."""
    return measure.replace("_Sales", "_Total")


def _cents(col: str) -> F.Column:
    return F.round(F.col(col), 2).cast("double")


def in_year_range(typed: DataFrame, years: tuple[int, int] = DEFAULT_YEARS) -> DataFrame:
    """Rows whose typed year lies in the inclusive range; rows without a year drop out."""
    low, high = years
    return typed.where(F.col("Year").between(low, high))


def publisher_year_totals(
    typed: DataFrame, years: tuple[int, int] = DEFAULT_YEARS, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Per publisher and year in range: row count and the exact total of each measure
    (unrounded ``decimal(38,10)``; null when every value is null)."""
    return (
        in_year_range(typed, years)
        .where(F.col("Publisher").isNotNull())
        .groupBy("Publisher", "Year")
        .agg(
            F.count(F.lit(1)).alias("titles"),
            *[exact_sum_decimal(m).alias(total_name(m)) for m in measures],
        )
    )


def rounded(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Round every total column to cents, as doubles."""
    return df.withColumns({total_name(m): _cents(total_name(m)) for m in measures})


def top_publisher(
    typed: DataFrame, years: tuple[int, int] = DEFAULT_YEARS, measure: str = "EU_Sales"
) -> DataFrame:
    """One row: the publisher with the largest total of ``measure`` in range, and that
    total in cents. Ties go to the smallest name; no row when nothing is in range."""
    name = total_name(measure)
    per_publisher = (
        publisher_year_totals(typed, years, [measure]).groupBy("Publisher").agg(F.sum(name).alias(name))
    )
    best = first_row(per_publisher, [F.col(name).desc_nulls_last(), F.col("Publisher").asc()])
    return best.select("Publisher", _cents(name).alias(name))


def leader_by_year(
    typed: DataFrame, publisher: str, years: tuple[int, int] = DEFAULT_YEARS
) -> DataFrame:
    """Yearly EU and global totals, in cents, of one publisher over a year range."""
    totals = publisher_year_totals(
        typed.where(F.col("Publisher") == F.lit(publisher)), years, ["EU_Sales", "Global_Sales"]
    )
    return totals.select("Year", _cents("EU_Total").alias("EU_Total"), _cents("Global_Total").alias("Global_Total"))


def leader_yearly_report(
    typed: DataFrame, years: tuple[int, int] = DEFAULT_YEARS, measure: str = "EU_Sales"
) -> DataFrame:
    """The leading publisher's yearly EU and global totals.

    Every publisher carries its few yearly totals in an array, so the leader's row already
    holds the answer and the export is scanned once.
    """
    wanted = sorted({measure, "EU_Sales", "Global_Sales"})
    per_year = publisher_year_totals(typed, years, wanted)
    name = total_name(measure)
    per_publisher = per_year.groupBy("Publisher").agg(
        F.sum(name).alias(name),
        F.sort_array(F.collect_list(F.struct("Year", "EU_Total", "Global_Total"))).alias("years"),
    )
    leader = first_row(per_publisher, [F.col(name).desc_nulls_last(), F.col("Publisher").asc()])
    return leader.select("Publisher", F.inline("years")).select(
        "Publisher",
        "Year",
        _cents("EU_Total").alias("EU_Total"),
        _cents("Global_Total").alias("Global_Total"),
    )


def region_leaders(
    typed: DataFrame, years: tuple[int, int] = DEFAULT_YEARS, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """For each measure, the publisher with the largest total in range, and the total.

    All totals come from one aggregation by publisher; they are unpivoted and ranked per
    measure. A measure whose totals are all null gets a row with null publisher and total.
    """
    per_publisher = publisher_year_totals(typed, years, measures).groupBy("Publisher").agg(
        *[F.sum(total_name(m)).alias(total_name(m)) for m in measures]
    )
    stacked = per_publisher.select(
        "Publisher",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(m).alias("measure"), F.col(total_name(m)).alias("total"))
                    for m in measures
                ]
            )
        ),
    )
    w = Window.partitionBy("measure").orderBy(F.col("total").desc_nulls_last(), F.col("Publisher").asc())
    best = stacked.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1)
    all_measures = per_publisher.sparkSession.createDataFrame([(m,) for m in measures], "measure string")
    return all_measures.join(F.broadcast(best), "measure", "left").select(
        "measure",
        F.when(F.col("total").isNotNull(), F.col("Publisher")).alias("Publisher"),
        _cents("total").alias("total"),
    )


def genre_leaders(
    typed: DataFrame, years: tuple[int, int] = DEFAULT_YEARS, measure: str = "Global_Sales"
) -> DataFrame:
    """Per genre, the publisher with the largest total of ``measure`` in range (ties by
    name), with that total in cents. Rows without genre, publisher or year are left out;
    a genre whose totals are all null is left out too."""
    name = total_name(measure)
    totals = (
        in_year_range(typed, years)
        .where(F.col("Publisher").isNotNull() & F.col("Genre").isNotNull())
        .groupBy("Genre", "Publisher")
        .agg(exact_sum_decimal(measure).alias(name))
        .where(F.col(name).isNotNull())
    )
    w = Window.partitionBy("Genre").orderBy(F.col(name).desc(), F.col("Publisher").asc())
    best = totals.withColumn("_n", F.row_number().over(w)).where(F.col("_n") == 1)
    return best.select("Genre", "Publisher", _cents(name).alias(name))

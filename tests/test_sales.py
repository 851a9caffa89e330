"""Sales jobs against their reference SQL, plus hand-made Year and tie cases."""

from __future__ import annotations

import pytest
from conftest import assert_same

from nordlys.operators import sales as S
from nordlys.plans import sales as P
from nordlys.sources.sales import RAW_SALES_SCHEMA, typed_sales, unreadable_year_count

CASES = [
    (P.sales_typed_load, P.TYPED_SALES_SQL),
    (P.sales_in_year_range, P.SALES_IN_YEAR_RANGE_SQL),
    (P.sales_top_publisher, P.SALES_TOP_PUBLISHER_SQL),
    (P.sales_leader_by_year, P.SALES_LEADER_BY_YEAR_SQL),
    (P.sales_publisher_year_totals, P.SALES_PUBLISHER_YEAR_TOTALS_SQL),
    (P.sales_region_leaders, P.SALES_REGION_LEADERS_SQL),
    (P.sales_leader_yearly_report, P.SALES_LEADER_YEARLY_REPORT_SQL),
    (P.sales_genre_leaders, P.SALES_GENRE_LEADERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), tables, sql)


def _raw(spark, rows):
    full = [(i, f"title {i}", "PC", year, "Action", pub, None, eu, None, None, gl) for i, (year, pub, eu, gl) in enumerate(rows)]
    return spark.createDataFrame(full, RAW_SALES_SCHEMA)


def test_year_parsing(spark):
    raw = _raw(
        spark,
        [("2004", "A", 1.0, 1.0), (" 2004 ", "A", 1.0, 1.0), ("2004.0", "A", 1.0, 1.0), ("N/A", "A", 1.0, 1.0),
         ("", "A", 1.0, 1.0), (None, "A", 1.0, 1.0), ("2004\n", "A", 1.0, 1.0), ("99999999999", "A", 1.0, 1.0)],
    )
    years = [r["Year"] for r in typed_sales(raw).orderBy("Rank").collect()]
    assert years == [2004, 2004, None, None, None, None, None, None]
    assert unreadable_year_count(raw).first()[0] == 5


def test_leader_ties_nulls_and_exact_cents(spark):
    raw = _raw(
        spark,
        [
            ("2001", "Beta", 0.1, 0.2), ("2001", "Beta", 0.2, 0.3),  # 0.1 + 0.2 sums to exactly 0.30
            ("2002", "Alpha", 0.3, 0.3),  # tie at 0.30: the smaller name wins
            ("2003", "alpha", 5.0, 5.0), ("1999", "Gamma", 9.0, 9.0),  # other case; out of range
            ("2004", None, 7.0, 7.0), ("2005", "Delta", None, 1.0),  # null publisher; null measure
        ],
    ).where("Publisher IS NULL OR Publisher <> 'alpha'")
    typed = typed_sales(raw)
    top = S.top_publisher(typed).collect()
    assert [(r["Publisher"], r["EU_Total"]) for r in top] == [("Alpha", 0.3)]
    beta = S.leader_by_year(typed, "Beta").collect()
    assert [(r["Year"], r["EU_Total"], r["Global_Total"]) for r in beta] == [(2001, 0.3, 0.5)]
    delta = S.leader_by_year(typed, "Delta").collect()
    assert [(r["Year"], r["EU_Total"], r["Global_Total"]) for r in delta] == [(2005, None, 1.0)]
    leaders = {r["measure"]: (r["Publisher"], r["total"]) for r in S.region_leaders(typed).collect()}
    assert leaders["NA_Sales"] == (None, None)
    assert leaders["EU_Sales"] == ("Alpha", 0.3)


def test_csv_export_reads_back_with_declared_schema(spark, tmp_path):
    from nordlys.sources.sales import read_sales_export

    # Made-up export rows, one with an unreadable year.
    text = (
        "Rank,Name,Platform,Year,Genre,Publisher,NA_Sales,EU_Sales,JP_Sales,Other_Sales,Global_Sales\n"
        "1,Alpha Quest,PC,2004,Action,Acme,1.0,0.5,0.1,0.1,1.7\n"
        "2,Beta Race,PS2,N/A,Racing,Acme,0.2,0.3,0.0,0.0,0.5\n"
        "3,Gamma Golf,PC, 2006,Sports,Brio,0.1,0.1,0.0,0.0,0.2\n"
    )
    path = tmp_path / "sales.csv"
    path.write_text(text)
    raw = read_sales_export(spark, str(path), fmt="csv")
    typed = typed_sales(raw).orderBy("Rank").collect()
    assert [r["Year"] for r in typed] == [2004, None, 2006]
    assert typed[0]["EU_Sales"] == 0.5 and typed[2]["Publisher"] == "Brio"
    assert unreadable_year_count(raw).first()["unreadable_years"] == 1


def test_jobs_run_on_a_csv_export(spark, sf0001, tmp_path):
    export = P.read_sales_from(spark, sf0001)
    export.coalesce(1).write.options(header="true", escape='"').csv(str(tmp_path / "export.csv"))
    path = str(tmp_path / "export.csv")
    assert_same(P.sales_leader_yearly_report(spark, path), sf0001, P.SALES_LEADER_YEARLY_REPORT_SQL)
    assert_same(P.sales_region_leaders(spark, path), sf0001, P.SALES_REGION_LEADERS_SQL)


def test_leader_report_scans_the_export_once(spark, sf0001):
    report = S.leader_yearly_report(typed_sales(P.read_sales_from(spark, sf0001)))
    assert report._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 1

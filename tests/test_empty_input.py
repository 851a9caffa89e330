"""Jobs on tables without rows, and on cutoffs that leave one side empty."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from conftest import rows

from nordlys.plans import matches, words
from nordlys.sources.articles import ARTICLE_LINES_SCHEMA
from nordlys.sources.shots import SHOTS_SCHEMA


@pytest.fixture(scope="module")
def empty(spark):
    folder = tempfile.mkdtemp(prefix="nordlys-empty-")
    spark.createDataFrame([], SHOTS_SCHEMA).write.parquet(f"{folder}/shots.parquet")
    spark.createDataFrame([], ARTICLE_LINES_SCHEMA).write.parquet(f"{folder}/article_lines.parquet")
    return folder


@pytest.mark.parametrize("job", [matches.shots_load, matches.games_table_build, matches.games_upsert, words.word_counts_build])
def test_writing_jobs_return_their_empty_table(spark, empty, job):
    got = job(spark, empty, out_dir=tempfile.mkdtemp(prefix="nordlys-out-"))
    assert got.columns and got.count() == 0


def test_league_tables_and_counts_are_zero(spark, empty):
    built = matches.league_tables_build(spark, empty, out_dir=tempfile.mkdtemp(prefix="nordlys-out-"))
    assert {r["rows"] for r in built.collect()} == {0}
    assert {r["value"] for r in matches.league_row_counts(spark, empty).collect()} == {0}


@pytest.mark.parametrize("cutoff", [dt.datetime(1990, 1, 1), dt.datetime(2090, 1, 1)])
def test_upsert_accepts_any_cutoff(spark, sf0001, cutoff):
    got = matches.games_upsert(spark, sf0001, cutoff=cutoff, out_dir=tempfile.mkdtemp(prefix="nordlys-out-"))
    assert rows(got) == rows(matches.games_scoreboard(spark, sf0001))

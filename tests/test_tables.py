"""Versioned tables: readers see only committed versions, the newest first."""

from __future__ import annotations

import os
import tempfile

import pytest
from conftest import rows

from nordlys.sources.tables import committed_versions, read_table, write_table


def test_newest_committed_version_wins_and_failed_runs_are_ignored(spark):
    root = os.path.join(tempfile.mkdtemp(prefix="nordlys-table-"), "t")
    write_table(spark.createDataFrame([(1, "a")], "k int, v string"), root)
    write_table(spark.createDataFrame([(1, "b"), (2, "c")], "k int, v string"), root, ["k"])
    assert rows(read_table(spark, root).select("k", "v")) == [(1, "b"), (2, "c")]
    # made up for this test: a newer folder without Spark's commit marker, with a broken
    # file in it, as a run that died before committing would leave behind
    broken = os.path.join(root, "v999999999999999-deadbeef")
    os.makedirs(broken)
    with open(os.path.join(broken, "part-00000.parquet"), "wb") as f:
        f.write(b"not parquet")
    assert len(committed_versions(spark, root)) == 2
    assert rows(read_table(spark, root).select("k", "v")) == [(1, "b"), (2, "c")]


def test_jobs_write_below_the_shared_folder(spark, sf0001):
    from nordlys.plans import matches

    first = matches.games_table_build(spark, sf0001)
    second = matches.games_table_build(spark, sf0001)
    assert rows(first) == rows(second)


def test_a_table_set_commits_together(spark):
    from nordlys.sources.tables import begin_table_set, commit_table_set, write_into_set

    root = os.path.join(tempfile.mkdtemp(prefix="nordlys-set-"), "s")
    version = begin_table_set(root)
    write_into_set(spark.range(3), version, "a")
    write_into_set(spark.range(5), version, "b")
    with pytest.raises(FileNotFoundError):
        read_table(spark, root, "a")
    commit_table_set(spark, version)
    assert read_table(spark, root, "a").count() == 3 and read_table(spark, root, "b").count() == 5
    # made up for this test: a newer set whose run stopped before its commit marker
    os.makedirs(os.path.join(root, "v999999999999999-deadbeef", "a"))
    assert read_table(spark, root, "b").count() == 5


def test_partitions_come_from_their_newest_version(spark):
    from nordlys.sources.tables import read_latest_partitions

    root = os.path.join(tempfile.mkdtemp(prefix="nordlys-parts-"), "g")
    first = [(2020, 1, 5), (2020, 2, 6), (2021, 1, 7)]
    write_table(spark.createDataFrame(first, "season int, game int, v int"), root, ["season"])
    write_table(spark.createDataFrame([(2021, 1, 8), (2021, 3, 9)], "season int, game int, v int"), root, ["season"])
    got = rows(read_latest_partitions(spark, root, "season").select("season", "game", "v"))
    assert got == [(2020, 1, 5), (2020, 2, 6), (2021, 1, 8), (2021, 3, 9)]


def test_partition_reads_can_start_at_a_rebuild(spark):
    from nordlys.sources.tables import read_latest_partitions

    root = os.path.join(tempfile.mkdtemp(prefix="nordlys-rebuild-"), "g")
    write_table(spark.createDataFrame([(2019, 1, 1), (2020, 1, 2)], "season int, game int, v int"), root, ["season"])
    base = write_table(spark.createDataFrame([(2020, 1, 3)], "season int, game int, v int"), root, ["season"])
    got = rows(read_latest_partitions(spark, root, "season", since=base).select("season", "game", "v"))
    assert got == [(2020, 1, 3)]  # the 2019 season of the older build is not mixed in


def test_upsert_ignores_earlier_runs_on_other_data(spark, sf0001, odd):
    from nordlys.plans import matches

    out = os.path.join(tempfile.mkdtemp(prefix="nordlys-upsert-"), "games")
    matches.games_upsert(spark, odd, out_dir=out)
    again = matches.games_upsert(spark, sf0001, out_dir=out)
    assert rows(again) == rows(matches.games_scoreboard(spark, sf0001))

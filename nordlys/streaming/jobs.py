"""Streaming jobs over a folder that receives the shot feed or article lines as files.

* :func:`start_games_stream` keeps the game results current. The scoreboard is a per-game
  maximum, so re-delivered shots cannot change it and the aggregation needs no
  deduplication state: its state is one small row per game.
* :func:`start_standings_stream` keeps the standings current: a stateful step
  retracts and re-adds a game's team-game rows whenever a shot changes its result, and a
  streaming aggregation sums them, so a late shot that changes a result moves the points
  of both teams and each micro-batch costs in proportion to the games it changed.
* :func:`start_watermarked_games_stream` closes a game once no shot of it has arrived
  for a lateness limit, emits its result once, and drops shots of it that arrive later.
  A closed game leaves a small marker in the state for good.
* :func:`start_shots_dedup_stream` passes the feed through with re-delivered shots
  removed. It remembers every shotID, so a copy is recognised however late it arrives.
* :func:`start_word_counts_stream` keeps per-language word counts current.

The ``run_*`` helpers process everything available (``availableNow``) and return the
current result table.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from nordlys.functions.text import LENIENT
from nordlys.operators import games as G
from nordlys.operators import league as L
from nordlys.operators import words as W
from nordlys.sources.articles import ARTICLE_LINES_SCHEMA
from nordlys.sources.shots import SHOTS_SCHEMA
from nordlys.streaming.sinks import KeyedLog

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"


_CHANGELOG_CONF = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk, snapshots to the
    checkpoint), unless the session already names a state store provider. When chosen
    here, changelog checkpointing is switched on too, so each micro-batch uploads only
    the state it changed."""
    current = spark.conf.get(_PROVIDER_CONF, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(_PROVIDER_CONF, ROCKSDB)
        spark.conf.set(_CHANGELOG_CONF, "true")


def _file_stream(spark: SparkSession, schema, feed_dir: str, files_per_trigger: int | None) -> DataFrame:
    """A folder of Parquet files as a stream; each trigger takes all new files unless limited."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(feed_dir)


def read_shot_stream(spark: SparkSession, feed_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """The shot feed as a stream of Parquet files, oldest file first."""
    return _file_stream(spark, SHOTS_SCHEMA, feed_dir, files_per_trigger)


def read_line_stream(spark: SparkSession, feed_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Article lines as a stream of Parquet files."""
    return _file_stream(spark, ARTICLE_LINES_SCHEMA, feed_dir, files_per_trigger)


def games_log(sink_dir: str) -> KeyedLog:
    return KeyedLog(f"{sink_dir}/games", [*G.GAME_COLUMNS[:5]], G.GAME_COLUMNS, ["season"])


def standings_log(sink_dir: str) -> KeyedLog:
    return KeyedLog(f"{sink_dir}/standings", ["season", "teamCode"], L.STANDING_COLUMNS, ["season"])


def word_counts_log(sink_dir: str) -> KeyedLog:
    return KeyedLog(f"{sink_dir}/word_counts", ["language", "word"], ["language", "word", "count"], ["language"])


def _streaming_games(shots: DataFrame) -> DataFrame:
    return G.scoreboard(shots).select(*G.GAME_COLUMNS)


def start_games_stream(
    spark: SparkSession,
    feed_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    use_rocksdb_state(spark)
    sink = games_log(sink_dir)
    games = _streaming_games(read_shot_stream(spark, feed_dir, files_per_trigger))
    writer = (
        games.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda df, batch_id: sink.append(df, batch_id))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# Games with neighbouring ids share one state row and one call of the state function, since
# a call costs far more than the few shots that one game has in a micro-batch.
_GAMES_TOGETHER = 64
_GAME = G.GAME_COLUMNS[:5]
_RESULT = ["home", "away", "goal_time"]
_GAME_FIELDS = "season int, game_id bigint, homeTeamCode string, awayTeamCode string, isPlayOffGame int"

_SIGNED_SCHEMA = (
    "season int, game_id bigint, teamCode string, isPlayOffGame int, goalsScored int,"
    " goalsConceded int, lastGoalTime int, sign int"
)
_RESULT_STATE_SCHEMA = f"games array<struct<{_GAME_FIELDS}, home int, away int, goal_time int>>"


def _shot_results(shots: DataFrame, *more: Column) -> DataFrame:
    """What each shot says about its game's result, and the block of games it belongs to.
    A game's result is the largest of each column over its shots."""
    goal = F.col("event") == "GOAL"

    def scored(side: str, before: str) -> Column:
        return F.greatest(F.lit(0), F.col(before) + (goal & (F.col("team") == side)).cast("int"))

    return shots.select(
        F.floor(F.col("game_id") / _GAMES_TOGETHER).alias("block"),
        *_GAME,
        scored("HOME", "homeTeamGoals").alias("home"),
        scored("AWAY", "awayTeamGoals").alias("away"),
        F.greatest(F.lit(0), F.when(goal, F.col("time"))).alias("goal_time"),
        *more,
    )


# Rows that a task holds while it combines shots.
_SHOTS_TOGETHER = 500_000


def _combine_shots(batches):
    """One row for each game of a task's shots, with the largest of each result column, so that
    few rows reach the state function. Rows that do not combine are passed on early."""
    import pyarrow as pa

    keys = ["block", *_GAME]
    names = [*keys, *_RESULT]

    def combined(held):
        # Named anew, since fields that may not be null turn into ones that may.
        table = pa.Table.from_batches([pa.RecordBatch.from_arrays(b.columns, names) for b in held])
        most = table.group_by(keys).aggregate([(c, "max") for c in _RESULT])
        return most.select([*keys, *[f"{c}_max" for c in _RESULT]]).rename_columns(names).to_batches(max_chunksize=10_000)

    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= _SHOTS_TOGETHER:
            held = combined(held)
            n = sum(b.num_rows for b in held)
            if 2 * n > _SHOTS_TOGETHER:
                yield from held
                held, n = [], 0
    if n:
        yield from combined(held)


def _largest(batches, columns: list[str]) -> dict[tuple, tuple]:
    """The largest value of each column for every game. The frames are folded one at a
    time, so games with many shots never sit in memory whole."""
    found: dict[tuple, tuple] = {}
    for pdf in batches:
        most = pdf.groupby(_GAME, sort=False)[columns].max()
        for game, new in zip(most.index, most.itertuples(index=False, name=None)):
            found[game] = tuple(map(max, found.get(game, new), new))
    return found


def _known_games(state) -> dict[tuple, tuple]:
    """The games of a state row: their keys and what is kept of each."""
    return {tuple(g[:5]): tuple(g[5:]) for g in state.get[0]} if state.exists else {}


def _keep_games(state, games: dict[tuple, tuple]) -> None:
    state.update(([(*game, *kept) for game, kept in games.items()],))


def _result_changes():
    """The state function of the standings stream: fold new shots into the scoreboards of a
    block of games and, for each game whose result changed, emit its two team-game rows with
    sign -1 for the previous result and +1 for the new one."""
    import pandas as pd

    def rows(game, result, sign):
        season, game_id, home_code, away_code, playoff = game
        home, away, goal_time = result
        return [
            [season, game_id, home_code, playoff, home, away, goal_time, sign],
            [season, game_id, away_code, playoff, away, home, goal_time, sign],
        ]

    def fn(key, batches, state):
        games, out = _known_games(state), []
        for game, new in _largest(batches, _RESULT).items():
            old = games.get(game)
            new = tuple(map(max, old or new, new))
            if new != old:
                out += rows(game, old, -1) if old else []
                out += rows(game, new, 1)
                games[game] = new
        if out:
            _keep_games(state, games)
            yield pd.DataFrame(
                out,
                columns=["season", "game_id", "teamCode", "isPlayOffGame", "goalsScored",
                         "goalsConceded", "lastGoalTime", "sign"],
            )

    return fn


def start_standings_stream(
    spark: SparkSession,
    feed_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep the regular-season standings current.

    Each task combines its shots to one row per game. These are shuffled by blocks of games
    into a stateful step that keeps each game's scoreboard and,
    when a shot changes the result, retracts the game's old team-game rows and adds the new
    ones. A streaming aggregation sums the signed points, wins, losses and goals per season
    and team. Each micro-batch therefore costs in proportion to the games it changed, and
    a late shot that changes a result moves the points of both teams.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    use_rocksdb_state(spark)
    sink = standings_log(sink_dir)
    shots = read_shot_stream(spark, feed_dir, files_per_trigger).where(F.col("isPlayOffGame") == 0)
    results = _shot_results(shots)
    signed = results.mapInArrow(_combine_shots, results.schema).groupBy("season", "block").applyInPandasWithState(
        _result_changes(), _SIGNED_SCHEMA, _RESULT_STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    points = L.with_points(signed)
    sign = F.col("sign")
    table = points.groupBy("season", "teamCode").agg(
        F.sum(sign).cast("bigint").alias("games"),
        F.sum(F.col("win") * sign).cast("bigint").alias("wins"),
        F.sum(F.col("loss") * sign).cast("bigint").alias("losses"),
        F.sum(F.col("goalsScored") * sign).cast("bigint").alias("goalsScored"),
        F.sum(F.col("goalsConceded") * sign).cast("bigint").alias("goalsConceded"),
        F.sum(F.col("points") * sign).cast("bigint").alias("points"),
    )
    writer = (
        table.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda df, batch_id: sink.append(df, batch_id))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


WATERMARKED_COLUMNS = [*G.GAME_COLUMNS, "first_arrival", "last_arrival"]

_CLOSED_SCHEMA = (
    "season int, game_id bigint, homeTeamCode string, awayTeamCode string, isPlayOffGame int,"
    " homeGoals int, awayGoals int, lastGoalTime int, first_ms long, last_ms long"
)
_CLOSED_TABLE = _CLOSED_SCHEMA.replace("first_ms long, last_ms long", "first_arrival timestamp, last_arrival timestamp")
_GAME_STATE_SCHEMA = (
    f"games array<struct<{_GAME_FIELDS}, home int, away int, goal_time int, minus_first_ms bigint, last_ms bigint, closed boolean>>"
)


def _interval_ms(spark: SparkSession, interval: str) -> int:
    row = spark.range(1).select(
        (F.unix_micros(F.timestamp_seconds(F.lit(0)) + F.expr(f"INTERVAL {interval}")) / 1000).cast("long").alias("ms")
    ).first()
    return int(row["ms"])


def _close_games(lateness_ms: int):
    """The state function for a block of games: fold new shots into the running results and
    emit each game once when no shot of it has arrived for ``lateness_ms`` (by the watermark).
    The closed marker stays for good, so shots of the game that arrive later are dropped
    however late they are."""
    import pandas as pd

    def fn(key, batches, state):
        watermark = state.getCurrentWatermarkMs()
        games, out = _known_games(state), []
        arrived = {} if state.hasTimedOut else _largest(batches, [*_RESULT, "minus_first_ms", "last_ms"])
        for game, (*result, minus_first, last, closed) in games.items():
            # A game that expires now does so before the shots that just arrived.
            if not closed and last + lateness_ms < watermark + (game in arrived):
                out.append([*game, *result, -minus_first, last])
                games[game] = (*result, minus_first, last, True)
        for game, new in arrived.items():
            *old, closed = games.get(game, (*new, False))
            if not closed:
                games[game] = (*map(max, old, new), False)
        _keep_games(state, games)
        still_open = [last for *_, last, closed in games.values() if not closed]
        if still_open:
            state.setTimeoutTimestamp(max(min(still_open) + lateness_ms, watermark + 1))
        if out:
            yield pd.DataFrame(
                out,
                columns=["season", "game_id", "homeTeamCode", "awayTeamCode", "isPlayOffGame",
                         "homeGoals", "awayGoals", "lastGoalTime", "first_ms", "last_ms"],
            )

    return fn


def start_watermarked_games_stream(
    spark: SparkSession,
    feed_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    lateness: str = "1 hour",
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Game results emitted once per game, when none of its shots has arrived for
    ``lateness`` (event time = arrival time, tracked by a watermark). Shots of a closed game
    that arrive afterwards are dropped: the state keeps a few numbers for each game.

    The closing logic runs in ``applyInPandasWithState``: Spark shuffles the shots by blocks
    of games and keeps the state in its state store; each call folds the new shots of one
    block with pandas.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    use_rocksdb_state(spark)
    lateness_ms = _interval_ms(spark, lateness)
    shots = read_shot_stream(spark, feed_dir, files_per_trigger).withWatermark("ingested_at", lateness)
    arrival = F.unix_millis("ingested_at")
    results = _shot_results(shots, F.col("ingested_at"), (-arrival).alias("minus_first_ms"), arrival.alias("last_ms"))
    closed = results.groupBy("season", "block").applyInPandasWithState(
        _close_games(lateness_ms),
        _CLOSED_SCHEMA,
        _GAME_STATE_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    out = closed.select(
        *G.GAME_COLUMNS,
        F.timestamp_millis("first_ms").alias("first_arrival"),
        F.timestamp_millis("last_ms").alias("last_arrival"),
    )
    return (
        out.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{sink_dir}/closed_games")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def start_shots_dedup_stream(
    spark: SparkSession,
    feed_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append the first copy of every shot to a Parquet sink (exactly-once file sink).

    Every shotID seen is remembered, so neither a late shot nor a late copy is mistaken;
    the state (in RocksDB) grows with the number of shots."""
    use_rocksdb_state(spark)
    shots = read_shot_stream(spark, feed_dir, files_per_trigger)
    firsts = shots.dropDuplicates(["shotID"])
    return (
        firsts.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{sink_dir}/shots")
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def start_word_counts_stream(
    spark: SparkSession,
    feed_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    mode: str = LENIENT,
    available_now: bool = True,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    use_rocksdb_state(spark)
    sink = word_counts_log(sink_dir)
    lines = read_line_stream(spark, feed_dir, files_per_trigger).select("lang", "text")
    counts = W.words(lines, mode).groupBy("language", "word").agg(F.count(F.lit(1)).alias("count"))
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(lambda df, batch_id: sink.append(df, batch_id))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def stop_after(query: StreamingQuery, batches: int, poll_seconds: float = 0.05) -> None:
    """Stop a running query once it has completed ``batches`` micro-batches (or ended)."""
    while query.isActive:
        progress = query.lastProgress
        if progress is not None and progress["batchId"] + 1 >= batches:
            break
        time.sleep(poll_seconds)
    query.stop()


def run_games_stream(spark: SparkSession, feed_dir: str, sink_dir: str, checkpoint_dir: str, **options) -> DataFrame:
    run_to_end(start_games_stream(spark, feed_dir, sink_dir, checkpoint_dir, **options))
    return games_log(sink_dir).current(spark)


def run_games_stream_with_restart(
    spark: SparkSession, feed_dir: str, sink_dir: str, checkpoint_dir: str, stop_after_batches: int = 3, **options
) -> DataFrame:
    """Stop the games stream after ``stop_after_batches`` micro-batches, restart it from
    its checkpoint, and return the final games table."""
    stop_after(start_games_stream(spark, feed_dir, sink_dir, checkpoint_dir, **options), stop_after_batches)
    run_to_end(start_games_stream(spark, feed_dir, sink_dir, checkpoint_dir, **options))
    return games_log(sink_dir).current(spark)


def run_standings_stream(spark: SparkSession, feed_dir: str, sink_dir: str, checkpoint_dir: str, **options) -> DataFrame:
    run_to_end(start_standings_stream(spark, feed_dir, sink_dir, checkpoint_dir, **options))
    return standings_log(sink_dir).current(spark)


def run_watermarked_games_stream(
    spark: SparkSession, feed_dir: str, sink_dir: str, checkpoint_dir: str, lateness: str = "1 hour", **options
) -> DataFrame:
    run_to_end(start_watermarked_games_stream(spark, feed_dir, sink_dir, checkpoint_dir, lateness, **options))
    return spark.read.schema(_CLOSED_TABLE).parquet(f"{sink_dir}/closed_games").select(*WATERMARKED_COLUMNS)


def run_shots_dedup_stream(spark: SparkSession, feed_dir: str, sink_dir: str, checkpoint_dir: str, **options) -> DataFrame:
    run_to_end(start_shots_dedup_stream(spark, feed_dir, sink_dir, checkpoint_dir, **options))
    return spark.read.schema(SHOTS_SCHEMA).parquet(f"{sink_dir}/shots").select(*[f.name for f in SHOTS_SCHEMA.fields])


def run_word_counts_stream(spark: SparkSession, feed_dir: str, sink_dir: str, checkpoint_dir: str, **options) -> DataFrame:
    run_to_end(start_word_counts_stream(spark, feed_dir, sink_dir, checkpoint_dir, **options))
    current = word_counts_log(sink_dir).current(spark)
    return current.withColumn("word_length", F.length("word")).select(*W.WORD_COUNT_COLUMNS)

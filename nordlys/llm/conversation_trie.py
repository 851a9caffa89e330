"""The prefix trie of conversations: which openings are shared, by how many, at what cost.

A node is a distinct sequence of first turns, and every conversation that starts with it is a
member. The trie is found by peeling: the longest conversations come first, equal ones merge
into nodes, and every node then loses its last turn and meets the conversations that end one
turn earlier. Each level groups only what is left of the deeper ones, so prefixes are never
listed for each conversation, and counts of a subtree are complete when its top is found.

Texts do not travel: a turn is a 16-byte digest of role and text and a number of words. The
digests of one conversation meet in one task. Counts are added up before they are shuffled, so
an opening that most conversations share is no hot spot. A few conversations can be far longer
than all others; their ends are peeled inside tasks, each with those of one opening, instead of
in a job for every turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nordlys.llm.mixing import count_words
from nordlys.sources.tables import fresh_dir, write_table

_TURN_BYTES = 16
_COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_LEVEL = "path binary, words array<long>, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
_NODE = f"{_LEVEL}, depth long, node string, up string"
# At most this many conversations are peeled inside tasks.
_FEW_LONG = 1_000
# Fewer than this many parents can have more than this share of all children.
_MANY_CHILDREN = 10_000
_TEXT_BYTES = 1 << 20


class Trie(NamedTuple):
    """``nodes``: node, conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves and
    saved_tokens. ``endings``: conv_id and the node that holds the whole conversation."""

    nodes: DataFrame
    endings: DataFrame


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation's turns as a string of digests and a list of word counts."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * _TURN_BYTES)
    turn = F.struct(F.col("turn").cast("long").alias("turn"), digest.alias("digest"), count_words(text).cast("long").alias("words"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    ordered = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return ordered.select("conv_id", F.unhex(F.array_join("t.digest", "")).alias("path"), F.col("t.words").alias("words"), F.size("t").alias("depth"))


def _peel(nodes: DataFrame, depth: int) -> DataFrame:
    """Nodes without their last turn, as children of the level above."""
    return nodes.select(
        F.substring("path", 1, depth * _TURN_BYTES).alias("path"),
        F.slice("words", 1, depth).alias("words"),
        "conv_id",
        "n_convs",
        F.lit(1).cast("long").alias("n_children"),
        "n_leaves",
        "saved_tokens",
    )


def _merge(rows: DataFrame, depth: int) -> DataFrame:
    """One node for all rows of the same path, with the sums of its subtree."""
    last = F.coalesce(F.try_element_at("words", F.lit(-1)), F.lit(0))
    up = F.sha2(F.substring("path", 1, (depth - 1) * _TURN_BYTES), 256) if depth else F.lit(None).cast("string")
    return (
        rows.groupBy("path", "words")
        .agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in _COUNTS])
        .withColumn("n_leaves", F.greatest("n_leaves", F.lit(1)))
        .withColumn("saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * last)
        .withColumns({"depth": F.lit(depth).cast("long"), "node": F.sha2("path", 256), "up": up})
    )


def _peel_long(paths: DataFrame, above: int) -> DataFrame:
    """All nodes deeper than ``above``, peeled in one task for each opening of that length.
    Only the nodes right below ``above`` keep their path, to be peeled on."""

    def peel(table: pa.Table) -> pa.Table:
        by_depth: dict[int, list] = {}
        for path, words, conv_id in zip(*(table[c].to_pylist() for c in ("path", "words", "conv_id"))):
            by_depth.setdefault(len(words), []).append((path, words, (conv_id, 1, 0, 0, 0)))
        found: dict[str, list] = {c: [] for c in _SCHEMA.names}
        nodes: dict[bytes, tuple[list, list]] = {}
        for d in range(max(by_depth), above, -1):
            size = d * _TURN_BYTES
            rows = [(path[:size], words, (n[0], n[1], 1, n[3], n[4])) for path, (words, n) in nodes.items()]
            nodes = {}
            for path, words, new in rows + by_depth.get(d, []):
                old = nodes.setdefault(path, (words, [new[0], 0, 0, 0, 0]))[1]
                old[:] = [min(old[0], new[0]), *(a + b for a, b in zip(old[1:], new[1:]))]
            for path, (words, n) in nodes.items():
                n[3] = max(n[3], 1)
                n[4] += (n[1] - 1) * words[d - 1]
                kept = (path, words[:d]) if d == above + 1 else (None, None)
                keys = (hashlib.sha256(path).hexdigest(), hashlib.sha256(path[: size - _TURN_BYTES]).hexdigest())
                for column, value in zip(found.values(), (*kept, *n, d, *keys)):
                    column.append(value)
        return pa.table(found, _SCHEMA)

    opening = F.substring("path", 1, above * _TURN_BYTES).alias("opening")
    return paths.where(F.col("depth") > above).select("path", "words", "conv_id", opening).groupBy("opening").applyInArrow(peel, _NODE)


_LONG = pa.int64()
_SCHEMA = pa.schema(
    [("path", pa.binary()), ("words", pa.list_(_LONG)), ("conv_id", _LONG), *((c, _LONG) for c in _COUNTS), ("depth", _LONG)]
    + [("node", pa.string()), ("up", pa.string())]
)


def _with_parents(nodes: DataFrame) -> DataFrame:
    """The smallest member of every node's parent. Parents with very many children are few
    and reach all tasks, so their children need not meet in one."""
    many = max(_MANY_CHILDREN, nodes.count() // _MANY_CHILDREN)
    parents = nodes.where("n_children > 0").select(F.col("node").alias("up"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    crowded, others = (parents.where(c).drop("n_children") for c in (F.col("n_children") > many, F.col("n_children") <= many))
    columns = ["node", "conv_id", "depth", "parent_conv_id", *_COUNTS]
    below = nodes.select("node", "up", "conv_id", "depth", *_COUNTS)
    in_crowd = below.join(F.broadcast(crowded), "up")
    # The root has no parent and stays in this part.
    rest = below.join(F.broadcast(crowded), "up", "left_anti").join(others, "up", "left")
    return in_crowd.select(*columns).unionByName(rest.select(*columns))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The prefix trie of all conversations in ``turns`` (conv_id, turn, role, text).

    Turns stand in the order of ``turn``, null first; turns that share a number stand in the
    order of their digests, and repeated rows are turns of their own. Null roles and texts are
    empty. ``conversations`` adds the ids of conversations that may have no turn; these are
    members of the root alone. Rows without conv_id are left out, other columns play no part,
    and no conversations make no nodes, not even a root.

    A node's conv_id is its smallest member: the first ``depth`` turns of that conversation
    are the node's text. n_convs counts members, n_children the nodes one turn longer, n_leaves
    the childless nodes of the subtree. saved_tokens adds up, over the subtree, the words of
    each node's last turn times its members but one: what a model that keeps read prefixes saves.
    """
    spark = turns.sparkSession
    folder = fresh_dir(spark, "llm", "conversation-trie")
    paths = _paths(turns, conversations)
    written = write_table(paths, f"{folder}/conversations", ["depth"])
    paths = spark.read.schema(paths.schema).parquet(written)
    endings = paths.select("conv_id", F.sha2("path", 256).alias("node"))
    lengths = {r.depth: r["count"] for r in paths.groupBy("depth").count().collect()}
    if not lengths:
        return Trie(_with_parents(spark.createDataFrame([], _NODE)), endings)
    deepest = max(lengths)
    while deepest and sum(n for d, n in lengths.items() if d >= deepest) <= _FEW_LONG:
        deepest -= 1

    def save(nodes: DataFrame, level: str) -> DataFrame:
        nodes.write.parquet(f"{folder}/nodes/level={level}")
        return spark.read.schema(_NODE).parquet(f"{folder}/nodes/level={level}")

    level = save(_peel_long(paths, deepest), "longer").where(F.col("depth") == deepest + 1)
    for d in range(deepest, -1, -1):
        one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
        ended = paths.where(F.col("depth") == d).select("path", "words", "conv_id", one.alias("n_convs"), *(none.alias(c) for c in _COUNTS[1:]))
        level = save(_merge(ended.unionByName(_peel(level, d)), d), str(d))
    return Trie(_with_parents(spark.read.schema(_NODE).parquet(f"{folder}/nodes").select(*level.columns)), endings)


def endings_digest(endings: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each node, ascending and joined by commas: node, ends_sha256.

    The ids are joined to pieces of about a megabyte by many tasks, however many end at one
    node; a single task only hashes a node's pieces in order.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, ids, size = None, [], 0

        def piece() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"node": [node], "first": pa.array([ids[0]], pa.int64()), "ids": [",".join(map(str, ids))]})

        for batch in batches:
            for one, conv_id in zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist()):
                if ids and (one != node or size > _TEXT_BYTES):
                    yield piece()
                    ids, size = [], 0
                node, size = one, size + 20
                ids.append(conv_id)
        if ids:
            yield piece()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done: dict[str, list] = {"node": [], "ends_sha256": []}
            for one, ids in zip(batch["node"].to_pylist(), batch["ids"]):
                if one == node:
                    state.update(b",")
                else:
                    if state:
                        done["node"].append(node)
                        done["ends_sha256"].append(state.hexdigest())
                    node, state = one, hashlib.sha256()
                state.update(ids.as_py().encode())
            yield pa.RecordBatch.from_pydict(done, pa.schema([("node", pa.string()), ("ends_sha256", pa.string())]))
        if state:
            yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [state.hexdigest()]})

    dealt = endings.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    pieces = dealt.select("node", "conv_id").mapInArrow(join, "node string, first long, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node string, ends_sha256 string")

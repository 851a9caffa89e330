"""Exact similarity join of documents on the Jaccard similarity of their word shingles.

Similar sets must share one of their first shingles in any fixed order (the prefix), so
documents meet in tiles: one for each such shingle and band of set sizes. Common shingles
stand last in the order, which keeps tiles small. The smaller of two similar sets has such a
shingle among the first half of its prefix, so only tiles and pairs with one count. In a tile every pair is first judged by
hashed bitmaps: each bit holds the parity of the shingles that hash to it, so two sets
differ in at least as many shingles as their bitmaps do in bits, which bounds the overlap
from above. Only pairs that pass are compared exactly, by intersecting their sorted sets.

Equal sets are joined first and stand for one. A tile is cut into blocks of a few hundred
documents that meet pair by pair, so a large group of near copies spreads over tasks. The
first pass over the tiles proposes the likeliest links that hold each group together; once
they are verified, the second pass goes over the meetings that had more pairs and proposes every
one that may still join two groups.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nordlys.llm.common_keys import join_counted
from nordlys.llm.components import components
from nordlys.llm.shingles import shingle_sets
from nordlys.llm.staging import Workspace
from nordlys.operators.relational import broadcast_if_small

BITS = 1024
BLOCK = 512
_FAR = 1 << 30
_MEETING = ["shingle", "band", "first", "second"]
_COMMON = 200_000
"""Most shingles that are known as common; this list only orders shingles, so its length changes the speed alone."""


def _common_shingles(docs: DataFrame, words: int) -> np.ndarray:
    """Shingles found in many documents, counted over all of them in each task."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter = Counter()
        for batch in batches:
            for i in range(0, len(batch), 1000):
                found, n = np.unique(np.concatenate(shingle_sets(batch["text"][i : i + 1000], words)), return_counts=True)
                total.update(dict(zip(found[n > 2].view(np.int64).tolist(), n[n > 2].tolist())))
        yield pd.DataFrame({"shingle": list(total.keys()), "n": list(total.values())}, dtype="int64")

    counts = docs.select("text").mapInPandas(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = counts.orderBy(F.desc("n"), "shingle").limit(_COMMON).collect()
    return np.sort(np.array([r.shingle for r in rows], np.int64).view(np.uint64))


def _bitmap(shingles: np.ndarray, bits: int = BITS) -> bytes:
    return np.packbits(np.bincount((shingles % bits).astype(int), minlength=bits) & 1).tobytes()


def _fine_bitmap(shingles: np.ndarray) -> bytes:
    """A bitmap with two to four bits for each shingle; its length is a power of two."""
    return _bitmap(shingles, max(64, 1 << (2 * len(shingles)).bit_length()))


def _differing(x: bytes, y: bytes) -> int:
    """Differing bits of two fine bitmaps; the longer one is folded to the shorter's length."""
    a, b = (np.frombuffer(m, np.uint64) for m in sorted((x, y), key=len))
    return int(np.bitwise_count(a ^ np.bitwise_xor.reduce(b.reshape(-1, len(a)))).sum())


def _sketches(docs: DataFrame, words: int, percent: int, common: np.ndarray) -> DataFrame:
    """Set size, digest, two bitmaps and prefix of every document."""
    known = docs.sparkSession.sparkContext.broadcast(common)

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, s in zip(batch["doc_id"], shingle_sets(batch["text"], words)):
                prefix = np.empty(0, np.uint64)
                if len(s):
                    length = len(s) - -(-percent * len(s) // 100) + 1
                    place = np.searchsorted(known.value, s)
                    late = np.zeros(len(s), bool)
                    inside = place < len(known.value)
                    late[inside] = known.value[place[inside]] == s[inside]
                    prefix = np.concatenate([s[~late], s[late]])[:length]
                digest = hashlib.blake2b(s.tobytes(), digest_size=16).digest()
                rows.append((doc_id, len(s), digest, _bitmap(s), _fine_bitmap(s), prefix.view(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "digest", "bitmap", "fine", "prefix"])

    # Ids travel as text, since pandas turns whole numbers next to a null into doubles.
    schema = "doc_id string, n int, digest binary, bitmap binary, fine binary, prefix array<long>"
    named = docs.withColumn("doc_id", F.col("doc_id").cast("string"))
    return named.mapInPandas(sketch, schema).withColumn("doc_id", F.col("doc_id").cast("long"))


def _tiles(sketches: DataFrame, percent: int, space: Workspace) -> DataFrame:
    """A row for each document and meeting: prefix shingles that several documents share,
    by size band. A document is at home in its own band and a guest in the next one."""
    # A set has at least 2p / (100 + p) of its shingles in common with a similar set that is not smaller.
    early = F.col("place") <= F.col("n") - F.ceil(F.lit(2 * percent) * F.col("n") / (100 + percent) - 1e-6)
    rows = sketches.select("doc_id", "n", F.posexplode("prefix").alias("place", "shingle")).select("doc_id", "n", "shingle", early.alias("early"))
    holders = Window.partitionBy("shingle")
    shared = rows.withColumns({"of": F.count("*").over(holders), "any_early": F.max("early").over(holders)})
    shared = space.save(shared.where("of > 1 and any_early").drop("of", "any_early"), "shared-shingles")
    band = F.floor(F.log(F.col("n").cast("double")) / float(-np.log(percent / 100))).cast("int")
    placed = shared.select("doc_id", "shingle", "early", F.posexplode(F.array(band, band + 1)).alias("guest", "band"))
    tile = ["shingle", "band"]
    sizes = placed.groupBy(*tile).agg(F.count("*").alias("members"), F.min("guest").alias("least"), F.max("early").alias("any_early"))
    # A tile of one document, or of guests only, has nothing to compare.
    sizes = sizes.where("members > 1 and least = 0 and any_early").drop("least", "any_early")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    # Every two blocks of a large tile meet once.
    others = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda o: F.struct(F.least("block", o).alias("first"), F.greatest("block", o).alias("second")),
    )
    return (
        placed.join(sizes, tile)
        .select("doc_id", "guest", "early", *tile, blocks.alias("blocks"), block.alias("block"))
        .select("doc_id", "guest", "early", *tile, "block", F.inline(others))
    )


def _forest(distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of the spanning forest with the least distances (Prim's method)."""
    n = len(distance)
    best, parent, free = np.full(n, _FAR), np.full(n, -1), np.ones(n, bool)
    for _ in range(n):
        i = int(np.argmin(np.where(free, best, _FAR + 1)))
        free[i] = False
        closer = free & (distance[i] < best)
        best[closer], parent[closer] = distance[i][closer], i
    child = np.flatnonzero(parent >= 0)
    return parent[child], child


def _propose(rows: dict[str, np.ndarray], percent: int, every: bool) -> tuple[np.ndarray, np.ndarray, bool]:
    """Pairs of one meeting that may be similar and are not in one group yet.

    All of them, or only those of a spanning forest of the most similar bitmaps; and whether
    any were left out.
    """
    n, guest, block, bits = rows["n"], rows["guest"], rows["block"], rows["bitmap"]
    x, y = np.triu_indices(len(n), 1)
    meet = (guest[x] + guest[y] < 2) & (rows["component"][x] != rows["component"][y])
    meet &= 100 * np.minimum(n[x], n[y]) >= percent * np.maximum(n[x], n[y])
    early = rows["early"].astype(bool)
    meet &= (early[x] & (n[x] <= n[y])) | (early[y] & (n[y] <= n[x]))
    if rows["first"][0] != rows["second"][0]:
        meet &= block[x] != block[y]
    x, y = x[meet], y[meet]
    differ = np.concatenate(
        [np.empty(0, np.int64)]
        + [np.bitwise_count(bits[x[i : i + 8192]] ^ bits[y[i : i + 8192]]).sum(1, dtype=np.int64) for i in range(0, len(x), 8192)]
    )
    # At most (total - differ) / 2 shingles are common, and at least (total + differ) / 2 in the union.
    total = n[x] + n[y]
    may = 100 * (total - differ) >= percent * (total + differ)
    x, y, differ = x[may], y[may], differ[may]
    if len(x) > 1 and not every:
        distance = np.full((len(n), len(n)), _FAR)
        distance[x, y] = distance[y, x] = differ
        x, y = _forest(distance)
    ids = rows["doc_id"]
    return np.minimum(ids[x], ids[y]), np.maximum(ids[x], ids[y]), len(x) < len(differ)


def _candidates(tiles: DataFrame, traits: DataFrame, percent: int, every: bool) -> DataFrame:
    """Distinct pairs (a, b) proposed by all meetings; ``traits`` has n, bitmap and component.

    Rows where ``more`` is true are no pairs, but name a meeting that left pairs out."""
    key = _MEETING
    columns_out = ["a", "b", "more", *key]
    columns = ["doc_id", "n", "guest", "early", "block", "component", "first", "second"]

    def meetings(batch: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
        data = {c: batch[c].to_numpy(np.int64) for c in columns}
        data["bitmap"] = np.frombuffer(b"".join(batch["bitmap"]), np.uint64).reshape(len(batch), -1)
        ends = [*starts[1:], len(batch)]
        met = [(i, *_propose({c: v[i:j] for c, v in data.items()}, percent, every)) for i, j in zip(starts, ends) if j - i > 1]
        a, b = (np.concatenate([np.empty(0, np.int64), *(m[k] for m in met)]) for k in (1, 2))
        pairs = pd.DataFrame({"a": a, "b": b}).drop_duplicates().assign(more=False, **dict.fromkeys(key, 0))
        return pd.concat([pairs, batch.iloc[[m[0] for m in met if m[3]]][key].assign(a=0, b=0, more=True)])[columns_out]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None  # the last meeting of a batch may go on in the next one
        for batch in batches:
            batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            keys = batch[key].to_numpy(np.int64)
            starts = np.flatnonzero(np.concatenate([[True], (keys[1:] != keys[:-1]).any(1)]))
            if len(starts) > 1:
                yield meetings(batch[: starts[-1]], starts[:-1])
            rest = batch[starts[-1] :]
        if rest is not None:
            yield meetings(rest, np.zeros(1, int))

    rows = tiles.join(traits, "doc_id").repartition(*key).sortWithinPartitions(*key)
    return rows.mapInPandas(run, "a long, b long, more boolean, shingle long, band int, first int, second int").distinct()


def _verify(pairs: DataFrame, unique: DataFrame, docs: DataFrame, space: Workspace, name: str, words: int, percent: int) -> DataFrame:
    """The pairs whose sets are similar: a bound from the fine bitmaps first, then the exact
    intersection of the sorted sets."""

    def bound(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            differ = np.array([_differing(x, y) for x, y in zip(batch["x"], batch["y"])], np.int64)
            total = (batch["nx"] + batch["ny"]).to_numpy(np.int64)
            yield batch.loc[100 * (total - differ) >= percent * (total + differ), ["a", "b"]]

    def collect_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [s.tobytes() for s in shingle_sets(batch["text"], words)]
            yield pd.DataFrame({"id": batch["doc_id"], "shingles": sets})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            similar = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                common = len(np.intersect1d(x, y, assume_unique=True))
                similar.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.loc[similar, ["a", "b"]]

    of_a = unique.select(F.col("doc_id").alias("a"), F.col("fine").alias("x"), F.col("n").alias("nx"))
    of_b = unique.select(F.col("doc_id").alias("b"), F.col("fine").alias("y"), F.col("n").alias("ny"))
    near = pairs.join(of_a, "a").join(of_b, "b").mapInPandas(bound, "a long, b long")
    pairs = space.save(near, name)
    members = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = docs.join(broadcast_if_small(members), "doc_id").mapInPandas(collect_sets, "id long, shingles binary")
    of_a = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    of_b = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    return pairs.join(of_a, "a").join(of_b, "b").mapInPandas(compare, "a long, b long")


def _repeated(filled: DataFrame, equal: DataFrame) -> DataFrame:
    """Links of each doc_id that stands at several sets with the documents that stand for them."""
    several = filled.groupBy("doc_id").agg(F.min("digest").alias("least"), F.max("digest").alias("most"))
    several = several.where("doc_id is not null and least != most").select("doc_id")
    rows = filled.join(broadcast_if_small(several), "doc_id").select(F.col("doc_id").alias("b"), "digest")
    return rows.join(equal.select("digest", F.col("same").alias("a")), "digest").select("a", "b").where("a != b")


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Two documents are linked when their sets of ``words``-word shingles have a Jaccard
    similarity of ``percent`` hundredths or more; component_id is the smallest doc_id that
    links lead to. A text with fewer words is one shingle; a null text, or one without words, has
    none and is linked with nothing. Rows that repeat a doc_id share their links. A row
    without doc_id belongs to the group of an equal text, or to none.
    """
    space = Workspace(docs.sparkSession, "similar-documents")
    docs = docs.select("doc_id", "text")
    sketches = space.save(_sketches(docs, words, percent, _common_shingles(docs, words)), "sketches")
    # One document stands for all that have its set; what follows from the set is equal in all of them.
    traits = ["n", "bitmap", "fine", "prefix"]
    equal = sketches.where("n > 0").groupBy("digest").agg(
        F.min("doc_id").alias("same"), F.count("*").alias("copies"), *[F.first(c).alias(c) for c in traits]
    )
    equal = space.save(equal, "equal-sets")
    sets = space.save(sketches.select("doc_id", "n", "digest"), "sets")
    space.drop("sketches")
    filled = sets.where("n > 0")
    unique = equal.where("same is not null").select(F.col("same").alias("doc_id"), *traits)
    tiles = space.save(_tiles(unique, percent, space), "tiles")
    space.drop("shared-shingles")
    traits = unique.select("doc_id", "n", "bitmap", F.col("doc_id").alias("component"))
    first = space.save(_candidates(tiles, traits, percent, every=False), "likely-pairs")
    likely = _verify(first.where("not more").select("a", "b"), unique, docs, space, "near-pairs", words, percent)
    links = space.save(likely.unionByName(_repeated(filled, equal)), "likely-links")
    groups = space.save(components(links), "groups")
    grouped = traits.drop("component").join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    traits = grouped.withColumn("component", F.coalesce("component", "doc_id"))
    tiles = tiles.join(broadcast_if_small(first.where("more").select(*_MEETING)), _MEETING)
    second = space.save(_candidates(tiles, traits, percent, every=True).select("a", "b"), "other-pairs")
    space.drop("tiles")
    more = _verify(second, unique, docs, space, "other-near-pairs", words, percent)
    groups = space.save(components(links.unionByName(more)), "all-groups")
    member = equal.join(groups, F.col("same") == F.col("id"), "left").select(
        "digest", "copies", F.coalesce("component", "same").alias("component_id")
    )
    grouped = join_counted(filled.select("doc_id", "n", "digest"), space.save(member, "members"), ["digest"], "copies")
    alone = sets.where("n = 0").select("doc_id", "n", F.col("doc_id").alias("component_id"))
    return grouped.drop("digest").unionByName(alone).select("doc_id", F.col("n").cast("long").alias("n_shingles"), "component_id")

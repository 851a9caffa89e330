"""Ranked word search over a corpus, as a pipeline of stages that each own a part of the terms.

Documents are scored with BM25 in whole numbers. They are read once: every task packs its
documents into blocks and keeps the occurrences of the search items' terms. Then bundles of
items travel through the stages, one bundle for each block of documents. A stage meets a
bundle with the occurrences of its own terms, adds their contributions to the bundle's sparse
document accumulators, and hands it on. The rarest terms belong to the first stage and the
most frequent ones to the last, so the accumulators stay light until the last stage fills
them, picks each item's best documents of the block and sends on only those.

However common a word is, its occurrences lie spread over all blocks, and a task holds one
bundle and one block at a time.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nordlys.llm.staging import Workspace

# ASCII letters and digits, and every character beyond ASCII.
_TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
STAGES = 3
BLOCK_DOCS = 2048
BUNDLE_ITEMS = 256
# Terms of the items that take part in one pass over the documents.
PASS_TERMS = 1_000_000

_BLOCKS = "block long, ids binary, known binary, sizes binary, terms binary, places binary, counts binary"
_BUNDLE = "bundle int, block long, items binary, places binary, scores binary"
_FOUND = "item long, doc_id long, score long"


def terms(text: str | None) -> list[bytes]:
    """Terms of a text in order; only A-Z are lower-cased."""
    return _TERM.findall(text.encode("utf-8", "surrogatepass").lower()) if text else []


def _item_terms(items: DataFrame) -> DataFrame:
    """item (a number for each row), item_id and its distinct terms."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([sorted(set(terms(t.as_py()))) for t in batch["text"]], pa.list_(pa.binary()))
            yield pa.RecordBatch.from_arrays([batch["item"], batch["item_id"], found], ["item", "item_id", "terms"])

    numbered = items.select(F.monotonically_increasing_id().alias("item"), F.col("item_id").cast("long").alias("item_id"), "text")
    return numbered.mapInArrow(cut, "item long, item_id long, terms array<binary>")


def _blocks(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Documents in blocks: ids, sizes in terms, and occurrences of the vocabulary by term."""

    def packed(block: int, ids: list, sizes: list[int], found: list[tuple[int, int, int]]) -> pa.RecordBatch:
        term, place, count = np.array(sorted(found), np.int64).reshape(-1, 3).T
        known = np.array([i is not None for i in ids], np.uint8)
        arrays = [
            np.array([i or 0 for i in ids], np.int64), known, np.array(sizes, np.int64),
            term.astype(np.int32), place.astype(np.int32), count.astype(np.int32),
        ]
        columns = [pa.array([block], pa.int64()), *(pa.array([a.tobytes()], pa.binary()) for a in arrays)]
        return pa.RecordBatch.from_arrays(columns, ["block", "ids", "known", "sizes", "terms", "places", "counts"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, sizes, found = TaskContext.get().partitionId() << 32, [], [], []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                all_terms = terms(text.as_py())
                counts = Counter(filter(None, map(vocabulary.get, all_terms)))
                found.extend((term, len(ids), n) for term, n in counts.items())
                ids.append(doc_id)
                sizes.append(len(all_terms))
                if len(ids) == BLOCK_DOCS:
                    yield packed(block, ids, sizes, found)
                    block, ids, sizes, found = block + 1, [], [], []
        if ids:
            yield packed(block, ids, sizes, found)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(pack, _BLOCKS)


def _frequencies(blocks: DataFrame) -> tuple[int, int, dict[int, int]]:
    """Documents with a term, terms of all documents, and documents by vocabulary term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, size, by_term = 0, 0, Counter()
        for batch in batches:
            for row in batch.to_pylist():
                sizes = np.frombuffer(row["sizes"], np.int64)
                documents, size = documents + int((sizes > 0).sum()), size + int(sizes.sum())
                found, n = np.unique(np.frombuffer(row["terms"], np.int32), return_counts=True)
                by_term.update(dict(zip(found.tolist(), n.tolist())))
        # 0 and -1 are no terms; they stand for the two totals.
        totals = {0: documents, -1: size} | by_term
        yield pa.RecordBatch.from_pydict({"term": pa.array(totals.keys(), pa.int32()), "n": pa.array(totals.values(), pa.int64())})

    rows = blocks.select("sizes", "terms").mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    counts = {r.term: r.n for r in rows}
    return counts.pop(0, 0), counts.pop(-1, 0), counts


def _weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def _owners(frequencies: dict[int, int], stages: int) -> dict[int, int]:
    """The stage of each term: ascending frequency, the same number of occurrences in each."""
    total, so_far, owner = sum(frequencies.values()), 0, {}
    for term in sorted(frequencies, key=lambda t: (frequencies[t], t)):
        owner[term] = min(stages - 1, so_far * stages // total)
        so_far += frequencies[term]
    return owner


def _pass(space: Workspace, docs: DataFrame, items: list, k: int, stages: int, name: str) -> DataFrame:
    """item, doc_id and score: each item's best ``k`` documents of every block."""
    vocabulary: dict[bytes, int] = {}
    wanted = [(r.item, [vocabulary.setdefault(bytes(t), len(vocabulary) + 1) for t in r.terms]) for r in items]
    blocks = space.save(_blocks(docs, vocabulary), f"blocks-{name}")
    documents, size, frequencies = _frequencies(blocks)
    owner = _owners(frequencies, stages)
    bundles = [wanted[i : i + BUNDLE_ITEMS] for i in range(0, len(wanted), BUNDLE_ITEMS)]
    weights = np.zeros(len(vocabulary) + 1, np.int64)
    for term, holding in frequencies.items():
        weights[term] = _weight(documents, holding)

    def owned(stage: int) -> DataFrame:
        """The blocks with only the occurrences of the stage's terms, once for each bundle."""
        mine = np.zeros(len(vocabulary) + 1, bool)
        mine[[t for t, s in owner.items() if s == stage]] = True

        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    kept = mine[np.frombuffer(row["terms"], np.int32)]
                    for c in ("terms", "places", "counts"):
                        row[c] = np.frombuffer(row[c], np.int32)[kept].tobytes()
                    for bundle in range(len(bundles)):
                        yield pa.RecordBatch.from_pylist([{"bundle": bundle} | row], batch.schema.insert(0, pa.field("bundle", pa.int32())))

        return blocks.mapInArrow(keep, f"bundle int, {_BLOCKS}")

    def contributions(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        term, place = np.frombuffer(row["terms"], np.int32), np.frombuffer(row["places"], np.int32)
        count = np.frombuffer(row["counts"], np.int32).astype(np.int64)
        # Python's integers: 90 * n * documents may pass 64 bits before the division.
        norm = np.array([10 + 90 * n * documents // size for n in np.frombuffer(row["sizes"], np.int64).tolist()], np.int64)
        return term, place, weights[term] * (1_000_000_000 * count // (1000 * count + 8 * norm[place]))

    def add(last: bool, carried: pa.Table, occurrences: pa.Table) -> pa.Table:
        row = occurrences.to_pylist()[0]
        bundle = bundles[row["bundle"]]
        scores = np.zeros((len(bundle), len(row["known"])), np.int64)
        for old in carried.to_pylist():
            at = np.frombuffer(old["items"], np.int32), np.frombuffer(old["places"], np.int32)
            scores[at] = np.frombuffer(old["scores"], np.int64)
        term, place, added = contributions(row)
        for i, (_, own) in enumerate(bundle):
            for first, end in zip(np.searchsorted(term, own), np.searchsorted(term, own, "right")):
                scores[i, place[first:end]] += added[first:end]
        if last:
            return best(bundle, row, scores)
        item, doc = np.nonzero(scores)
        packed = {"items": item.astype(np.int32), "places": doc.astype(np.int32), "scores": scores[item, doc]}
        columns = {"bundle": pa.array([row["bundle"]], pa.int32()), "block": pa.array([row["block"]], pa.int64())}
        return pa.table(columns | {c: pa.array([v.tobytes()], pa.binary()) for c, v in packed.items()})

    def best(bundle: list, row: dict, scores: np.ndarray) -> pa.Table:
        ids, known = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["known"], np.uint8)
        found: dict[str, list] = {"item": [], "doc_id": [], "score": []}
        for (item, _), own in zip(bundle, scores):
            docs_in = np.flatnonzero(own)
            docs_in = docs_in[np.lexsort((ids[docs_in], 1 - known[docs_in], -own[docs_in]))[:k]]
            found["item"] += [item] * len(docs_in)
            found["doc_id"] += [int(ids[d]) if known[d] else None for d in docs_in]
            found["score"] += own[docs_in].tolist()
        return pa.table({c: pa.array(v, pa.int64()) for c, v in found.items()})

    travelling = docs.sparkSession.createDataFrame([], _BUNDLE)
    for stage in range(stages):
        last = stage == stages - 1
        met = travelling.groupBy("bundle", "block").cogroup(owned(stage).groupBy("bundle", "block"))
        travelling = met.applyInArrow(partial(add, last), _FOUND if last else _BUNDLE)
    return space.save(travelling, f"best-{name}")


def search(docs: DataFrame, items: DataFrame, k: int = 10, stages: int = STAGES, pass_terms: int = PASS_TERMS) -> DataFrame:
    """The ``k`` best documents for every search item: item_id, rank, doc_id, score.

    ``docs`` has doc_id and text, ``items`` has item_id and text; other columns play no part.
    A term is a run of letters, digits and characters beyond ASCII. With N documents that have
    a term, L terms in all of them and n in one, a document's m is 10 + 90 n N / L, and a term
    that ``df`` documents hold and this one holds ``tf`` times adds
    floor(1000 ln((2 N + 2) / (2 df + 1))) * (10^9 tf / (1000 tf + 8 m)), in whole numbers.

    Only scores above 0 are returned, so null and empty texts neither find nor are found.
    Equal scores are ranked by ascending doc_id; a document without doc_id comes after the
    others. Rows that repeat an id are items or documents of their own. Items with more than
    ``pass_terms`` terms between them are dealt to several passes over the documents.
    """
    space = Workspace(docs.sparkSession, "lexical-search")
    wanted = space.save(_item_terms(items), "items")
    passes = -(-(wanted.agg(F.sum(F.size("terms"))).first()[0] or 0) // pass_terms)
    found = docs.sparkSession.createDataFrame([], _FOUND)
    for turn in range(passes):
        share: Column = (F.pmod(F.xxhash64("item"), F.lit(passes)) == turn) & (F.size("terms") > 0)
        found = found.unionByName(_pass(space, docs, wanted.where(share).select("item", "terms").collect(), k, stages, str(turn)))
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(F.col("rank") <= k)
    names = wanted.select("item", "item_id")
    return ranked.join(names, "item").select("item_id", "rank", "doc_id", "score")

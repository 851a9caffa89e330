"""Token files: the ids of a corpus in document order, entropy-coded for parallel reading.

A file is a Parquet file whose rows are segments. A segment holds whole documents (about
four million ids), one frequency table that all of its blocks share, and blocks of about
a million ids that can be decoded on their own, from the start or from any checkpoint
(:mod:`nordlys.llm.rans`). Files and segments follow each other by ``part`` and
``first_id``. Spark commits the files, so a lost executor leaves no half-written segment.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nordlys.llm.rans import Block, Decoder, Table, encode, make_table
from nordlys.llm.tokenizing import cached_tokenizer

SEGMENT_IDS = 1 << 22
BLOCK_IDS = 1 << 20

_BLOCK_TYPE = "array<struct<count:long,words:binary,states:binary,offsets:binary,crc32:long>>"
SEGMENT_SCHEMA = (
    "part int, first_id long, n_ids long, doc_ids array<long>, lengths array<long>, "
    f"table_ids binary, table_frequencies binary, blocks {_BLOCK_TYPE}"
)
_LONG = pa.int64()
_BLOCK = [("count", _LONG), *((c, pa.binary()) for c in ("words", "states", "offsets")), ("crc32", _LONG)]
_SEGMENT = pa.schema(
    [("part", pa.int32()), ("first_id", _LONG), ("n_ids", _LONG), ("doc_ids", pa.list_(_LONG)), ("lengths", pa.list_(_LONG))]
    + [("table_ids", pa.binary()), ("table_frequencies", pa.binary()), ("blocks", pa.list_(pa.struct(_BLOCK)))]
)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode every whole text of ``docs`` and write the ids to a new folder ``path``.

    Documents stand in ascending doc_id order (null ids first, repeated ids by text hash),
    each followed by ``end_id``; a null or empty text is ``end_id`` alone.
    """
    end = end_id.to_bytes(4, "little")

    def segment(part: int, first: int, docs_in: list, encoded: list[bytes]) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(encoded), "<u4")
        table = make_table(ids)
        blocks = [encode(ids[i : i + BLOCK_IDS], table)._asdict() for i in range(0, len(ids), BLOCK_IDS)]
        row = {
            "part": part,
            "first_id": first,
            "n_ids": len(ids),
            "doc_ids": docs_in,
            "lengths": [len(e) // 4 for e in encoded],
            "table_ids": table.ids.astype("<u4").tobytes(),
            "table_frequencies": table.frequencies.astype("<u4").tobytes(),
            "blocks": blocks,
        }
        return pa.RecordBatch.from_pylist([row], _SEGMENT)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = cached_tokenizer(tokenizer).ids
        part, first, size, docs_in, encoded = TaskContext.get().partitionId(), 0, 0, [], []
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                docs_in.append(doc_id)
                encoded.append(ids_of(text.as_py()) + end)
                size += len(encoded[-1]) // 4
                if size >= SEGMENT_IDS:
                    yield segment(part, first, docs_in, encoded)
                    first, size, docs_in, encoded = first + size, 0, [], []
        if encoded:
            yield segment(part, first, docs_in, encoded)

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange(*order)
    segments = ordered.sortWithinPartitions(*order).mapInArrow(run, SEGMENT_SCHEMA)
    segments.write.option("compression", "none").parquet(path)


def _segment_ids(row: dict) -> np.ndarray:
    frequencies = np.frombuffer(row["table_frequencies"], "<u4").astype(np.uint64)
    decoder = Decoder(Table(np.frombuffer(row["table_ids"], "<u4"), frequencies))
    return np.concatenate([decoder.decode(Block(**b)) for b in row["blocks"]])


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Every document of the files: doc_id, start (ids before it), n_tokens, ids_crc32 and ids.

    The decoded ids are checked against the blocks' checksums. ``with_ids=False`` leaves
    out the array of ids.
    """
    segments = spark.read.schema(SEGMENT_SCHEMA).parquet(path)
    # One row for each written file.
    sizes = segments.groupBy("part").agg(F.sum("n_ids").alias("n")).orderBy("part").collect()
    before = dict(zip((r.part for r in sizes), np.cumsum([0, *(r.n for r in sizes)]).tolist()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = _segment_ids(row)
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                data = memoryview(ids.astype("<u4")).cast("B")
                out = {
                    "doc_id": pa.array(row["doc_ids"], _LONG),
                    "start": before[row["part"]] + row["first_id"] + ends - lengths,
                    "n_tokens": lengths,
                    "ids_crc32": [zlib.crc32(data[4 * (e - n) : 4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())],
                }
                if with_ids:
                    out["ids"] = [ids[e - n : e].astype(np.int32) for e, n in zip(ends, lengths)]
                yield pa.RecordBatch.from_pydict(out)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    return segments.repartition("part", "first_id").mapInArrow(run, schema)

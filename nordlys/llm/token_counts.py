"""Token counts of whole texts, with huge texts counted in overlapping pieces.

A text up to ``piece`` characters is encoded as it stands. A longer one is cut into pieces
that each run on into the next by ``overlap`` characters, so its work is spread over tasks:

1. Every piece is encoded by itself, with the place of each token. Near its ends, where
   another piece covers the same characters, it reports the stable boundaries it found and
   the tokens before them.
2. Two neighbours are spliced at the first stable boundary that both report: the left piece
   counts up to there and the right one from there on.
3. A text with a pair of pieces that share no such boundary is counted again with pieces and
   overlaps eight times as long, until a piece holds the whole text.

A boundary is stable when every way of reading the text cuts there: before a space or newline
that follows a visible character, or before a mark that follows a letter. A byte-level
tokenizer starts afresh at such a place, whatever comes before it.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nordlys.llm.staging import Workspace
from nordlys.llm.tokenizing import cached_tokenizer

PIECE = 1 << 15
OVERLAP = 256
_GROWTH = 8
_STABLE = re.compile(r"(?<=\S)[ \n]|(?<=[A-Za-zぁ-んァ-ヶ一-龥가-힣])[.,;:!?，。、]")
_PIECE_SCHEMA = "doc_id long, digest binary, n_bytes long, n int, n_tokens long, head map<long,long>, tail map<long,long>"


@lru_cache(maxsize=2)
def _library(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def _boundaries(text: str, ends: list[int], start: int, stop: int, offset: int) -> list[tuple[int, int]]:
    """Stable token boundaries in text[start:stop] as (place in the document, tokens before)."""
    found = []
    for match in _STABLE.finditer(text, max(start, 1), stop):
        before = bisect_right(ends, match.start())
        if before and ends[before - 1] == match.start():
            found.append((offset + match.start(), before))
    return found


def encode_piece(tokenizer: Tokenizer, text: str, offset: int, overlap: int) -> tuple[int, list, list]:
    """Tokens of one piece, and its stable boundaries near the start and near the end."""
    ends = [end for _, end in tokenizer.encode(text, add_special_tokens=False).offsets]
    head = _boundaries(text, ends, 0, overlap, offset) if offset else []
    return len(ends), head, _boundaries(text, ends, max(0, len(text) - overlap), len(text), offset)


def _whole(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Counts of texts that need no cutting."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = cached_tokenizer(tokenizer).ids
        for batch in batches:
            counts = pa.array([len(ids_of(text.as_py())) // 4 for text in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], counts], ["doc_id", "n_bytes", "n_tokens"])

    return docs.select("doc_id", "n_bytes", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def _pieces(docs: DataFrame, tokenizer: str, piece: int, overlap: int) -> DataFrame:
    """One row for each piece of each text, encoded; equal rows of the input count once."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _library(tokenizer)
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                n = one["n"][0].as_py()
                count, head, tail = encode_piece(library, one["text"][0].as_py(), n * piece, overlap)
                places = pa.map_(pa.int64(), pa.int64())
                made = [pa.array([count], pa.int64()), pa.array([head], places), pa.array([tail], places)]
                columns = [one[c] for c in ("doc_id", "digest", "n_bytes", "n")] + made
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "digest", "n_bytes", "n", "n_tokens", "head", "tail"])

    last = F.floor((F.length("text") - 1) / piece).cast("int")
    cut = docs.select("doc_id", "digest", "n_bytes", "text", F.explode(F.sequence(F.lit(0), last)).alias("n"))
    text = F.substring("text", F.col("n") * piece + 1, F.lit(piece + overlap))
    dealt = cut.withColumn("text", text).repartition("doc_id", "digest", "n")
    return dealt.mapInArrow(encode, _PIECE_SCHEMA)


def _spliced(pieces: DataFrame) -> DataFrame:
    """Tokens and copies of each cut text; null tokens where two neighbours share no stable boundary."""
    key = ["doc_id", "digest", "n_bytes"]
    once = pieces.groupBy(*key, "n").agg(F.count("*").alias("copies"), *[F.first(c).alias(c) for c in ("n_tokens", "head", "tail")])
    following = Window.partitionBy(*key).orderBy("n")
    joined = once.withColumn("next", F.lead("head").over(following)).withColumn(
        "at", F.array_min(F.array_intersect(F.map_keys("tail"), F.map_keys("next")))
    )
    last = F.col("next").isNull()
    part = F.when(last, F.col("n_tokens")).otherwise(F.col("tail")[F.col("at")] - F.col("next")[F.col("at")])
    return joined.groupBy(*key).agg(
        F.when(F.every(last | F.col("at").isNotNull()), F.sum(part)).alias("n_tokens"), F.max("copies").alias("copies")
    )


def count_tokens(docs: DataFrame, tokenizer: str, limit: int, piece: int = PIECE, overlap: int = OVERLAP) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) of every row.

    ``docs`` has doc_id and text; other columns play no part. The counts are those that the
    ``tokenizers`` library gives for the whole text with the byte-level tokenizer file
    ``tokenizer``, without added special tokens. Null and empty texts have no bytes and no
    tokens. Rows without doc_id and repeated rows are counted like any other.
    """
    space = Workspace(docs.sparkSession, "token-counts")
    text = F.coalesce(F.col("text"), F.lit(""))
    size = F.octet_length(text).cast("long")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), size.alias("n_bytes"), text.alias("text"))
    counted = _whole(rows.where(F.length("text") <= piece), tokenizer)
    rest = rows.where(F.length("text") > piece).withColumn("digest", F.unhex(F.sha2("text", 256)))
    turn = 0
    while True:
        spliced = space.save(_spliced(_pieces(rest, tokenizer, piece, overlap)), f"spliced-{turn}")
        each_copy = F.explode(F.sequence(F.lit(1), F.col("copies")))
        done = spliced.where("n_tokens is not null").select("doc_id", "n_bytes", "n_tokens", each_copy).drop("col")
        counted = counted.unionByName(done)
        failed = spliced.where("n_tokens is null").select(F.col("doc_id").alias("id"), F.col("digest").alias("of"))
        if failed.isEmpty():
            break
        piece, overlap, turn = piece * _GROWTH, overlap * _GROWTH, turn + 1
        again = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("digest") == F.col("of"))
        rest = rest.join(failed, again, "left_semi")
        counted = counted.unionByName(_whole(rest.where(F.length("text") <= piece), tokenizer))
        rest = rest.where(F.length("text") > piece)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)

"""Document fingerprints by locally consistent parsing.

A text is cut into phrases of a few characters, phrases into longer phrases, and so on.
Where to cut is decided by deterministic coin tossing: every symbol is relabelled by the
lowest bit in which it differs from its left neighbour, which after four rounds leaves
labels from 0 to 5, and phrases begin at local maxima. A cut depends only on a few
symbols around it, so equal passages get equal phrases wherever they stand, apart from
their edges. A fingerprint keeps, for each of 64 classes, the smallest phrase name of two
levels (phrases of about 9 and 27 characters); the share of equal classes estimates
how much two documents have in common.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nordlys.llm.neighbours import with_lookahead

CLASSES = 64
LEVELS = 3
_EMPTY = 0xFFFF
_CHUNK = 500_000  # characters parsed at a time, so that arrays stay small


def _mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _coin_toss(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Labels from 0 to 5 that differ between neighbours, whose symbols must differ."""
    label = symbols
    for _ in range(4):
        left = np.empty_like(label)
        left[1:] = label[:-1]
        left[first] = ~label[first]
        differ = label ^ left
        bit = np.bitwise_count((differ & (~differ + np.uint64(1))) - np.uint64(1)).astype(np.uint64)
        label = np.uint64(2) * bit + ((label >> bit) & np.uint64(1))
    return label


def _parse(symbols: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of a row of symbols, and the document of each."""
    new = np.ones(len(symbols), bool)
    new[1:] = (symbols[1:] != symbols[:-1]) | (doc[1:] != doc[:-1])
    at = np.flatnonzero(new)
    repeats = np.diff(at, append=len(symbols)).astype(np.uint64)
    # A run of one symbol becomes a single symbol, so that neighbours differ.
    symbols, doc = symbols[at], doc[at]
    symbols = np.where(repeats > 1, _mix(symbols + repeats * np.uint64(0x9E3779B97F4A7C15)), symbols)
    first = np.ones(len(symbols), bool)
    first[1:] = doc[1:] != doc[:-1]
    label = _coin_toss(symbols, first)
    peak = first.copy()
    peak[1:-1] |= (label[1:-1] > label[:-2]) & (label[1:-1] > label[2:]) & ~first[2:]
    start = np.flatnonzero(peak)
    place = np.arange(len(symbols)) - np.repeat(start, np.diff(start, append=len(symbols)))
    parts = _mix(symbols + (place.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD1B54A32D192ED03))
    return _mix(np.add.reduceat(parts, start)), doc[start]


def _sketch_chunk(points: list[np.ndarray]) -> np.ndarray:
    smallest = np.full(len(points) * CLASSES, np.iinfo(np.uint64).max, np.uint64)
    symbols = np.concatenate(points).astype(np.uint64)
    doc = np.repeat(np.arange(len(points)), [len(p) for p in points])
    for level in range(LEVELS):
        if not len(symbols):
            break
        symbols, doc = _parse(symbols, doc)
        if level:
            np.minimum.at(smallest, doc * CLASSES + (symbols & np.uint64(CLASSES - 1)).astype(int), symbols >> np.uint64(6))
    kept = np.minimum(smallest & np.uint64(0xFFFF), _EMPTY - 1).astype(np.uint16)
    return np.where(smallest == np.iinfo(np.uint64).max, np.uint16(_EMPTY), kept).reshape(-1, CLASSES)


def sketch(texts: Sequence[str | None]) -> np.ndarray:
    """One row of 64 numbers for each whole text; null and empty texts have no phrases."""
    rows, chunk, size = [], [], 0
    for text in texts:
        chunk.append(np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32))
        size += len(chunk[-1])
        if size >= _CHUNK:
            rows.append(_sketch_chunk(chunk))
            chunk, size = [], 0
    if chunk:
        rows.append(_sketch_chunk(chunk))
    return np.concatenate(rows) if rows else np.empty((0, CLASSES), np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of classes with equal names among those that either side has (rows of sketches).

    1 for equal texts, two empty ones included; 0 when only one is empty.
    """
    known = (a != _EMPTY) | (b != _EMPTY)
    same = ((a == b) & known).sum(1)
    return np.where(known.any(1), same / np.maximum(1, known.sum(1)), 1.0)


def as_text(sketches: np.ndarray) -> list[str]:
    """Fingerprints as hexadecimal text, four digits for each class."""
    return [row.tobytes().hex() for row in sketches.astype(">u2")]


def splice(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_chars and fingerprint of every whole text, compared with two neighbours.

    The neighbours are the next document by doc_id (the first one, after the last) and the
    document's own text with its last half replaced by the start of the next
    (``edited_sha256``, ``edited_fingerprint``). ``near_edited`` and ``near_next`` are the
    estimated likeness to them, from 0 to 1. Null texts count as empty; repeated rows
    are documents of their own; a lone document follows itself.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None  # the row before this batch, still without its next document
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            ids, ahead, prints = list(batch["doc_id"]), list(batch["ahead"]), sketch(texts)
            if last:
                ids, ahead, texts = [last[0], *ids], [last[1], *ahead], [last[2], *texts]
                prints = np.concatenate([last[3], prints])
            last = ids[-1], ahead[-1], texts[-1], prints[-1:]
            own = np.array([i for i in range(len(ids) - 1) if not ahead[i]], int)
            edited = [splice(texts[i], texts[i + 1]) for i in own]
            changed = sketch(edited)
            yield pd.DataFrame(
                {
                    "doc_id": [ids[i] for i in own],
                    "n_chars": [len(texts[i]) for i in own],
                    "edited_sha256": [hashlib.sha256(t.encode("utf-8", "replace")).hexdigest() for t in edited],
                    "fingerprint": as_text(prints[own]),
                    "edited_fingerprint": as_text(changed),
                    "near_edited": likeness(prints[own], changed),
                    "near_next": likeness(prints[own], prints[own + 1]),
                }
            )

    # Ids travel as text, since pandas turns whole numbers next to a null into doubles.
    named = with_lookahead(docs).withColumn("doc_id", F.col("doc_id").cast("string"))
    compared = named.mapInPandas(
        compare,
        "doc_id string, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )
    return compared.withColumn("doc_id", F.col("doc_id").cast("long"))

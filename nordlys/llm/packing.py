"""Packs token pieces into fixed-size sequences with patterns of a few lengths.

Only the histogram of piece lengths decides the packing, so the plan is small however
many documents there are:

1. Lengths are grouped into 64 classes, and every pattern of two to five classes that
   fills a sequence exactly is listed.
2. Non-negative least squares finds how often to repeat each pattern so that together
   they use up the histogram; the running total of the repeats is rounded.
3. A sequence takes real lengths of its pattern's classes and ends with the length that
   fills it up best, so that patterns leave hardly a gap.
4. What is left is packed by best fit, longest first.

Spark numbers the pieces of each length and looks up the sequence of each number.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nordlys.llm.staging import Workspace
from nordlys.llm.tokenizing import cached_tokenizer

CLASSES = 64
_IN_PARTITION = (1 << 33) - 1  # the bits of monotonically_increasing_id that count rows


def cut_pieces(docs: DataFrame, tokenizer: str, room: int = 4096, end_id: int = 1) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of every document's token pieces.

    A document is its text's ids and ``end_id``; only longer ones are cut, at every
    ``room`` ids. A null or empty text is one piece that holds ``end_id``.
    """
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = cached_tokenizer(tokenizer).ids
        for batch in batches:
            rows = []
            for row, text in enumerate(batch["text"]):
                ids = encode(text.as_py()) + end
                for piece, i in enumerate(range(0, len(ids), 4 * room)):
                    part = ids[i : i + 4 * room]
                    rows.append((row, piece, i // 4, len(part) // 4, zlib.crc32(part)))
            of, piece, *others = np.array(rows, np.int64).reshape(-1, 5).T
            columns = [batch["doc_id"].take(pa.array(of)), pa.array(piece, pa.int32()), *map(pa.array, others)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32"])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, schema)


def class_patterns(classes: int = CLASSES, most: int = 5) -> list[tuple[int, ...]]:
    """Every falling pattern of 2 to ``most`` classes whose sum is ``classes``."""

    def split(rest: int, largest: int, parts: int) -> Iterator[tuple[int, ...]]:
        if parts == 1:
            if 0 < rest <= largest:
                yield (rest,)
            return
        for first in range(min(rest - 1, largest), 0, -1):
            for others in split(rest - first, first, parts - 1):
                yield (first, *others)

    return [p for n in range(2, most + 1) for p in split(classes, classes, n)]


def fit_repeats(patterns: list[tuple[int, ...]], histogram: np.ndarray, rounds: int = 2000) -> np.ndarray:
    """Non-negative repeats x that make ``patterns @ x`` closest to the histogram.

    Solved by accelerated projected gradient steps; long classes weigh more, as they are
    the hardest to place later.
    """
    uses = np.zeros((len(histogram), len(patterns)))
    for j, pattern in enumerate(patterns):
        np.add.at(uses[:, j], list(pattern), 1.0)
    weight = np.sqrt(np.arange(len(histogram)) / len(histogram))[:, None]
    size = max(1.0, histogram.max())
    a, b = uses * weight, histogram / size * weight[:, 0]
    step = 1 / np.linalg.norm(a, 2) ** 2
    x = ahead = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(rounds):
        new = np.maximum(0, ahead - step * (a.T @ (a @ ahead - b)))
        next_pace = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead, x, pace = new + (pace - 1) / next_pace * (new - x), new, next_pace
    return x * size


class Lengths:
    """How many pieces of each length are still to be packed."""

    def __init__(self, counts: dict[int, int]):
        self.left = dict(counts)
        self._present = sum(1 << length for length, n in counts.items() if n)

    def take(self, length: int, n: int) -> None:
        """Takes ``n`` pieces of a length, or gives them back if negative."""
        self.left[length] -= n
        if self.left[length]:
            self._present |= 1 << length
        else:
            self._present &= ~(1 << length)

    def take_each(self, lengths: list[int], wanted: int) -> list[tuple[int, int]]:
        """``wanted`` pieces of the given lengths, as (length, count), in the order given."""
        taken = []
        for length in lengths:
            if n := min(wanted, self.left[length]):
                self.take(length, n)
                wanted -= n
                taken.append((length, n))
        return taken

    def longest(self, most: int) -> int:
        """The longest length present up to ``most``; 0 if there is none."""
        return max(0, (self._present & ((2 << most) - 1)).bit_length() - 1)


def _fit_once(lengths: Lengths, room: int, most_waste: int) -> list[tuple[tuple[int, ...], int]]:
    """Packs what one fit of the patterns can place with gaps up to ``most_waste``."""
    by_class: dict[int, list[int]] = {}
    for length in sorted(lengths.left, reverse=True):
        by_class.setdefault(-(-length * CLASSES // room), []).append(length)
    histogram = np.array([sum(lengths.left[x] for x in by_class.get(c, ())) for c in range(CLASSES + 1)], float)
    full = int(histogram[CLASSES])
    histogram[CLASSES] = 0  # these fill a sequence on their own
    packed = [((length,), n) for length, n in lengths.take_each(by_class.get(CLASSES, []), full)]
    if not histogram.any():
        return packed
    patterns = class_patterns()
    repeats = np.diff(np.rint(np.cumsum(fit_repeats(patterns, histogram))), prepend=0).astype(int).tolist()
    for pattern, n in zip(patterns, repeats):
        # The largest class goes last: its lengths are the ones to choose from.
        *others, _ = reversed(pattern)
        for c in set(others):
            n = min(n, sum(lengths.left[x] for x in by_class.get(c, ())) // others.count(c))
        for group, uses in _side_by_side([lengths.take_each(by_class[c], n) for c in others]) if n > 0 else ():
            space = room - sum(group)
            while uses and space - (last := lengths.longest(space)) <= most_waste:
                used = min(uses, lengths.left[last]) if last else uses
                if last:
                    lengths.take(last, used)
                packed.append(((*group, last) if last else group, used))
                uses -= used
            for length in group if uses else ():
                lengths.take(length, -uses)
    return packed


def fill_patterns(lengths: Lengths, room: int, most_waste: int) -> list[tuple[tuple[int, ...], int]]:
    """Packs all that fitted patterns can place. What one fit leaves has another shape, so it
    is fitted again while that places a tenth of it."""
    packed: list[tuple[tuple[int, ...], int]] = []
    before, now = 0, sum(lengths.left.values())
    while now and (not before or now <= 0.9 * before):
        packed += _fit_once(lengths, room, most_waste)
        before, now = now, sum(lengths.left.values())
    return packed


def plan_packing(counts: dict[int, int], room: int, most_waste: int = 2) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of piece lengths, each at most ``room`` in sum, and how many sequences use each."""
    lengths = Lengths(counts)
    packed = fill_patterns(lengths, room, most_waste)
    return _best_fit(lengths.left, packed, room)


def _side_by_side(slots: list[list[tuple[int, int]]]) -> list[tuple[tuple[int, ...], int]]:
    """Joins slots that each list as many pieces into patterns with their counts."""
    out, slots = [], [list(reversed(s)) for s in slots]
    while slots[0]:
        n = min(s[-1][1] for s in slots)
        out.append((tuple(s[-1][0] for s in slots), n))
        for s in slots:
            length, count = s.pop()
            if count > n:
                s.append((length, count - n))
    return out


def _best_fit(
    left: dict[int, int], packed: list[tuple[tuple[int, ...], int]], room: int
) -> list[tuple[tuple[int, ...], int]]:
    """Places the remaining pieces, longest first, into the open sequence with the least room."""
    spaces: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    open_bits = 0  # bit s is set when a sequence with s free places is open

    def put(pattern: tuple[int, ...], n: int) -> None:
        nonlocal open_bits
        space = room - sum(pattern)
        spaces.setdefault(space, []).append((pattern, n))
        open_bits |= 1 << space

    for pattern, n in packed:
        put(pattern, n)
    for length in sorted(left, reverse=True):
        count = left[length]
        while count:
            fitting = open_bits >> length
            if fitting:
                space = length + (fitting & -fitting).bit_length() - 1
                pattern, n = spaces[space].pop()
                if not spaces[space]:
                    open_bits ^= 1 << space
            else:
                space, pattern, n = room, (), count
            each = min(space // length, count)
            used = min(n, count // each)
            put(pattern + (length,) * each, used)
            if pattern and n > used:
                put(pattern, n - used)
            count -= used * each
    return [group for groups in spaces.values() for group in groups]


def _places(plan: list[tuple[tuple[int, ...], int]]) -> dict[int, tuple[list[int], list[int], list[int]]]:
    """For each length, the first piece number of every run, its first sequence and its offset."""
    places: dict[int, tuple[list[int], list[int], list[int]]] = {}
    numbered: dict[int, int] = {}
    sequence = 0
    for pattern, n in plan:
        offset = 0
        for length in pattern:
            firsts, sequences, offsets = places.setdefault(length, ([], [], []))
            firsts.append(numbered.get(length, 0))
            sequences.append(sequence)
            offsets.append(offset)
            numbered[length] = numbered.get(length, 0) + n
            offset += length
        sequence += n
    return places


def pack_documents(docs: DataFrame, tokenizer: str, room: int = 4096, end_id: int = 1) -> DataFrame:
    """Every token piece of ``docs`` with its sequence and its offset there.

    Adds sequence_id and offset to the columns of :func:`cut_pieces`. Offsets leave no gap.
    Rows with the same doc_id are packed each for itself; no documents give no pieces.
    The plan that goes to Spark's driver and back has at most ``room`` lengths, with one
    count for each length and partition border.
    """
    space = Workspace(docs.sparkSession, "packing")
    # The sort spreads a very common length over partitions; the ids number the rows of each.
    cut = space.save(cut_pieces(docs, tokenizer, room, end_id), "pieces")
    ordered = cut.orderBy("length", "ids_crc32", "doc_id", "piece").withColumn("row", F.monotonically_increasing_id())
    rows = space.save(ordered, "ordered")
    runs = (
        rows.groupBy("length", F.shiftright("row", 33).alias("part"))
        .agg(F.count("*").alias("n"), F.min("row").alias("first"))
        .orderBy("length", "part")
        .collect()
    )
    counts: dict[int, int] = {}
    shift: dict[tuple[int, int], int] = {}
    for run in runs:
        shift[run.length, run.part] = counts.get(run.length, 0) - run.first
        counts[run.length] = counts.get(run.length, 0) + run.n
    places = _places(plan_packing(counts, room))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for length, row in zip(batch["length"].to_pylist(), batch["row"].to_pylist()):
                firsts, sequences, offsets = places[length]
                number = row + shift[length, row >> 33]
                i = bisect_right(firsts, number) - 1
                found.append((sequences[i] + number - firsts[i], offsets[i]))
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            columns = [batch[c] for c in names] + [pa.array(c) for c in np.array(found, np.int64).reshape(-1, 2).T]
            yield pa.RecordBatch.from_arrays(columns, [*names, "sequence_id", "offset"])

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return rows.mapInArrow(place, schema)

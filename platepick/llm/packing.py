"""Packing of token pieces into as few fixed-length sequences as possible.

The number of sequences depends only on how many pieces have each length. This
histogram has at most ``capacity`` entries and is all that the planning works
on, whatever the corpus size:

1. The configuration linear program asks how often to use each pattern (a
   multiset of lengths that fits a sequence) so that all pieces are covered by
   the fewest patterns. It is solved by multiplicative weights: prices of
   lengths go up where they are covered too little and down where too much,
   and each round buys the patterns worth most at the current prices, found by
   a knapsack dynamic program.
2. Rounding takes whole uses of the patterns in the proportions of the linear
   program, as far as pieces last, and fills up with the rest by best fit.

The plan is a short list of runs: so many pieces of one length, from this rank
on, go to consecutive sequences at this offset. Pieces are numbered within
their length by prefix sums over written partitions, and each finds its run.
Only lengths and places are shuffled, never the tokens.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import parquet
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platepick.llm.common import map_batches, written
from platepick.llm.tokens import ID, default_tokenizer_path, piece_ids
from platepick.session import open_folder, scratch_path

#: Rounds of the multiplicative weights, and how far one moves a price. Patterns, and so the plan,
#: number at most ROUNDS times the capacity.
ROUNDS, STEP = 80, 0.01
#: Numbers from ``monotonically_increasing_id`` hold the partition above so many bits.
PART_BITS = 33


def token_pieces(docs: DataFrame, end_id: int, capacity: int, tokenizer_path: str | None = None, remembered: int = 250_000) -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``capacity``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Each
    document ends with ``end_id``; a null or empty text is just that. Returns
    ``doc_id``, ``piece`` (from 0), ``start`` (its document's ids before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit). Only the last piece
    of a document may be shorter than ``capacity``. Each worker remembers the ids of up to twice
    ``remembered`` words: fewer take less memory and more time.
    """
    path = tokenizer_path or default_tokenizer_path()
    end = np.array([end_id], ID).tobytes()
    size = capacity * ID.itemsize

    def pieces(batch: pa.RecordBatch) -> list:
        encode = piece_ids(path, remembered).encode
        rows, numbers, parts = [], [], []
        for row, text in enumerate(batch["text"]):
            ids = encode(text.as_py()) + end
            cut = [ids[at:at + size] for at in range(0, len(ids), size)]
            rows += [row] * len(cut)
            numbers += range(len(cut))
            parts += cut
        return [batch["doc_id"].take(pa.array(rows)), numbers, np.array(numbers) * capacity,
                [len(part) // ID.itemsize for part in parts], parts]

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(docs.select("doc_id", F.col("text").cast("binary").alias("text")), pieces,
                       f"doc_id {id_type}, piece int, start bigint, length bigint, ids binary")


def best_patterns(prices: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Knapsack by dynamic programming: worth of the best filling of each space, and its first length."""
    worth, first = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for space in range(int(lengths[0]), capacity + 1):
        values = worth[space - lengths[:fitting[space]]] + prices[:fitting[space]]
        first[space] = best = values.argmax()
        worth[space] = values[best]
    return worth, first


def pattern_shares(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> Counter:
    """Solve the configuration linear program: fractional uses of patterns.

    Patterns are tuples of indexes into ``lengths``. In each round every length
    buys the best pattern that holds it, as often as it still lacks pieces.
    """
    weights, covered, bought = np.zeros(len(lengths)), np.zeros(len(lengths)), []
    for done in range(1, ROUNDS + 1):
        worth, first = best_patterns(np.exp(weights) * lengths / capacity, lengths, capacity)
        left, members = capacity - lengths, [np.arange(len(lengths))]
        while (first[left] >= 0).any():
            members.append(first[left])
            left = left - np.where(members[-1] >= 0, lengths[members[-1]], 0)
        patterns = np.stack(members, axis=1)
        inside = patterns >= 0
        uses = np.maximum(counts * done - covered, 0) / (patterns == patterns[:, :1]).sum(axis=1)
        found = np.bincount(patterns[inside], np.repeat(uses, inside.sum(axis=1)), len(lengths))
        scale = counts @ lengths / (found @ lengths)
        covered += found * scale
        weights -= STEP * np.clip(covered / done / counts - 1, -1, 1)
        bought.append((np.sort(patterns, axis=1), uses * scale / ROUNDS))
    shares: Counter = Counter()
    for patterns, uses in bought:
        for pattern, use in zip(patterns[uses > 0].tolist(), uses[uses > 0].tolist()):
            shares[tuple(i for i in pattern if i >= 0)] += use
    return shares


def best_fit(rest: dict[int, int], capacity: int) -> Counter:
    """Patterns (tuples of lengths) that hold ``rest``, longest first, each where it leaves least space.

    Sequences with the same content are handled together, so the work depends
    on the number of lengths and not of pieces.
    """
    by_space: dict[int, Counter] = {}
    spaces: list[int] = []

    def put(pattern: tuple[int, ...], space: int, uses: int) -> None:
        if space not in by_space:
            by_space[space] = Counter()
            insort(spaces, space)
        by_space[space][pattern] += uses

    for length in sorted(rest, reverse=True):
        count = rest[length]
        while count:
            at = bisect_left(spaces, length)
            if at < len(spaces):
                space, fill = spaces[at], 1
                pattern, there = by_space[space].popitem()
                if not by_space[space]:
                    del by_space[space], spaces[at]
            else:
                space, fill = capacity, min(count, capacity // length)
                pattern, there = (), count // fill
            uses = min(there, count)
            if uses < there:
                put(pattern, space, there - uses)
            put(pattern + (length,) * fill, space - length * fill, uses)
            count -= uses * fill
    return sum(by_space.values(), Counter())


def plan_runs(histogram: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go, as rows (length, first rank, first sequence, offset).

    A run lasts until the next row of its length; its pieces go to consecutive
    sequences. Rows are ordered by length and rank.
    """
    rest = dict(histogram)
    patterns: Counter = Counter()
    shorter = sorted(length for length in rest if length < capacity)
    if shorter:
        lengths = np.array(shorter)
        shares = pattern_shares(lengths, np.array([float(rest[n]) for n in shorter]), capacity)
        owed = 0.0
        for indexes, share in shares.most_common():
            owed += share
            pattern = Counter(shorter[i] for i in indexes)
            uses = min(int(owed), *(rest[n] // times for n, times in pattern.items()))
            if uses:
                patterns[tuple(sorted(pattern.elements()))] += uses
                rest = rest | {n: rest[n] - uses * times for n, times in pattern.items()}
            owed -= int(owed)
    patterns.update(best_fit({n: count for n, count in rest.items() if count}, capacity))
    runs, ranks, sequence = [], Counter(), 0
    for pattern, uses in patterns.items():
        offset = 0
        for length in pattern:
            runs.append((length, ranks[length], sequence, offset))
            ranks[length] += uses
            offset += length
        sequence += uses
    return np.array(sorted(runs), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece a place in sequences of ``capacity`` tokens, as few as can be found.

    ``pieces`` needs ``length``, from 1 to ``capacity``, and no columns named
    ``place``, ``sequence_id`` or ``offset``; all its columns and rows are kept.
    Adds ``sequence_id`` and ``offset``: each sequence's pieces follow each
    other without gaps from offset 0.
    """
    placed = written(pieces.withColumn("place", F.monotonically_increasing_id()), "pieces")

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            lengths = batch["length"].to_numpy()
            order = np.argsort(lengths, kind="stable")
            ordinals = np.empty(len(lengths), np.int64)
            ordinals[order] = np.arange(len(lengths)) - np.searchsorted(lengths[order], lengths[order])
            ordinals += seen[lengths]
            seen += np.bincount(lengths, minlength=capacity + 1)
            yield pa.RecordBatch.from_arrays([batch["place"], batch["length"], pa.array(np.full(len(lengths), part)), pa.array(ordinals)],
                                             ["place", "length", "part", "ordinal"])

    numbers = written(placed.select("place", F.col("length").cast("bigint"))
                      .mapInArrow(numbered, "place bigint, length bigint, part bigint, ordinal bigint"), "piece-numbers")
    counts = written(numbers.groupBy("part", "length").count(), "piece-counts")
    histogram = {row.length: row.pieces for row in counts.groupBy("length").agg(F.sum("count").alias("pieces")).collect()}
    runs = pieces.sparkSession.sparkContext.broadcast(plan_runs(histogram, capacity))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("part", "length", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    ranked = numbers.join(bases, ["part", "length"]).select("place", "length", (F.col("base") + F.col("ordinal")).alias("rank"))

    def located(batch: pa.RecordBatch) -> list:
        rank, length = batch["rank"].to_numpy(), batch["length"].to_numpy()
        keys = runs.value[:, 0] << 48 | runs.value[:, 1]
        run = runs.value[np.searchsorted(keys, length << 48 | rank, side="right") - 1]
        return [batch["place"], run[:, 2] + rank - run[:, 1], run[:, 3]]

    part = F.shiftright("place", PART_BITS).alias("part")
    places = scratch_path(pieces.sparkSession, "piece-places")
    (map_batches(ranked, located, "place bigint, sequence_id bigint, offset bigint").select("*", part)
     .repartition("part").sortWithinPartitions("part", "place").write.partitionBy("part").parquet(places))
    found = placed.withColumn("found", found_place(places)(F.col("place")))
    return found.select(*(F.col(f"`{name}`") for name in pieces.columns), "found.sequence_id", "found.offset")


@lru_cache(maxsize=1)
def part_places(folder: str, part: int) -> tuple[np.ndarray, ...]:
    """The pieces that one task wrote, in order, with their sequences and offsets."""
    store, at = open_folder(folder)
    table = parquet.read_table(f"{at}/part={part}", filesystem=store, partitioning=None)
    return tuple(table[name].to_numpy() for name in ("place", "sequence_id", "offset"))


def found_place(folder: str) -> Callable[[Column], Column]:
    """Column function from a piece's ``place`` to its sequence and offset, looked up in ``folder``.

    The pieces that one task wrote lie in one part of the folder. Whoever reads them reads that part
    too, so pieces are never shuffled with all that they hold.
    """
    def look_up(places: pa.Array) -> pa.Array:
        wanted = places.to_numpy()
        found = np.empty((2, len(wanted)), np.int64)
        for part in np.unique(wanted >> PART_BITS).tolist():
            own = wanted >> PART_BITS == part
            known, *values = part_places(folder, part)
            at = np.searchsorted(known, wanted[own])
            found[:, own] = [value[at] for value in values]
        return pa.StructArray.from_arrays(list(map(pa.array, found)), ["sequence_id", "offset"])

    return F.arrow_udf(look_up, "struct<sequence_id:bigint,offset:bigint>")

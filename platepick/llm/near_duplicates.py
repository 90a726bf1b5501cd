"""Near-duplicate texts by SimHash fingerprints and pivot distance tables.

A text's 64-bit fingerprint sums up the hashes of its word shingles; texts are
linked when their fingerprints differ in few bits. Finding all links works on
distinct fingerprints only, so exact copies cost nothing:

1. A fingerprint is cut into ``max_bits + 3`` blocks. Two fingerprints within
   ``max_bits`` agree on at least three whole blocks, so they meet under at
   least one key made of three blocks. This loses no pair.
2. The Hamming distances of every distinct fingerprint to a fixed set of pivot
   fingerprints are tabulated once and go with it to its keys. By the triangle
   inequality a pair whose table rows differ by more than ``max_bits`` in any
   coordinate can't be linked. A key's members are therefore ordered by their first
   distance and only those near in it are looked at; the rest of the table discards
   most of these, and the few survivors are compared bit by bit.
3. A key emits links that connect its members, not all pairs among them: a
   member that is already connected is not compared again. Keys with more than
   ``GROUP_ROWS`` members are dealt out in pairs of slices, so no task holds an
   unbounded group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platepick.llm.common import map_batches, written
from platepick.llm.components import connected_components

SEED = 42
GROUP_ROWS = 50_000
PIVOTS = np.random.default_rng(SEED).integers(0, 2**64, 16, np.uint64)
#: Bits of each byte value, lowest first.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def simhash(text: bytes | None, shingle_words: int = 4) -> int:
    """Fingerprint of a UTF-8 text; zero for null and for texts without words.

    A-Z are lower-cased, words are split at ASCII white space, and a bit is set
    if more than half of the shingle hashes have it. Fewer words than a shingle
    takes make one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    size = min(shingle_words, len(words))
    starts, ends = (ends - lengths)[:len(words) - size + 1], ends[size - 1:]
    counts = np.zeros(8 * 256, np.int64)
    for at in range(0, len(starts), 65_536):
        block = zip(starts[at:at + 65_536].tolist(), ends[at:at + 65_536].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in block], "<u8")
        byte_values = hashes.view(np.uint8).reshape(-1, 8) + np.arange(8) * 256
        counts += np.bincount(byte_values.ravel(), minlength=8 * 256)
    ones = (counts.reshape(8, 256) @ BITS).ravel()
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed 64-bit integer) of every row of ``docs``."""
    def of_batch(batch: pa.RecordBatch) -> list:
        marks = (simhash(text, shingle_words) for text in batch["text"].to_pylist())
        return [batch["doc_id"], np.fromiter(marks, np.uint64, batch.num_rows).view(np.int64)]

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return map_batches(rows, of_batch, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint bigint")


def block_keys(fingerprint: str, max_bits: int) -> Column:
    """Array of keys: every choice of three of the ``max_bits + 3`` blocks, with its number."""
    blocks = max_bits + 3
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    keys = []
    for number, chosen in enumerate(combinations(masks, 3)):
        mask = np.array([sum(chosen)], np.uint64).view(np.int64)[0]
        keys.append(F.xxhash64(F.col(fingerprint).bitwiseAND(F.lit(int(mask))), F.lit(number)))
    return F.array(*keys)


def pivot_distances(fingerprint: str) -> list[Column]:
    """Distances to all pivots, a byte each, packed into 64-bit integers of eight."""
    packed = []
    for start in range(0, len(PIVOTS), 8):
        bytes_ = (F.shiftleft(F.bit_count(F.col(fingerprint).bitwiseXOR(F.lit(int(pivot)))).cast("bigint"), 8 * i)
                  for i, pivot in enumerate(PIVOTS[start:start + 8].view(np.int64)))
        packed.append(reduce(Column.bitwiseOR, bytes_).alias(f"pivots_{start // 8}"))
    return packed


def distance_table(packed: np.ndarray) -> np.ndarray:
    """Rows of distances from the packed integers, one row of ``packed`` for each eight pivots."""
    return np.ascontiguousarray(packed.T).view(np.int8).reshape(packed.shape[1], -1)


def spanning_links(marks: np.ndarray, table: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Index pairs that connect all fingerprints joined by links of at most ``max_bits`` bits."""
    order = np.argsort(table[:, 0], kind="stable")
    marks, table = marks[order], table[order]
    first, left, links = table[:, 0].copy(), np.ones(len(marks), bool), []
    for start in range(len(marks)):
        open_ = [start] if left[start] else []
        left[start] = False
        while open_:
            at = open_.pop()
            low, high = np.searchsorted(first, first[at] - max_bits), np.searchsorted(first, first[at] + max_bits, side="right")
            near = low + np.flatnonzero(left[low:high])
            near = near[(np.abs(table[near] - table[at]) <= max_bits).all(axis=1)]
            near = near[np.bitwise_count(marks[near] ^ marks[at]) <= max_bits]
            left[near] = False
            open_ += near.tolist()
            links += [(order[at], order[other]) for other in near]
    return links


def linked_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all rows of ``distinct`` within ``max_bits`` of each other."""
    pivots = [f"pivots_{i}" for i in range(len(PIVOTS) // 8)]
    keyed = distinct.select("fingerprint", *pivots, F.explode(block_keys("fingerprint", max_bits)).alias("key"))
    large = written(keyed.groupBy("key").count().where(F.col("count") > GROUP_ROWS)
                    .select("key", F.ceil(F.col("count") / GROUP_ROWS).cast("int").alias("slices")), "large-keys")
    slices = F.coalesce("slices", F.lit(1))
    own = F.pmod(F.xxhash64("fingerprint"), slices).cast("int")
    others = F.when(slices == 1, F.array(F.lit(0))).otherwise(F.array_remove(F.sequence(F.lit(0), slices - 1), own))
    dealt = (keyed.join(large, "key", "left").select("key", "fingerprint", *pivots, own.alias("own"), F.explode(others).alias("other"))
             .select(F.when(F.col("own") == F.col("other"), F.col("key"))
                     .otherwise(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))).alias("key"),
                     "fingerprint", *pivots))

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = np.empty((2 + len(pivots), 0), np.int64)
        for batch in batches:
            rows = np.concatenate([kept, [column.to_numpy() for column in batch.columns]], axis=1)
            whole = int(np.searchsorted(rows[0], rows[0, -1])) if rows.shape[1] else 0
            yield links_of(rows[:, :whole])
            kept = rows[:, whole:]
        yield links_of(kept)

    def links_of(rows: np.ndarray) -> pa.RecordBatch:
        """Links inside each run of equal keys; rows are ordered by key."""
        starts = np.flatnonzero(np.r_[True, rows[0, 1:] != rows[0, :-1]]) if rows.shape[1] else np.empty(0, np.int64)
        sizes = np.diff(np.r_[starts, rows.shape[1]])
        marks, table = rows[1].view(np.uint64), distance_table(rows[2:])
        pairs = starts[sizes == 2]
        pairs = pairs[(np.abs(table[pairs] - table[pairs + 1]) <= max_bits).all(axis=1)]
        pairs = pairs[np.bitwise_count(marks[pairs] ^ marks[pairs + 1]) <= max_bits]
        found = [np.stack([pairs, pairs + 1], axis=1)]
        for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            if links := spanning_links(marks[start:start + size], table[start:start + size], max_bits):
                found.append(np.array(links) + start)
        a, b = rows[1][np.concatenate(found)].T
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return (dealt.repartition("key").sortWithinPartitions("key")
            .mapInArrow(of_partition, "a bigint, b bigint").distinct())


def near_duplicate_components(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Fingerprint and group of near duplicates of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    one row per input row with ``doc_id``, ``fingerprint`` (signed 64-bit) and
    ``component_id``, the smallest ``doc_id`` reachable over links of at most
    ``max_bits`` differing bits, the row's own included. Null and blank texts
    have fingerprint zero and link like any other; repeated rows are kept; a
    group whose ids are all null has a null component.
    """
    marked = written(fingerprints(docs, shingle_words), "fingerprints")
    distinct = written(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
                       .select("*", *pivot_distances("fingerprint")), "distinct-fingerprints")
    member = connected_components(linked_fingerprints(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    classes = distinct.join(member, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    smallest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    classes = written(classes.join(smallest, "component").select("fingerprint", "component_id"), "classes")
    return marked.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")

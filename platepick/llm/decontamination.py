"""Benchmark passages inside training documents, found by winnowing.

A window is ``window`` consecutive words of a benchmark item; a shorter item is
one window of its own length. Documents that contain a window are found in
three steps:

1. Winnowing. Both sides hash every run of ``GRAM`` words and keep the smallest
   hash in each sliding window of runs. Two texts that share a whole window of
   words therefore keep the same run inside the shared span.
2. Join. The hashes kept from the benchmark set bits in a filter of fixed size
   that goes to every task, so documents send on only runs that may meet one.
   These join the benchmark's runs, hash and words.
3. Extension. A meeting is extended word by word to both sides and counts if
   the shared span is at least a window long.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platepick.llm.common import map_batches, written

GRAM = 5
#: Bits of the filter on document hashes: 4 MB for each task, however large the benchmark is.
FILTER_BITS = 1 << 25
#: ASCII letters in lower case, digits and bytes of other letters stay; all other ASCII bytes part words.
WORD_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else 32 if b < 128 else b for b in range(256))
RUNS = "array<struct<hash:bigint,at:int,length:int,run:binary,before:binary,after:binary>>"


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: runs of ASCII letters and digits and of non-ASCII characters."""
    return (text or b"").translate(WORD_BYTES).split()


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """64-bit hash of every run of ``size`` words, from the words' hashes."""
    count = max(0, len(words) - size + 1)
    hashes = np.full(count, size, np.uint64)
    for i in range(size):
        hashes = (hashes ^ words[i:i + count]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return hashes


def winnow(hashes: np.ndarray, width: int) -> np.ndarray:
    """Positions of the smallest hash, the last of equals, in each window of ``width`` hashes."""
    count = len(hashes) - width + 1
    if count < 1:
        return np.empty(0, np.int64)
    lowest, offset = hashes[:count].copy(), np.zeros(count, np.int64)
    for i in range(1, width):
        lower = hashes[i:i + count] <= lowest
        np.copyto(lowest, hashes[i:i + count], where=lower)
        offset[lower] = i
    return np.unique(offset + np.arange(count))


def kept_runs(words: list[bytes], lengths: Sequence[int], wanted: np.ndarray | None = None) -> list[tuple]:
    """Runs that winnowing keeps for each window length, with the words that share a window with them.

    With ``wanted``, a bitmap of hashes, only runs that it holds. The words
    before a run are given nearest first.
    """
    each = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    runs = []
    for length in lengths:
        size = min(GRAM, length)
        reach = length - size
        hashes = run_hashes(each, size)
        kept = winnow(hashes, reach + 1)
        if wanted is not None:
            bits = hashes[kept] & np.uint64(FILTER_BITS - 1)
            kept = kept[wanted[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1 == 1]
        for at, mark in zip(kept.tolist(), hashes[kept].view(np.int64).tolist()):
            parts = words[at:at + size], words[max(0, at - reach):at][::-1], words[at + size:at + length]
            runs.append((mark, at, length, *map(b" ".join, parts)))
    return runs


def shared_words(first: bytes, second: bytes) -> int:
    """How many words two space-joined lists have in common before they first differ."""
    count = 0
    for a, b in zip(first.split(), second.split()):
        if a != b:
            break
        count += 1
    return count


def hash_filter(runs: DataFrame) -> np.ndarray:
    """Bitmap of ``FILTER_BITS`` bits with those of all ``hash`` values set."""
    bit = F.col("hash").bitwiseAND(F.lit(FILTER_BITS - 1))
    groups = (runs.select(F.shiftright(bit, 3).cast("int").alias("byte"), F.expr(f"shiftleft(1, cast(hash & 7 as int))").alias("value"))
              .groupBy("byte").agg(F.bit_or("value").alias("value")).toPandas())
    wanted = np.zeros(FILTER_BITS // 8, np.uint8)
    wanted[groups["byte"].to_numpy()] = groups["value"].to_numpy()
    return wanted


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Words of each document that lie inside windows of benchmark items.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and
    ``text``; other columns are ignored. Returns one row per row of ``docs``,
    repeats included: ``doc_id``, ``n_words``, ``spans`` (``start`` and ``stop``
    word positions, in order, none touching another), ``n_hit`` (words in them)
    and ``items`` (ids as text, in order, of the items with a window in it).
    Null and wordless texts have no words and no hits, wordless items hit
    nothing, and a null item id is left out of ``items`` though its words count.
    """
    def benchmark_runs(batch: pa.RecordBatch) -> list:
        texts = [words_of(text) for text in batch["text"].to_pylist()]
        return [batch["item_id"], [kept_runs(w, [min(len(w), window)] if w else []) for w in texts]]

    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary").alias("text"))
    known = written(map_batches(items, benchmark_runs, f"item_id string, runs {RUNS}")
                    .select("item_id", F.inline("runs"))
                    .groupBy("hash", "length", "run", F.col("before").alias("item_before"), F.col("after").alias("item_after"))
                    .agg(F.collect_set("item_id").alias("items")), "benchmark-runs")
    lengths = sorted(row.length for row in known.select("length").distinct().collect())
    wanted = docs.sparkSession.sparkContext.broadcast(hash_filter(known))

    def document_runs(batch: pa.RecordBatch) -> list:
        texts = (words_of(text) for text in batch["text"].to_pylist())
        counts, runs = zip(*((len(w), kept_runs(w, lengths, wanted.value)) for w in texts))
        return [batch["doc_id"], counts, runs]

    id_type = docs.schema["doc_id"].dataType.simpleString()
    scanned = written(map_batches(docs.select("doc_id", F.col("text").cast("binary").alias("text")), document_runs,
                                  f"doc_id {id_type}, n_words bigint, runs {RUNS}")
                      .withColumn("row", F.monotonically_increasing_id()), "document-runs")

    def extended(batch: pa.RecordBatch) -> list:
        rows = batch.to_pylist()
        left = np.array([shared_words(r["before"], r["item_before"]) for r in rows])
        right = np.array([shared_words(r["after"], r["item_after"]) for r in rows])
        at, length = batch["at"].to_numpy(), batch["length"].to_numpy()
        start, stop = at - left, at + np.minimum(GRAM, length) + right
        return [batch["row"], start, np.where(stop - start >= length, stop, -1), batch["items"]]

    met = scanned.select("row", F.inline("runs")).join(known, ["hash", "length", "run"])
    spans = (map_batches(met.select("row", "at", "length", "before", "after", "item_before", "item_after", "items"),
                         extended, "row bigint, start int, stop int, items array<string>").where("stop >= 0"))
    merged = """aggregate(array_sort(collect_set(struct(start, stop))), cast(array() as array<struct<start:int,stop:int>>),
        (done, next) -> if(size(done) > 0 and element_at(done, -1).stop >= next.start,
            concat(slice(done, 1, size(done) - 1), array(struct(element_at(done, -1).start as start,
                greatest(element_at(done, -1).stop, next.stop) as stop))),
            concat(done, array(next))))"""
    hits = spans.groupBy("row").agg(F.expr(merged).alias("spans"),
                                    F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    none = "cast(array() as array<struct<start:int,stop:int>>)"
    return (scanned.select("row", "doc_id", "n_words").join(hits, "row", "left")
            .select("doc_id", "n_words", F.coalesce("spans", F.expr(none)).alias("spans"),
                    F.expr("coalesce(aggregate(spans, 0L, (sum, span) -> sum + span.stop - span.start), 0L)").alias("n_hit"),
                    F.coalesce("items", F.expr("cast(array() as array<string>)")).alias("items")))

"""Compression of vectors to one code byte for each part, by product quantisation.

Vectors become integers and are cut into equal parts. Each part position has a
codebook of up to 256 entries, refined in rounds: every part goes to its nearest
entry, and entries move to the mean of their parts.

Vectors are kept in blocks. For each dimension a block has a dictionary of the
distinct integers that occur there, and each vector has their numbers. A round
then tabulates the squared difference of every distinct integer to every
codebook entry once; the distance of a part is the sum of the table rows that
its numbers name. Dictionaries are built once and serve all rounds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platepick.llm.common import record_batch, written

BLOCK_ROWS, GATHERED_ROWS = 8192, 512
#: Integers beyond this size count as this, so that sums of squares stay exact in 64 bits.
LARGEST = 1 << 25


@dataclass(frozen=True)
class Codebooks:
    """Entries (rows) of each part position, in order."""

    parts: list[np.ndarray]

    def values(self) -> list[int]:
        """All numbers by part, entry and position within the part."""
        return [value for part in self.parts for value in part.ravel().tolist()]


def integer_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """Rows with a finite vector, ``embedding`` replaced by the integers below ``scale`` times its components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("embedding").isNotNull() & finite).withColumn("embedding", F.transform("embedding", lambda x: F.greatest(
        F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(x.cast("double") * scale))).cast("int")))


def dictionary_blocks(integers: DataFrame) -> DataFrame:
    """Blocks of vectors: ``rows`` (all other columns), ``values`` by dimension with their ``sizes``, and ``numbers``."""
    others = [f for f in integers.schema.fields if f.name != "embedding"]
    schema = StructType.fromDDL("rows array<int>, values binary, sizes binary, numbers binary")
    schema["rows"].dataType.elementType = StructType(others)
    target = to_arrow_schema(schema)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                matrix = part["embedding"].flatten().to_numpy().reshape(part.num_rows, -1)
                found = [np.unique(column, return_inverse=True) for column in matrix.T]
                rows = pa.StructArray.from_arrays([part[f.name] for f in others], fields=list(target.field("rows").type.value_type))
                yield record_batch([pa.ListArray.from_arrays([0, part.num_rows], rows),
                                    [b"".join(values.astype("<i8").tobytes() for values, _ in found)],
                                    [np.array([len(values) for values, _ in found], "<i4").tobytes()],
                                    [b"".join(numbers.astype("<u2").tobytes() for _, numbers in found)]], target)

    return integers.mapInArrow(blocks, schema)


def block_dictionaries(block: dict, size: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct integers of each dimension, and the number of each of ``size`` vectors' integers there."""
    ends = np.cumsum(np.frombuffer(block["sizes"], "<i4"))
    return np.split(np.frombuffer(block["values"], "<i8"), ends)[:-1], np.frombuffer(block["numbers"], "<u2").reshape(-1, size)


def nearest(values: list[np.ndarray], numbers: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry, the lower of equally near ones, and squared distance of one part of every vector of a block."""
    reach = max((max(-int(v[0]), int(v[-1])) for v in values), default=0) + int(np.abs(entries).max(initial=0))
    kind = np.int32 if reach**2 * len(values) < 1 << 31 else np.int64
    tables = [(v.astype(kind)[:, None] - entries[:, i].astype(kind)) ** 2 for i, v in enumerate(values)]
    size = numbers.shape[1]
    best, distance = np.zeros(size, np.int64), np.zeros(size, np.int64)
    for at in range(0, size, GATHERED_ROWS):
        chunk = numbers[:, at:at + GATHERED_ROWS]
        total = np.zeros((chunk.shape[1], len(entries)), kind)
        for table, number in zip(tables, chunk):
            total += table[number]
        best[at:at + GATHERED_ROWS] = here = total.argmin(axis=1)
        distance[at:at + GATHERED_ROWS] = total[np.arange(len(here)), here]
    return best, distance


def moved_codebooks(blocks: DataFrame, books: Codebooks) -> Codebooks:
    """Every used entry becomes the mean, rounded down, of the parts nearest to it."""
    edges = np.cumsum([0, *(part.shape[1] for part in books.parts)]).tolist()

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = [np.zeros(len(part), np.int64) for part in books.parts]
        totals = [np.zeros(part.shape, np.int64) for part in books.parts]
        for batch in batches:
            for block in batch.to_pylist():
                values, numbers = block_dictionaries(block, block["size"])
                for part, entries in enumerate(books.parts):
                    own = slice(edges[part], edges[part + 1])
                    best, _ = nearest(values[own], numbers[own], entries)
                    counts[part] += np.bincount(best, minlength=len(entries))
                    for i, (value, number) in enumerate(zip(values[own], numbers[own])):
                        totals[part][:, i] += np.bincount(best, value[number], len(entries)).astype(np.int64)
        for part, count in enumerate(counts):
            used = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(used), part)), pa.array(used), pa.array(count[used]),
                                              pa.array(totals[part][used].tolist(), pa.list_(pa.int64()))], ["part", "entry", "n", "sums"])

    partial = blocks.select(F.size("rows").alias("size"), "values", "sizes", "numbers").mapInArrow(
        sums, "part bigint, entry bigint, n bigint, sums array<bigint>")
    means = (partial.select("part", "entry", "n", F.posexplode("sums")).groupBy("part", "entry", "pos")
             .agg(F.sum("n").alias("n"), F.sum(F.col("col").cast("decimal(38,0)")).alias("total")))
    parts = [part.copy() for part in books.parts]
    for row in means.collect():
        parts[row.part][row.entry, row.pos] = int(row.total) // row.n
    return Codebooks(parts)


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, Codebooks]:
    """Code and squared error of every vector, and the codebooks that the codes refer to.

    ``vectors`` needs ``vec_id`` and ``embedding``; all other columns are kept, but
    for ``code`` and ``error``, which are replaced. Rows whose vector is null, or holds null, infinite
    or undefined components, are left out, and so are vectors of another length
    than that of the smallest id, as no distance to them is defined. ``code`` has a byte
    for each part and ``error`` is in units of ``1 / scale`` squared. Codebooks start as
    the vectors of the smallest ids, null ids last, ordered by their content if ids repeat;
    fewer vectors than ``entries`` make smaller codebooks, and no vectors an empty result.
    """
    integers = integer_vectors(vectors.drop("code", "error"), scale)
    order = [F.asc_nulls_last("vec_id"), F.size("embedding"), F.col("embedding")]
    first = integers.orderBy(*order).select(F.size("embedding")).first()
    integers = integers.where(F.size("embedding") == (first[0] if first else 0))
    seeds = [row[0] for row in integers.orderBy(*order).select("embedding").limit(entries).collect()]
    books = Codebooks(np.array_split(np.array(seeds, np.int64).reshape(len(seeds), -1 if seeds and seeds[0] else 0), parts, axis=1))
    blocks = written(dictionary_blocks(integers), "vector-blocks")
    for _ in range(rounds if seeds else 0):
        books = moved_codebooks(blocks, books)
    edges = np.cumsum([0, *(part.shape[1] for part in books.parts)]).tolist()

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, block in enumerate(batch.drop_columns("rows").to_pylist()):
                rows = batch["rows"][at].values
                values, numbers = block_dictionaries(block, len(rows))
                found = [nearest(values[a:b], numbers[a:b], part) for a, b, part in zip(edges, edges[1:], books.parts)]
                codes = np.stack([best for best, _ in found], axis=1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays([rows, pa.array([code.tobytes() for code in codes], pa.binary()),
                                                  pa.array(sum(distance for _, distance in found))], ["row", "code", "error"])

    schema = StructType.fromDDL("row int, code binary, error bigint")
    schema["row"].dataType = blocks.schema["rows"].dataType.elementType
    return blocks.mapInArrow(coded, schema).select("row.*", "code", "error"), books

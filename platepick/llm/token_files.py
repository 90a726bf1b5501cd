"""Token ids of a corpus in flat binary files that training code can memory-map.

A corpus folder holds, for each range of document ids, three files of plain
little-endian integers without headers: ``N.tokens`` (the ids of all documents
back to back), ``N.offsets`` (64-bit: where each document starts in it, and the
end) and ``N.documents`` (64-bit document ids). ``index.json`` lists the ranges
in ascending order with the number of documents and tokens before each one.
Tasks write their ranges independently; only their totals go to the driver,
which turns them into bases by prefix sums.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platepick.llm.common import record_batch
from platepick.llm.tokens import ID, default_tokenizer_path, piece_ids, vocabulary_size
from platepick.session import open_folder

#: Stands for a null document id in the files.
NULL_ID = np.iinfo(np.int64).min
COUNTS = pa.schema([("name", pa.string()), ("first_id", pa.int64()), ("documents", pa.int64()), ("tokens", pa.int64())])
ROWS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])


def write_token_files(docs: DataFrame, folder: str, end_id: int, tokenizer_path: str | None = None) -> None:
    """Encode every document of ``docs`` and write the token files into ``folder``.

    ``docs`` needs an integer ``doc_id`` and ``text``; other columns are
    ignored. Documents are written in ascending ``doc_id`` order (null ids
    first, repeats kept), each followed by ``end_id``; a null or empty text is
    just ``end_id``. ``folder`` must be one that all executors can write to. A
    task that runs twice replaces its own files with the same content.
    """
    path = tokenizer_path or default_tokenizer_path()
    width = np.dtype("<u2") if max(vocabulary_size(path), end_id + 1) <= 1 << 16 else ID
    end = np.array([end_id], ID).tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, at = open_folder(folder)
        store.create_dir(at)
        task = TaskContext.get()
        name, attempt = f"{task.partitionId():06d}", f".{task.taskAttemptId()}"
        encode, documents, lengths = piece_ids(path).encode, [], []
        with store.open_output_stream(f"{at}/{name}.tokens{attempt}") as out:
            for batch in batches:
                documents.append(batch["doc_id"].fill_null(NULL_ID).to_numpy())
                for text in batch["text"]:
                    ids = np.frombuffer(encode(text.as_py()) + end, ID)
                    lengths.append(len(ids))
                    out.write(ids.astype(width).tobytes())
        offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]).astype("<i8")
        documents = np.concatenate([np.empty(0, np.int64), *documents]).astype("<i8")
        for kind, values in (("offsets", offsets), ("documents", documents)):
            with store.open_output_stream(f"{at}/{name}.{kind}{attempt}") as out:
                out.write(values.tobytes())
        for kind in ("offsets", "documents", "tokens"):
            store.move(f"{at}/{name}.{kind}{attempt}", f"{at}/{name}.{kind}")
        if lengths:
            yield record_batch([[name], documents[:1], [len(documents)], offsets[-1:]], COUNTS)

    ordered = (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    parts = sorted(ordered.mapInArrow(write, "name string, first_id bigint, documents bigint, tokens bigint").collect(),
                   key=lambda part: (part.first_id, part.name))
    bases = zip(accumulate((p.documents for p in parts), initial=0), accumulate((p.tokens for p in parts), initial=0))
    index = {"dtype": width.str, "end_id": end_id, "parts": [
        {"name": p.name, "documents": p.documents, "tokens": p.tokens, "first_document": d, "first_token": t}
        for p, (d, t) in zip(parts, bases)]}
    store, at = open_folder(folder)
    store.create_dir(at)
    with store.open_output_stream(f"{at}/index.json") as out:
        out.write(json.dumps(index).encode())


def read_array(folder: str, name: str, dtype: str | np.dtype) -> np.ndarray:
    """A file of the folder as an array; memory-mapped where the folder is on a mounted path."""
    store, at = open_folder(folder)
    if store.get_file_info(f"{at}/{name}").size == 0:
        return np.empty(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(f"{at}/{name}", dtype, mode="r")
    with store.open_input_file(f"{at}/{name}") as stream:
        return np.frombuffer(stream.read(), dtype)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a token folder: ``doc_id``, ``start`` (tokens before it), ``n_tokens``
    and ``ids`` (little-endian unsigned 32-bit), one task for each range of documents."""
    store, at = open_folder(folder)
    with store.open_input_file(f"{at}/index.json") as stream:
        index = json.loads(stream.read())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (row for batch in batches for row in batch.to_pylist()):
            tokens = read_array(folder, f"{part['name']}.tokens", index["dtype"])
            offsets = read_array(folder, f"{part['name']}.offsets", "<i8")
            documents = read_array(folder, f"{part['name']}.documents", "<i8")
            for first in range(0, len(documents), 1000):
                bounds = offsets[first:first + 1001]
                own = pa.array(documents[first:first + 1000], mask=documents[first:first + 1000] == NULL_ID)
                ids = [tokens[a:b].astype(ID).tobytes() for a, b in zip(bounds, bounds[1:])]
                yield record_batch([own, part["first_token"] + bounds[:-1], np.diff(bounds), ids], ROWS)

    parts = [(part["name"], part["first_token"]) for part in index["parts"]]
    return (spark.createDataFrame(parts, "name string, first_token bigint").repartition(max(1, len(parts)), "name")
            .mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids binary"))


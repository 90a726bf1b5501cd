"""Helpers shared by the text operators: table reads, written stages, Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platepick.session import scratch_path

#: Rows worked on at a time, so that a worker holds little beside the batch it was sent.
BATCH_ROWS = 500


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back.

    Later steps then start from rows that every executor can reread, so a lost
    executor costs its own tasks only, and the planner knows the table's size.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], Sequence], schema: str) -> DataFrame:
    """Apply ``function`` to the rows of ``df``, in Arrow batches of at most ``BATCH_ROWS``.

    It gets one record batch and returns the output columns in schema order,
    as Arrow arrays, numpy arrays or lists. Rows stay in their partition.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_ROWS):
                yield record_batch(function(batch.slice(at, BATCH_ROWS)), target)
        # Workers wait for the next stage with what they hold, so they hand back what is free.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [c.cast(f.type) if isinstance(c, pa.Array) else pa.array(c, f.type)
              for c, f in zip(columns, schema, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``text`` and ``label`` of at most ``per_class`` documents labelled 0 and as many labelled 1.

    Which ones depends on their ids only. The chosen ids are few enough to send everywhere.
    """
    chosen = [labels.where(F.col(label) == value).select("doc_id", F.col(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for value in (0, 1)]
    return (docs.select("doc_id", F.col("text").cast("binary").alias("text"))
            .join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id").select("text", "label"))


def share_positive(labels: DataFrame, label: str) -> float:
    """Share of rows labelled 1 among those labelled 0 or 1, kept away from both ends."""
    row = labels.agg(F.count_if(F.col(label) == 1), F.count_if(F.col(label) == 0)).first()
    return (row[0] + 1) / (row[0] + row[1] + 2)

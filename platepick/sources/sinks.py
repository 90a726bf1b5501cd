"""Table and text sinks.

Feature tables are written with ``mode('overwrite')`` so a rerun replaces the
earlier output. The submission is one ordered text file with LF line ends.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from platepick.session import open_folder, scratch_path

FEATURE_TABLES = ("train_customer_features", "test_customer_features", "vendor_features",
                  "interaction_matrix")


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write a table, replacing an earlier one at the same path."""
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).option("escape", '"').csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unsupported output format {fmt!r}")
    return path


def read_written(spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType | None = None) -> DataFrame:
    """Read a written table; a CSV one with ``schema``, or with guessed types, but customer ids always as text."""
    if fmt == "csv":
        reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True)
        if schema is None:
            guessed = reader.option("inferSchema", True).csv(path).schema
            schema = StructType([StructField(f.name, StringType() if f.name == "customer_id" else f.dataType) for f in guessed])
        return reader.schema(schema).csv(path)
    return spark.read.parquet(path)


def write_feature_tables(tables: dict[str, DataFrame], out_dir: str, fmt: str = "parquet") -> dict[str, str]:
    """Write the feature tables under ``out_dir``, one folder each, overwriting."""
    return {name: write_table(df, f"{out_dir.rstrip('/')}/{name}", fmt) for name, df in tables.items()}


def read_feature_tables(spark: SparkSession, out_dir: str, fmt: str = "parquet",
                        names: tuple[str, ...] = FEATURE_TABLES) -> dict[str, DataFrame]:
    return {name: read_written(spark, f"{out_dir.rstrip('/')}/{name}", fmt) for name in names}


def copy_parts(moves: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Copy each part file to its place in the target, a block at a time; run again, it writes the same bytes."""
    for batch in moves:
        for part, target, start in zip(batch["part"], batch["target"], batch["start"]):
            store, path = open_folder(part)
            with store.open_input_stream(path) as source, open(target, "r+b") as out:
                out.seek(start)
                while block := source.read(1 << 20):
                    out.write(block)
        yield batch[["start"]]


def write_text_file(lines: DataFrame, path: str, order_col: str = "line_no", text_col: str = "line") -> str:
    """Write ordered text lines to the one file ``path`` with LF line ends, replacing an earlier one.

    The cluster sorts the lines and writes them as ordered parts, whose sizes
    give each part's place in the file. In a shared folder, tasks then write
    the parts to their places side by side. Stores that only take a file from
    start to end get it from this process, a block at a time. The file appears
    under its name only when it is complete.
    """
    spark = lines.sparkSession
    parts = scratch_path(spark, "text-parts")
    (lines.select(order_col, text_col).orderBy(order_col).select(F.col(text_col).alias("value"))
     .write.option("lineSep", "\n").text(parts))
    (source, folder), (target, file) = open_folder(parts), open_folder(path)
    target.create_dir(os.path.dirname(file))
    unfinished = f"{file}.{uuid.uuid4().hex}"
    infos = sorted((info for info in source.get_file_info(fs.FileSelector(folder)) if info.base_name.startswith("part-")),
                   key=lambda info: info.path)
    if isinstance(target, fs.LocalFileSystem):
        starts = [0, *accumulate(info.size for info in infos)]
        with open(unfinished, "wb") as out:
            out.truncate(starts[-1])
        moves = [(f"{parts}/{info.base_name}", unfinished, start) for info, start in zip(infos, starts)]
        if moves:
            (spark.createDataFrame(moves, "part string, target string, start long").repartition(len(moves), "start")
             .mapInPandas(copy_parts, "start long").write.format("noop").mode("overwrite").save())
    else:
        with target.open_output_stream(unfinished) as out:
            for info in infos:
                with source.open_input_stream(info.path) as part:
                    while block := part.read(1 << 20):
                        out.write(block)
    target.move(unfinished, file)
    return path

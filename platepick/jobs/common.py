"""Shared helpers of the ``(spark, data_dir)`` job functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platepick.session import output_root
from platepick.sources.sinks import read_written, write_table
from platepick.sources.tables import MissingInputError, read_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The named table of ``data_dir``, from Parquet or else from a CSV export."""
    try:
        return read_table(spark, data_dir, name)
    except MissingInputError as missing:
        if "not found" not in str(missing):
            raise
        try:
            return read_table(spark, data_dir, name, "csv")
        except MissingInputError as also:
            raise (missing if "not found" in str(also) else also) from None


def tables(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    return {name: table(spark, data_dir, name) for name in names}


def output_path(spark: SparkSession, data_dir: str, output_dir: str | None, name: str) -> str:
    """``output_dir/name`` when a folder is given, else a place in the shared folder.

    Without ``output_dir`` the place depends on ``data_dir`` and ``name`` only, so
    a rerun replaces the earlier output.
    """
    if output_dir:
        return f"{output_dir.rstrip('/')}/{name}"
    return f"{output_root(spark)}/{data_dir.rstrip('/').rsplit('/', 1)[-1]}/{name}"


def written_table(df: DataFrame, path: str) -> DataFrame:
    """Write a table, replacing an earlier one, and read it back."""
    return read_written(df.sparkSession, write_table(df, path))

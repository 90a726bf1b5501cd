"""Loading the raw inputs from CSV exports into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platepick.jobs.common import output_path, written_table
from platepick.sources.tables import load_inputs


def load_csv_exports(spark: SparkSession, export_dir: str, output_dir: str | None = None) -> dict[str, DataFrame]:
    """Read the six exports ``<export_dir>/<table>.csv`` and write each as a typed table, replacing earlier ones.

    An export may be one file or a folder of parts. All are found and checked before any is
    written; a missing one stops the job with an error that names its path. Returns the written tables by name.
    """
    tables = load_inputs(spark, export_dir, fmt="csv")
    return {name: written_table(df, output_path(spark, export_dir, output_dir, f"{name}.parquet")) for name, df in tables.items()}

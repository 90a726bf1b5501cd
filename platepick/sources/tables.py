"""Validated reads of the raw input tables.

Tables are read by name from a folder (``<dir>/<name>.parquet`` by default, or
headed CSV files). A missing table or required column stops the job with an
error naming the table. Known columns are cast to their declared type by name;
extra columns pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platepick.sources.schemas import INPUT_TABLES, OPTIONAL, REQUIRED, SCHEMAS

# Text that CSV exports use for a missing value, read as NULL (the usual
# pandas defaults).
CSV_NULL_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
                   "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
                   "nan", "null")


class MissingInputError(ValueError):
    """An input table or one of its required columns is absent."""


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def check_columns(name: str, df: DataFrame) -> None:
    """Raise :class:`MissingInputError` naming the table if a required column is absent."""
    present = set(df.columns)
    missing = [c for c in REQUIRED.get(name, ()) if c not in present]
    if missing:
        raise MissingInputError(f"table {name!r} lacks required column(s): {', '.join(missing)}")


def conform(name: str, df: DataFrame) -> DataFrame:
    """Cast known columns to their declared types by name; keep column order and extras."""
    declared = {f.name: f.dataType for f in SCHEMAS.get(name, T.StructType()).fields}
    cols: list[Column] = []
    for field in df.schema.fields:
        want = declared.get(field.name)
        if want is None or field.dataType == want:
            cols.append(F.col(f"`{field.name}`"))
        else:
            cols.append(F.col(f"`{field.name}`").try_cast(want).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one input table, check its required columns and conform its types."""
    path = table_path(data_dir, name, fmt)
    try:
        if fmt == "parquet":
            df = spark.read.parquet(path)
        elif fmt == "csv":
            df = read_csv_table(spark, path, SCHEMAS.get(name))
        else:
            raise ValueError(f"unsupported input format {fmt!r}")
    except Exception as exc:  # Spark raises AnalysisException for a missing path
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise MissingInputError(f"table {name!r} not found at {path}") from exc
        raise
    check_columns(name, df)
    return conform(name, df)


def load_inputs(spark: SparkSession, data_dir: str, names: tuple[str, ...] | list[str] = INPUT_TABLES,
                fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read the named inputs (all six by default); stop on any missing one."""
    return {name: read_table(spark, data_dir, name, fmt) for name in names}


def breaks_inside_quotes(spark: SparkSession, path: str) -> bool:
    """Whether any field of a CSV file or folder holds a line break: then some line has an odd number of quotes."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a headed CSV file, turning missing-value tokens into NULL.

    Every field is read as text, missing-value tokens become NULL, and declared
    columns are then cast by header name (bad values give NULL); a time without
    a zone is in UTC. Undeclared columns stay text. A large file is read by many tasks, unless fields
    hold line breaks: then only a whole file can be told into rows.
    """
    raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", breaks_inside_quotes(spark, path))
           .option("inferSchema", False).csv(path))
    declared = {f.name: f.dataType for f in (schema.fields if schema else [])}
    tokens = list(CSV_NULL_TOKENS)
    cols = []
    for name in raw.columns:
        c = F.col(f"`{name}`")
        c = F.when(c.isin(tokens), F.lit(None)).otherwise(c)
        want = declared.get(name)
        if want == T.TimestampType():
            c = F.when(c.rlike(r"\d(Z|[+-]\d\d:?\d\d)$") & c.contains(":"), c).otherwise(F.concat(c, F.lit("Z")))
        if want is not None and want != T.StringType():
            c = c.try_cast(want)
        cols.append(c.alias(name))
    return raw.select(*cols)


def optional_columns(name: str) -> tuple[str, ...]:
    return OPTIONAL.get(name, ())

"""Readers for the source tables.

Every read applies the declared schema, so a column that arrives with a
different physical type is cast on read rather than silently re-typed, and
extra columns in the files never become features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import SCHEMAS

# Text tokens a CSV export uses for a missing value.
CSV_NULL_TOKENS = ["", "NA", "N/A", "NULL", "null", "None", "NaN", "nan"]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one source table stored as ``<data_dir>/<name>.parquet``."""
    schema = SCHEMAS[name]
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a CSV export with a header row.

    All fields are read as text first; the usual missing-value tokens become
    null, then each column is cast to its declared type. Status codes stay text
    even when every value looks like a digit.
    """
    schema = SCHEMAS[name]
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path))
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        cleaned = F.when(F.trim(c).isin(CSV_NULL_TOKENS), F.lit(None)).otherwise(c)
        cols.append(cleaned.cast(f.dataType).alias(f.name))
    return raw.select(cols)


def with_row_key(df: DataFrame) -> DataFrame:
    """Add ``row_key``, a stable identity of each physical input row.

    It is built from the file and the row's position inside it, so it survives
    recomputation after a lost executor and tells exact repeats apart. Only
    available directly on a file scan. ``copy`` is 0 for source rows; rows
    synthesised from a source row carry its file and row with copy 1, 2, ...
    """
    return df.withColumn(
        "row_key",
        F.struct(F.xxhash64(F.col("_metadata.file_path")).alias("file"),
                 F.col("_metadata.row_index").alias("row"),
                 F.lit(0).alias("copy")),
    )


def read_table_keyed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``read_table`` plus ``row_key`` (see :func:`with_row_key`)."""
    schema = SCHEMAS[name]
    df = with_row_key(spark.read.parquet(table_path(data_dir, name)))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
                     + ["row_key"])

"""Reading raw on-time exports and stored tables.

Monthly exports are CSV files with a header. They are read with a declared
all-text schema (no inference pass), and the header of every file is
checked against it, so a file whose columns were reordered or renamed
fails instead of being read by position. The file name and its
modification time become ``source_file`` and ``loaded_at``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ..spec import RAW_COMPACT_COLUMNS, RAW_HISTORY_COLUMNS

# Columns that a reader derives from the file rather than its content.
FILE_COLUMNS = ("source_file", "loaded_at")


def text_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(n, StringType(), True) for n in names])


def scan_csv(spark: SparkSession, path: str, columns: Sequence[str] = RAW_HISTORY_COLUMNS) -> DataFrame:
    """Read every CSV file under ``path`` (a folder, glob or list) as text.

    ``columns`` lists the table's columns; those that come from the file
    itself (``source_file``, ``loaded_at``) are filled from the file's name
    and modification time. Header names are matched case-insensitively and
    must appear in this order. Empty fields are null.
    """
    df = (spark.read.schema(text_schema(content_columns(columns)))
          .options(**CSV_OPTIONS)
          .csv(path))
    return with_file_columns(df, columns)


# Header required, checked against the declared schema; malformed files fail.
CSV_OPTIONS = {"header": "true", "enforceSchema": "false", "mode": "FAILFAST"}


def content_columns(columns: Sequence[str]) -> list[str]:
    """The columns that a file's content holds (not derived from the file)."""
    return [c for c in columns if c not in FILE_COLUMNS]


def with_file_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``columns`` in order, taking ``source_file`` and ``loaded_at`` from the
    name and modification time of the file each row was read from."""
    derived = {
        "source_file": F.col("_metadata.file_name"),
        "loaded_at": F.col("_metadata.file_modification_time").cast("timestamp_ntz"),
    }
    return df.select(*[derived[c].alias(c) if c in derived else F.col(c) for c in columns])


def scan_history_csv(spark: SparkSession, path: str) -> DataFrame:
    return scan_csv(spark, path, RAW_HISTORY_COLUMNS)


def scan_compact_csv(spark: SparkSession, path: str) -> DataFrame:
    return scan_csv(spark, path, [c for c in RAW_COMPACT_COLUMNS])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")

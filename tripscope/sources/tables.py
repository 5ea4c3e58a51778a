"""Raw trip and fare tables: explicit all-text schemas, CSV scans and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.schemas import (
    FARE_COLUMNS, MERGED_SCHEMA, TRIP_COLUMNS, TRIP_SCHEMA, all_string_schema,
)


def read_trip_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet trip table with the 14-column all-text schema."""
    return spark.read.schema(TRIP_SCHEMA).parquet(path).select(*TRIP_COLUMNS)


def read_fare_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet fare table and name its 11 columns by position."""
    names = spark.read.parquet(path).columns
    return rename_fare_columns(spark.read.schema(all_string_schema(names)).parquet(path))


def rename_fare_columns(fares: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Name the fare table's columns by position, whatever its header said.

    Values are untouched; a table without exactly 11 columns is an error.
    """
    names = names or FARE_COLUMNS
    if len(fares.columns) != len(names):
        raise ValueError(
            f"fare table has {len(fares.columns)} columns, expected {len(names)}"
        )
    return fares.toDF(*names)


# CSV options that keep every value as written: no trimming, RFC 4180 quote
# escaping, null as an empty field and the empty string as "".
_CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "false",
}
# Rows of the largest CSV file written.
FILE_ROWS = 250_000
# Stands for a quoted empty field while reading, so it is not taken for null.
_EMPTY_MARK = "\u0000empty\u0000"
_CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def scan_csv(spark: SparkSession, paths: str | list[str], columns: list[str], multi_line: bool = True) -> DataFrame:
    """Scan headed CSV files with an explicit all-text schema.

    The header line of every file is skipped, an empty field is null and
    every other value keeps its text exactly (spaces, commas and quotes).
    With ``multi_line`` values may hold line breaks, and each file is then one
    task; without it large files are read by several tasks.
    """
    reader = spark.read.schema(all_string_schema(columns)).options(**_CSV_READ_OPTIONS, multiLine=multi_line)
    df = reader.option("emptyValue", _EMPTY_MARK).csv(paths)
    # A quoted empty field is the empty string; only an unquoted one is null.
    return df.select(*[
        F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c) for c in columns
    ])


def scan_trip_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Scan raw trip CSV exports into the 14 text columns."""
    return scan_csv(spark, paths, TRIP_COLUMNS)


def scan_records(spark: SparkSession, paths: str | list[str], columns: list[str]) -> DataFrame:
    """Scan CSV exports of one record per line; columns are named by position and empty fields are null."""
    rows = scan_csv(spark, paths, columns, multi_line=False)
    return rows.select(*[F.nullif(F.col(c), F.lit("")).alias(c) for c in columns])


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a new CSV folder: a header line per file and no index column.

    Files stay small, because one whose values may hold line breaks is read by a single task.
    """
    df.write.mode("errorifexists").options(**_CSV_WRITE_OPTIONS, maxRecordsPerFile=FILE_ROWS).csv(path)


def read_merged_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a merged trip-and-fare CSV folder back as 21 text columns."""
    return scan_csv(spark, path, MERGED_SCHEMA.fieldNames())

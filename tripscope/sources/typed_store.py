"""The typed-trip table: typed and rejected rows written together in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.operators.ingest import fail_on_bad_rows, with_parse_outcome
from tripscope.schemas import MERGED_SCHEMA, TYPED_COLUMNS

_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


def write_parse_outcome(merged: DataFrame, path: str, fail_fast: bool = False,
                        mode: str = "errorifexists") -> None:
    """Type merged rows in one pass and write typed and rejected rows together.

    The table is partitioned by ``outcome`` ("typed" or "rejected"), so each
    merged row is written exactly once and typed plus rejected rows equal
    the merged rows. Typed rows keep only typed columns and rejected rows
    only their raw text and ``parse_errors``. In fail-fast mode the first bad
    row aborts the job and nothing is committed.
    """
    outcome = with_parse_outcome(merged)
    if fail_fast:
        outcome = fail_on_bad_rows(outcome)
    write_outcome_rows(outcome, path, mode)


def write_outcome_rows(outcome: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a ``with_parse_outcome`` result to ``path``, partitioned by ``outcome``.

    The path must be new unless ``mode`` says otherwise; a stream passes
    "overwrite" to replace a batch folder it wrote itself before a restart.
    """
    conf = outcome.sparkSession.conf
    before = conf.get(_OPEN_FILES)
    # With both files of a task open its rows needn't be sorted by outcome first.
    conf.set(_OPEN_FILES, "2")
    try:
        _outcome_table(outcome).write.mode(mode).partitionBy("outcome").parquet(path)
    finally:
        conf.set(_OPEN_FILES, before)


def _outcome_table(outcome: DataFrame) -> DataFrame:
    ok = F.size("parse_errors") == 0
    cols = [F.when(~ok, F.col("raw")).alias("raw")]
    cols += [F.when(ok, F.col(c)).alias(c) for c in TYPED_COLUMNS]
    cols += [F.when(~ok, F.col("parse_errors")).alias("parse_errors"),
             F.when(ok, F.lit("typed")).otherwise(F.lit("rejected")).alias("outcome")]
    return outcome.select(*cols)


def _read(spark: SparkSession, path: str) -> DataFrame:
    """The table with its schema given: one without rows has no file to tell it."""
    empty = _outcome_table(with_parse_outcome(spark.createDataFrame([], MERGED_SCHEMA)))
    return spark.read.schema(empty.schema).parquet(path)


def read_typed(spark: SparkSession, path: str) -> DataFrame:
    """Typed trips of a parse-outcome table (partition pruning skips rejected rows)."""
    return _read(spark, path).where(F.col("outcome") == "typed").select(*TYPED_COLUMNS)


def read_rejected(spark: SparkSession, path: str) -> DataFrame:
    """Rejected merged rows of a parse-outcome table, with their failing columns."""
    return _read(spark, path).where(F.col("outcome") == "rejected").select("raw.*", "parse_errors")

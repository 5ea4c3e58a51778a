"""Where jobs put the tables they write, and small session helpers."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write intermediate and report tables below it so that every
    executor can read them back. It must be set on the session (for a
    cluster: a distributed file system path).
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = sc.getConf().get("spark.checkpoint.dir", None)
        if path:
            sc.setCheckpointDir(path)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return path.rstrip("/")


def table_version(spark: SparkSession, path: str) -> tuple:
    """Name, size and change time of the files at ``path``; it changes when the table is replaced."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(place)
    return tuple((f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in files)


def job_folder(spark: SparkSession, name: str) -> str:
    """A fresh output folder for one run of a job, below the checkpoint root."""
    return f"{checkpoint_root(spark)}/tripscope/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet to a new folder ``path``; an existing path is an error."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Cut the lineage of ``df`` by writing it as a Parquet table in the shared folder.

    Used where a costly intermediate feeds several outputs, so that a lost
    executor re-reads the table instead of recomputing joins. One pass
    writes it (a reliable RDD checkpoint would compute the plan twice), and
    reads of the table get column pruning and pushed filters.
    """
    spark = df.sparkSession
    path = job_folder(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)

"""Descriptive counts over raw and typed trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.functions.timefn import whole_hours


def duration_histogram(typed: DataFrame) -> DataFrame:
    """Trips per whole hour of duration (truncated toward zero), before cleaning."""
    h = whole_hours(F.col("pickup_ts"), F.col("dropoff_ts"))
    return typed.groupBy(h.alias("h")).agg(F.count(F.lit(1)).alias("n"))


def profile_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Value frequencies of ``columns``: ``column, value, n`` (null is a value)."""
    long = df.select(
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
            for c in columns
        ])).alias("cv")
    )
    return long.groupBy("cv.column", "cv.value").agg(F.count(F.lit(1)).alias("n"))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column, compared exactly; null is one value."""
    return df.select(column).distinct()


def density_grid(trips: DataFrame, cell: float = 0.01) -> DataFrame:
    """Pickups and drop-offs per square grid cell: ``end, cell_x, cell_y, n``.

    Cells are floor(coordinate / cell). NaN coordinates are left out; infinite
    ones count in the outermost cell that a long can number.
    """
    def end(name: str, x: str, y: str) -> DataFrame:
        return trips.where(~F.isnan(x) & ~F.isnan(y)).select(
            F.lit(name).alias("end"),
            F.floor(F.col(x) / cell).cast("long").alias("cell_x"),
            F.floor(F.col(y) / cell).cast("long").alias("cell_y"),
        )

    both = end("pickup", "pickup_x", "pickup_y").unionByName(end("dropoff", "dropoff_x", "dropoff_y"))
    return both.groupBy("end", "cell_x", "cell_y").agg(F.count(F.lit(1)).alias("n"))

"""Ranks of a table by a composite integer key: a radix sort from the least digit up.

Each pass is a stable counting sort by one digit. The table lies in chunks of
consecutive places. Per digit and chunk the rows are counted, the counts are
summed to the first free place of each pair, and every chunk then sends its rows
to their places. No task holds more than a chunk, and no value is compared, so
equal keys and frequent digits cost nothing extra.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscope.session import materialize

CHUNK_BITS = 15
DIGIT_BITS = 12
_SIGN = -(1 << 63)


def _digits(rows: DataFrame, keys: list[str]) -> list[Column]:
    """The digits in which keys differ, the least first; the last key counts least."""
    ends = rows.agg(*[f(k).alias(f"{f.__name__}{i}") for i, k in enumerate(keys) for f in (F.min, F.max)]).first()
    found = []
    for i in reversed(range(len(keys))):
        if ends[2 * i] is None:
            continue
        bits = ((ends[2 * i] ^ ends[2 * i + 1]) & ((1 << 64) - 1)).bit_length()
        unsigned = F.col(keys[i]).bitwiseXOR(F.lit(_SIGN))
        found += [F.shiftrightunsigned(unsigned, at).bitwiseAND(F.lit((1 << min(DIGIT_BITS, bits - at)) - 1)).cast("int")
                  for at in range(0, bits, DIGIT_BITS)]
    return found


def _first_places(rows: DataFrame) -> DataFrame:
    """``source, value, first``: where the rows of a chunk with a digit begin in the next order."""
    # New names, since the result meets ``rows`` again.
    counts = (rows.groupBy("digit", "chunk").agg(F.count("*").alias("n"))
              .select(F.col("digit").alias("value"), F.col("chunk").alias("source"), "n"))
    totals = counts.groupBy("value").agg(F.sum("n").alias("n")).orderBy("value").collect()  # at most 2**DIGIT_BITS rows
    before = np.cumsum([0] + [t["n"] for t in totals]).tolist()
    start = F.broadcast(rows.sparkSession.createDataFrame(
        [(t["value"], b) for t, b in zip(totals, before, strict=False)], "value int, before long"))
    earlier = F.sum("n").over(Window.partitionBy("value").orderBy("source")) - F.col("n")
    return counts.select("source", "value", earlier.alias("earlier")).join(start, "value") \
        .select("source", "value", (F.col("before") + F.col("earlier")).alias("first"))


def _move(rows: pa.Table, starts: pa.Table) -> pa.Table:
    """Give the rows of one chunk their next places."""
    rows = rows.sort_by("place")
    digit = rows["digit"].to_numpy().astype(np.uint16)
    order = np.argsort(digit, kind="stable")
    sorted_digit = digit[order]
    first = np.zeros(1 << DIGIT_BITS, np.int64)
    first[starts["value"].to_numpy()] = starts["first"].to_numpy()
    place = np.empty(len(digit), np.int64)
    place[order] = first[sorted_digit] + np.arange(len(digit)) - np.searchsorted(sorted_digit, sorted_digit)
    return rows.drop_columns(["digit", "chunk"]).set_column(rows.column_names.index("place"), "place", pa.array(place))


def ranked(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with ``place``: 0, 1, 2... in ascending order of the long columns ``keys``.

    Keys hold no nulls. Rows with equal keys get neighbouring places in any order.
    """
    # Ids of one partition are consecutive, so they serve as the first places.
    placed = materialize(rows.withColumn("place", F.monotonically_increasing_id()), "places")
    schema = placed.schema
    # Without differing digits, one pass still makes the places consecutive.
    for digit in _digits(placed, keys) or [F.lit(0)]:
        dealt = placed.withColumns({"digit": digit, "chunk": F.shiftright("place", CHUNK_BITS)})
        starts = _first_places(dealt)
        moved = dealt.groupBy("chunk").cogroup(starts.groupBy("source")).applyInArrow(_move, schema)
        placed = materialize(moved, "places")
    return placed

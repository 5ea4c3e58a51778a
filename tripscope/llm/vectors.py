"""Exact top-k search by inner product, pruned block by block.

Vectors lie in blocks of neighbours, each with the largest and smallest value
of every component. Summed over a query's components these bound the score of
any vector in the block. A query reads blocks from the highest bound down and
stops when the bound of the next falls below the score of its k-th best vector,
so no result is approximate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripscope.session import materialize

SCALE = 1024
BLOCK = 64
#: Vectors whose blocks are put in order together.
LOT = 16_384
#: Bytes of queries that go through the table in one pass.
QUERY_BYTES = 8 << 20
#: One block in so many is searched first, to know what score a result needs.
FIRST_PART = 16
_LEAST = -(1 << 63)
_QUANTIZED = "id long, lead int, v array<long>"


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Lists as rows of a matrix, short ones filled up with zeros."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    sizes = np.diff(lists.offsets.to_numpy())
    found = np.zeros((len(lists), width), np.int64)
    found[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return found


def dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows, by floating point where it can hold them."""
    largest = lambda m: max(int(m.max(initial=0)), -int(m.min(initial=0)))
    if largest(a) * largest(b) * a.shape[1] < 1 << 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def quantized(vectors: DataFrame, id_column: str, vector_column: str, scale: int = SCALE) -> DataFrame:
    """``id``, ``v`` and ``lead``: components times ``scale``, rounded down, and the largest one's place and sign.

    Rows whose vector is null or holds null or non-finite components are left out.
    """
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["v"]
            x = rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            ends = np.append(0, np.cumsum(rows.value_lengths().fill_null(0).to_numpy()))
            bad = np.append(0, np.cumsum(~np.isfinite(x)))
            keep = np.flatnonzero((bad[ends[1:]] == bad[ends[:-1]]) & rows.is_valid().to_numpy(zero_copy_only=False))
            if not len(keep):
                continue
            sizes = (ends[1:] - ends[:-1])[keep]
            mine = np.isin(np.repeat(np.arange(len(rows)), np.diff(ends)), keep)
            whole = pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)).astype(np.int32),
                                             pa.array(np.floor(scale * x[mine]).astype(np.int64)))
            m = _matrix(whole, max(1, int(sizes.max())))
            top = np.abs(m).argmax(axis=1)
            lead = 2 * top + (m[np.arange(len(m)), top] < 0)
            yield pa.record_batch([batch["id"].take(pa.array(keep)), pa.array(lead.astype(np.int32)), whole], names=["id", "lead", "v"])

    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("v"))
    return rows.mapInArrow(convert, _QUANTIZED)


class _Best:
    """The ``k`` best vectors so far of each query; ties go to the smaller id."""

    def __init__(self, floors: np.ndarray, k: int):
        self.k, self.least = k, floors.copy()
        self.rows = np.zeros((3, 0), np.int64)
        self.more: list[np.ndarray] = []

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        self.more.append(np.stack([query, score, ids]))

    def settle(self) -> None:
        """Keep the best, and raise the score that a further result needs."""
        rows = np.concatenate([self.rows, *self.more], axis=1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        last = rows[:, place == self.k - 1]
        self.least[last[0]] = np.maximum(self.least[last[0]], last[1])
        self.rows, self.more = rows[:, place < self.k], []


def _lots(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and matrix of ``LOT`` vectors at a time."""
    held, rows = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            held.append((part["id"].to_numpy(), _matrix(part["v"], width)))
            rows += part.num_rows
            if rows >= LOT:
                yield tuple(map(np.concatenate, zip(*held, strict=True)))
                held, rows = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*held, strict=True)))


def search_blocks(best: _Best, own: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, every: int = 1) -> int:
    """Put the best of ``vectors`` into ``best``; returns how many pairs of query and block were scored.

    ``own``: ids that the queries leave out. Of the blocks only each ``every``-th is read.
    """
    starts = np.arange(0, len(vectors), BLOCK)
    high, low = np.maximum.reduceat(vectors, starts)[::every], np.minimum.reduceat(vectors, starts)[::every]
    bounds = dot(np.maximum(queries, 0), high) + dot(np.minimum(queries, 0), low)
    order = np.argsort(-bounds, axis=1, kind="stable")
    at, size, scored = 0, 1, 0
    while at < len(high):
        # The next blocks of every query, more at a time as fewer queries go on.
        turn = order[:, at:at + size]
        query, column = np.nonzero(np.take_along_axis(bounds, turn, axis=1) >= best.least[:, None])
        if not len(query):
            break
        block = turn[query, column] * every
        by_block = np.argsort(block, kind="stable")
        query, block = query[by_block], block[by_block]
        for some, b in zip(np.split(query, np.flatnonzero(np.diff(block)) + 1), np.unique(block).tolist(), strict=True):
            span = slice(b * BLOCK, (b + 1) * BLOCK)
            score = dot(queries[some], vectors[span])
            row, place = np.nonzero((score >= best.least[some][:, None]) & (ids[span] != own[some][:, None]))
            best.add(some[row], score[row, place], ids[span][place])
        best.settle()
        scored += len(query)
        at, size = at + size, 2 * size
    return scored


def _search(table: DataFrame, own: np.ndarray, queries: np.ndarray, floors: np.ndarray, k: int, every: int) -> DataFrame:
    """The ``k`` best of each task for each query, by its number."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = _Best(floors, k)
        for ids, vectors in _lots(batches, queries.shape[1]):
            search_blocks(best, own, queries, ids, vectors, every)
        yield pa.record_batch([pa.array(c) for c in best.rows], names=["query", "score", "id"])

    found = table.select("id", "v").mapInArrow(search, "query long, score long, id long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "vec_id",
          vector_column: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best of ``vectors`` for every row of ``queries``.

    Components count as ``floor(scale * x)``, so scores are whole numbers; they
    must fit 64 bits. Vectors with the query's own id don't count, ties go to the
    smaller id, and a query gets fewer rows if there are fewer vectors. Vectors
    that are null or hold null or non-finite components take no part on either
    side; missing components of shorter vectors count as zero. Queries go through
    the table in lots of ``QUERY_BYTES``, so nothing sent to a task grows with the data.
    """
    spark = vectors.sparkSession
    # Neighbours in this order share their largest component, which keeps the bounds of a block low.
    table = materialize(quantized(vectors, id_column, vector_column, scale)
                        .repartitionByRange("lead", "id").sortWithinPartitions("lead", "id"), "vectors")
    asked = materialize(quantized(queries, id_column, vector_column, scale)
                        .withColumn("row", F.monotonically_increasing_id()), "queries")
    width = max(1, *[d.agg(F.coalesce(F.max(F.size("v")), F.lit(0))).first()[0] for d in (table, asked)])
    lots = 1 + asked.count() * width * 8 // QUERY_BYTES
    results = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    for lot in range(lots):
        rows = asked.where(F.pmod(F.xxhash64("row"), F.lit(lots)) == lot).select("id", "v").toArrow()
        if not rows.num_rows:
            continue
        own, matrix = rows["id"].to_numpy(), _matrix(rows["v"], width)
        floors = np.full(len(own), _LEAST)
        for row in _search(table, own, matrix, floors, k, FIRST_PART).where(F.col("rank") == k).toLocalIterator():
            floors[row["query"]] = row["score"]
        names = spark.createDataFrame(pa.table({"query": np.arange(len(own)), "query_id": own}))
        results = results.unionByName(
            _search(table, own, matrix, floors, k, 1).join(F.broadcast(names), "query")
            .select("query_id", "rank", F.col("id").alias("vec_id"), "score"))
    return results

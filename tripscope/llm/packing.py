"""Pack documents into training sequences of several permitted lengths.

Variable-capacity best-fit: longest pieces first, each goes to the open
sequence that it fills best. If none has room, a sequence opens with the
capacity that is cheapest per token it can expect to hold, and at the end each
sequence shrinks to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.llm.subwords import share_ranks, subwords
from tripscope.llm.words import text_slices
from tripscope.session import materialize

LENGTHS = (512, 1024, 2048, 4096)
#: Fixed cost of a sequence, in tokens, whatever its length.
OVERHEAD = 16
#: Pieces and tokens packed together at most, on average; more only add more such lots.
LOT_PIECES = 200_000
LOT_TOKENS = 10_000_000
#: Sequences whose tokens are copied into one batch of results.
OUTPUT_SEQUENCES = 250

_SEQUENCES = "length int, used int, tokens array<int>, pieces array<struct<doc_id: long, start: long, n_tokens: int>>"


def pack(sizes: np.ndarray, lengths: tuple[int, ...] = LENGTHS, overhead: int = OVERHEAD) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece, and the final length of each sequence.

    ``sizes``: 1 to ``max(lengths)`` tokens each.
    """
    lengths = tuple(sorted(lengths))
    order = np.argsort(-sizes, kind="stable")
    left = np.bincount(sizes, minlength=lengths[-1] + 1).astype(np.int64)
    tokens_left = left * np.arange(len(left))
    bins: dict[int, list[int]] = {}
    rooms: list[int] = []
    used: list[int] = []
    capacity: list[int] = []
    sequence = np.empty(len(sizes), np.int64)

    def opened(size: int) -> int:
        def price(length: int) -> float:
            room = length - size
            return (length + overhead) / (size + min(room, int(tokens_left[:room + 1].sum())))
        return min((c for c in lengths if c >= size), key=price)

    for i in order.tolist():
        size = int(sizes[i])
        tokens_left[size] -= size
        k = bisect_left(rooms, size)
        if k < len(rooms):
            room = rooms[k]
            b = bins[room].pop()
            if not bins[room]:
                del bins[room]
                rooms.pop(k)
        else:
            b = len(used)
            used.append(0)
            capacity.append(opened(size))
            room = capacity[b]
        used[b] += size
        sequence[i] = b
        room -= size
        if room:
            if room not in bins:
                bins[room] = []
                insort(rooms, room)
            bins[room].append(b)
    final = np.asarray(lengths)[np.searchsorted(lengths, used)] if used else np.zeros(0, np.int64)
    return sequence, final


def _pack_lot(batches: Iterator[pa.RecordBatch], lengths: tuple[int, ...]) -> Iterator[pa.RecordBatch]:
    """Pack all pieces of a partition, about ``LOT_TOKENS`` tokens.

    The ids are held once, in the order they came; only ids, starts and sizes are sorted.
    """
    held, rows = bytearray(), []
    for batch in batches:
        if batch.num_rows:
            held += batch["tokens"].flatten().to_numpy().tobytes()
            # A copy: a column alone would keep the whole batch in memory.
            rows.append(batch.select(["doc_id", "start", "n_tokens"]).take(pa.array(np.arange(batch.num_rows))))
    if not rows:
        return
    tokens, lot = np.frombuffer(held, np.int32), pa.Table.from_batches(rows).combine_chunks()
    n = lot["n_tokens"].to_numpy().astype(np.int64)
    lot = lot.append_column("begin", pa.array(np.cumsum(n) - n)).sort_by([("doc_id", "ascending"), ("start", "ascending")])
    sequence, length = pack(lot["n_tokens"].to_numpy().astype(np.int64), lengths)
    lot = lot.take(pa.array(np.argsort(sequence, kind="stable"))).combine_chunks()
    ends = np.searchsorted(np.sort(sequence), np.arange(len(length) + 1))
    for at in range(0, len(length), OUTPUT_SEQUENCES):
        end = ends[at:at + OUTPUT_SEQUENCES + 1]
        some = lot.slice(end[0], end[-1] - end[0])
        n, begin = some["n_tokens"].to_numpy().astype(np.int64), some["begin"].to_numpy()
        last = np.append(0, np.cumsum(n))
        found = tokens[np.arange(last[-1]) + np.repeat(begin - last[:-1], n)]
        cuts = last[end - end[0]]
        pieces = pa.StructArray.from_arrays(
            [some[c].combine_chunks() for c in ("doc_id", "start", "n_tokens")], names=["doc_id", "start", "n_tokens"])
        yield pa.record_batch([
            pa.array(length[at:at + OUTPUT_SEQUENCES].astype(np.int32)), pa.array(np.diff(cuts).astype(np.int32)),
            pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(found)),
            pa.ListArray.from_arrays(pa.array((end - end[0]).astype(np.int32)), pieces)], names=["length", "used", "tokens", "pieces"])


def pack_documents(docs: DataFrame, ranks_path: str | None = None, lengths: tuple[int, ...] = LENGTHS,
                   lot_pieces: int = LOT_PIECES) -> DataFrame:
    """One row per training sequence: ``length``, tokens ``used``, its ``tokens`` and ``pieces``.

    ``tokens`` are the subword ids of all pieces in turn. A piece is ``n_tokens`` subword ids of document ``doc_id`` from id
    ``start``. Documents longer than the longest sequence are cut, every token
    is placed once, and texts that are null or empty give no piece. Pieces are
    dealt at random into lots of about ``lot_pieces`` or ``LOT_TOKENS``, each
    packed by a task.
    """
    spark = docs.sparkSession
    ranks = share_ranks(spark, ranks_path)
    longest = max(lengths)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The ids of each text, cut into pieces."""
        for batch in batches:
            for begin, end, data, offsets in text_slices(batch["text"]):
                found = subwords(ranks).encode(data, offsets)
                sizes = np.asarray([len(ids) for ids in found], np.int64)
                n = -(-sizes // longest)
                start = longest * (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n))
                cuts = np.append(start + np.repeat(np.cumsum(sizes) - sizes, n), sizes.sum()).astype(np.int32)
                yield pa.record_batch([
                    batch["doc_id"].slice(begin, end - begin).take(pa.array(np.repeat(np.arange(end - begin), n))), pa.array(start),
                    pa.array(np.diff(cuts)), pa.ListArray.from_arrays(pa.array(cuts), pa.array(np.concatenate(found)))],
                    names=["doc_id", "start", "n_tokens", "tokens"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = materialize(texts.mapInArrow(encode, "doc_id long, start long, n_tokens int, tokens array<int>"), "pieces")
    total = pieces.agg(F.count("*").alias("pieces"), F.coalesce(F.sum("n_tokens"), F.lit(0)).alias("tokens")).first()
    lots = max(1, -(-total["pieces"] // lot_pieces), -(-total["tokens"] // LOT_TOKENS))
    return (pieces.repartition(lots, F.xxhash64("doc_id", "start"))
            .mapInArrow(lambda batches: _pack_lot(batches, lengths), _SEQUENCES))

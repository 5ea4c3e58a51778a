"""Draw the documents of a corpus that look most like a target text collection.

Runs of words are counted in hashed buckets, once over the corpus and once over
the target. A bucket's gain is the log of how much likelier it is in the target,
and a document's weight the sum of its gains, looked up in one array. With a
random draw (Gumbel noise) added to the weight, taking the highest scores samples
documents without replacement in proportion to their likelihood ratio.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.llm.radix import ranked
from tripscope.llm.words import LOWER, SPLIT_AT_SYMBOLS, Words, word_slices
from tripscope.session import materialize

BUCKETS = 10_000
MAX_RUN = 1
MIN_WORDS = 20
SEED = 2024
#: Longer runs are hashed one by one.
_SHORT = 64


def crc32_table() -> np.ndarray:
    """What each byte does to a CRC-32 checksum."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


def crc32_of_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The CRC-32 of each span of ``data``, one byte of all spans at a time."""
    table, order = crc32_table(), np.argsort(-sizes, kind="stable")
    at, left = starts[order], sizes[order]
    crc = np.full(len(starts), 0xFFFFFFFF, np.uint32)
    longest = int(np.searchsorted(-left, -_SHORT))
    for i in range(min(_SHORT, int(left[0])) if len(left) else 0):
        live = slice(longest, int(np.searchsorted(-left, -i)))
        crc[live] = table[(crc[live] ^ data[at[live] + i]) & 0xFF] ^ (crc[live] >> 8)
    crc = ~crc
    for i in range(longest):
        crc[i] = zlib.crc32(data[at[i]:at[i] + left[i]].tobytes())
    found = np.empty_like(crc)
    found[order] = crc
    return found


def _features(texts: pa.Array, max_run: int, buckets: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of a text column: first and last row, words of each row, and row and bucket of each feature."""
    for begin, end, data, offsets, own in word_slices(texts, SPLIT_AT_SYMBOLS, max_run - 1):
        words = Words(data, offsets, SPLIT_AT_SYMBOLS, LOWER)
        sizes = words.ends - words.starts + 1
        starts = np.cumsum(sizes) - sizes
        # All words again, one blank after each.
        line = np.append(words.data, np.uint8(32))[np.minimum(
            np.arange(sizes.sum()) + np.repeat(words.starts - starts, sizes), len(data))]
        line[starts + sizes - 1] = 32
        rows, found = [], []
        for n in range(1, max_run + 1):
            first = np.arange(max(0, len(words) - n + 1))
            first = first[(words.row[first] == words.row[first + n - 1]) & (words.starts[first] < own)]
            rows.append(words.row[first])
            found.append(crc32_of_spans(line, starts[first], (starts + sizes)[first + n - 1] - 1 - starts[first]) % np.uint32(buckets))
        counts = np.bincount(rows[0], minlength=words.rows)
        yield begin, end, counts, np.concatenate(rows), np.concatenate(found)


def bucket_counts(docs: DataFrame, max_run: int = MAX_RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, _, _, found in _features(batch["text"], max_run, buckets):
                total += np.bincount(found, minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.record_batch([pa.array(some), pa.array(total[some])], names=["bucket", "n"])

    counted = docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for row in counted.collect():  # at most one row a bucket
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1,000 times the log ratio of each bucket's share in the target to that in the source, rounded down."""
    s, t, n = int(source.sum()), int(target.sum()), len(source)
    return np.asarray([math.floor(1000 * math.log((b + 1) * (s + n) / ((a + 1) * (t + n))))
                       for a, b in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def text_weight(gains: np.ndarray, text: Column, max_run: int = MAX_RUN) -> Column:
    """``n_words, n_features, weight`` of a text."""
    kind = "struct<n_words: long, n_features: long, weight: long>"

    def weigh(texts: pa.Array) -> pa.Array:
        totals = np.zeros((3, len(texts)), np.int64)
        for begin, end, words, rows, found in _features(texts, max_run, len(gains)):
            order = np.argsort(rows, kind="stable")
            ends = np.searchsorted(rows[order], np.arange(end - begin + 1))
            sums = np.append(0, np.cumsum(gains[found[order]]))
            totals[:, begin:end] += [words, np.diff(ends), np.diff(sums[ends])]
        return pa.StructArray.from_arrays([pa.array(v) for v in totals], names=["n_words", "n_features", "weight"])

    return F.arrow_udf(weigh, kind)(text)


def gumbel(key: Column, seed: int = SEED) -> Column:
    """1,000 times a Gumbel draw, rounded down, the same for the same key and seed."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / 4294967296.0)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, max_run: int = MAX_RUN, buckets: int = BUCKETS,
             min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every row of ``docs``.

    Of the documents with at least ``min_words`` words, ``percent`` in a hundred
    (rounded down) are drawn; ``rank`` numbers them by falling score, equal scores
    by rising ``doc_id``, and is null elsewhere. Null and empty texts have no
    features and weight 0. Repeated rows count as often as they come; a null
    ``doc_id`` draws as if it were empty and comes after others of its score.
    """
    gains = bucket_gains(bucket_counts(docs, max_run, buckets), bucket_counts(target, max_run, buckets))
    weighed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_weight(gains, F.col("text"), max_run).alias("t"))
    scored = materialize(weighed.select("doc_id", "t.*", (F.col("t.weight") + gumbel(F.col("doc_id"), seed)).alias("score")), "scores")
    fit = F.col("n_words") >= min_words
    drawn = scored.where(fit).count() * percent // 100
    falling = scored.where(fit).withColumns({"falling": -F.col("score"), "nulls": F.col("doc_id").isNull().cast("long"),
                                             "id": F.coalesce("doc_id", F.lit(0).cast("long"))})
    ranks = ranked(falling, ["falling", "nulls", "id"]).withColumn("rank", F.when(F.col("place") < drawn, F.col("place") + 1))
    rest = scored.where(~fit).withColumn("rank", F.lit(None).cast("long"))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return ranks.select(columns).unionByName(rest.select(columns))

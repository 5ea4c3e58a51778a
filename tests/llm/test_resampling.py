import hashlib
import math
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tripscope.llm.radix import ranked
from tripscope.llm.resampling import crc32_of_spans, resample
from tripscope.llm.words import SPLIT_AT_SYMBOLS, Words, word_slices


def features(text, max_run):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000
                        for n in range(1, max_run + 1) for i in range(len(words) - n + 1)]


def by_hand(texts, target, percent, max_run=1):
    """The same draw in plain Python: doc_id to n_features, weight, score and rank."""
    found = {i: features(t, max_run) for i, t in texts}
    s, t = np.zeros(10_000, int), np.zeros(10_000, int)
    for _, buckets in found.values():
        np.add.at(s, buckets, 1)
    for text in target:
        np.add.at(t, features(text, max_run)[1], 1)
    n, m = int(s.sum()) + 10_000, int(t.sum()) + 10_000
    gain = [math.floor(1000 * math.log((int(b) + 1) * n / ((int(a) + 1) * m))) for a, b in zip(s, t)]
    rows = {}
    for i, (_, buckets) in found.items():
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in buckets)
        rows[i] = [len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    fit = sorted((-rows[i][2], i) for i, (words, _) in found.items() if words >= 20)
    for rank, (_, i) in enumerate(fit[:len(fit) * percent // 100], 1):
        rows[i][3] = rank
    return {i: tuple(r) for i, r in rows.items()}


@pytest.mark.parametrize("max_run", [1, 2])
def test_equals_plain_python(spark, smoke, documents, max_run):
    target = spark.read.parquet(f"{smoke}/benchmark.parquet")
    got = {r[0]: tuple(r)[1:] for r in resample(documents, target, max_run=max_run).collect()}
    texts = [(r["doc_id"], r["text"]) for r in documents.collect()]
    assert got == by_hand(texts, [r["text"] for r in target.collect()], 10, max_run)
    assert sum(r[3] is not None for r in got.values()) >= 10


def test_odd_rows(spark, docs_of):
    long_text = "Wörter und x-1 " * 200_000
    texts = [(1, None), (2, ""), (3, "..."), (4, "a " * 20), (5, long_text), (-6, "B " * 30), (7, "w" * 5000 + " x" * 19)]
    target = docs_of([(1, "a b"), (2, None)])
    got = {r[0]: tuple(r)[1:] for r in resample(docs_of(texts), target, percent=50).collect()}
    assert got == by_hand(texts, ["a b", None], 50)
    twice = resample(docs_of([(4, "a " * 20), (4, "a " * 20), (None, "a " * 20)]), target, percent=100).collect()
    assert sorted(r["rank"] for r in twice) == [1, 2, 3]
    assert resample(docs_of([]), docs_of([])).count() == 0


def test_ranks_follow_all_keys(spark):
    draw = np.random.default_rng(3)
    rows = [(int(a), int(b)) for a, b in zip(draw.integers(-3, 3, 5000) * 10**15, draw.integers(-2**40, 2**40, 5000))]
    got = ranked(spark.createDataFrame(rows, "a long, b long").repartition(5), ["a", "b"]).orderBy("place").collect()
    assert [r["place"] for r in got] == list(range(5000)) and [(r["a"], r["b"]) for r in got] == sorted(rows)
    same = ranked(spark.range(50).select(F.lit(1).cast("long").alias("a")), ["a"]).collect()
    assert sorted(r["place"] for r in same) == list(range(50))


def test_checksums_and_slices():
    data = np.frombuffer(bytes(range(256)) * 2, np.uint8)
    starts, sizes = np.asarray([0, 5, 9, 100]), np.asarray([0, 3, 200, 64])
    assert crc32_of_spans(data, starts, sizes).tolist() == [zlib.crc32(data[s:s + n].tobytes()) for s, n in zip(starts, sizes)]
    text = "ab cd, efg  h " * 100
    slices = list(word_slices(pa.array([text]), SPLIT_AT_SYMBOLS, 2, 50))
    assert sum(int((Words(d, o, SPLIT_AT_SYMBOLS).starts < own).sum()) for _, _, d, o, own in slices) == 400
    assert all(len(d) < 140 for _, _, d, _, _ in slices)

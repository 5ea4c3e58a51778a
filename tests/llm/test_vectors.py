import numpy as np

from tripscope.llm import vectors
from tripscope.llm.vectors import _Best, search_blocks, top_k

SCHEMA = "vec_id long, embedding array<float>, label int"


def by_hand(rows, queries, k):
    """Best vectors of each query over all pairs, in plain Python."""
    whole = {i: [int(np.floor(1024 * float(np.float32(x)))) for x in v] for i, v in rows
             if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    found = set()
    for q in set(queries) & set(whole):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        found |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return found


def test_equals_all_pairs(spark, smoke):
    table = spark.read.parquet(f"{smoke}/embeddings.parquet")
    rows = [(r["vec_id"], r["embedding"]) for r in table.collect()]
    got = top_k(table, table.where("vec_id % 10 = 0")).collect()
    assert {tuple(r) for r in got} == by_hand(rows, [i for i, _ in rows if i % 10 == 0], 10) and len(got) > 10


def test_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(vectors, "QUERY_BYTES", 16)
    nan, inf = float("nan"), float("inf")
    rows = [(0, [0.5, -0.25]), (1, None), (2, [nan, 1.0]), (3, [None, 1.0]), (4, [inf, 0.0]), (5, [1.0]), (6, []), (-7, [0.5, 0.5]),
            (8, [0.5, 0.5]), (9, [0.5, 0.5]), (10, [-3.0, 70000.0]), (11, [0.0001, -0.0001])]
    table = spark.createDataFrame([(i, v, 0) for i, v in rows], SCHEMA).repartition(3)
    got = top_k(table, table.where("vec_id in (0, 1, 2, 8)"), 3).collect()
    assert {tuple(r) for r in got} == by_hand(rows, [0, 1, 2, 8], 3) and len(got) == 6
    assert top_k(table.limit(0), table.limit(0)).count() == 0


def test_bounds_spare_blocks_of_grouped_vectors():
    draw = np.random.default_rng(5)
    groups = np.repeat(1000 * np.eye(32, dtype=np.int64), 64, axis=0) + draw.integers(-20, 20, (2048, 32))
    queries, own = groups[::64], np.arange(0, 2048, 64)
    best = _Best(np.full(32, -(1 << 63)), 10)
    scored = search_blocks(best, own, queries, np.arange(2048), groups)
    assert scored < 3 * 32
    scores = queries @ groups.T
    for q in range(32):
        order = sorted((-int(s), i) for i, s in enumerate(scores[q]) if i != own[q])[:10]
        assert [(-s, i) for s, i in order] == [(int(s), int(i)) for r, s, i in best.rows.T if r == q]

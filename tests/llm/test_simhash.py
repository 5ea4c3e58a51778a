import numpy as np
import xxhash

from tripscope.llm.simhash import bucket_links, near_copies


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints):
    """Least id reachable over fingerprints at most 4 bits apart, by brute force."""
    least = dict.fromkeys(prints)
    for i in sorted(prints):
        if least[i] is None:
            reach = [i]
            while reach:
                a = reach.pop()
                least[a] = i
                reach += [b for b in prints if least[b] is None and (prints[a] ^ prints[b]).bit_count() <= 4 and b not in reach]
    return least


def test_matches_brute_force(documents):
    texts = {r["doc_id"]: r["text"] for r in documents.collect()}
    prints = {i: fingerprint(t) for i, t in texts.items()}
    least = groups(prints)
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in near_copies(documents).collect()}
    assert found == {i: (f"{prints[i]:016x}", least[i]) for i in texts}
    assert len(set(least.values())) < len(least)


def test_odd_rows(docs_of):
    long_text = "word " * 30_000
    docs = docs_of([(1, None), (2, ""), (3, " \n"), (4, "One"), (5, "one"), (5, "one"), (None, "x"), (6, long_text)])
    found = sorted((r["doc_id"], r["fingerprint"], r["component_id"]) for r in near_copies(docs).collect())
    zero = "0" * 16
    assert found[:3] == [(1, zero, 1), (2, zero, 1), (3, zero, 1)]
    assert [(i, c) for i, _, c in found[3:]] == [(4, 4), (5, 4), (5, 4), (6, 6)]
    assert near_copies(docs_of([])).count() == 0


def test_bit_sliced_links_join_all_close_values():
    draw = np.random.default_rng(1)
    values = draw.integers(0, 1 << 63, 300).astype(np.uint64)
    for i in range(1, 300, 3):
        values[i] = values[i - 1] ^ np.uint64(sum(1 << int(b) for b in draw.choice(64, draw.integers(0, 7), replace=False)))
    buckets = np.sort(draw.integers(0, 12, 300))
    rows, leaders = bucket_links(buckets, values, 4)
    got = dict(zip(rows.tolist(), leaders.tolist(), strict=True))
    for k in np.unique(buckets):
        own = np.flatnonzero(buckets == k).tolist()
        least = groups({i: int(values[i]) for i in own})
        assert {i: got.get(i, i) for i in own} == least

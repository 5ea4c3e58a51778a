"""Near copies by SimHash: documents whose 64-bit fingerprints differ in few bits.

Fingerprints are candidates when they agree in two of six bit groups: four
differing bits touch four groups at most, so two groups always agree. Within
each bucket of agreeing fingerprints the distances of all pairs are counted
bit-sliced: bit ``b`` of 64 pairs lies in one machine word, and carry-save
counters add up the differing bits of 64 pairs at a time. Words in which all
pairs are already beyond the radius are abandoned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.llm.components import connected_components
from tripscope.llm.words import LOWER, Words, text_slices
from tripscope.session import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BUCKET_ROWS = 8192


def fingerprints(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> pa.Array:
    """The SimHash of each text over XXH64 hashes of its lower-cased word shingles."""
    import xxhash

    digest, out = xxhash.xxh64_intdigest, []
    for _, _, data, offsets in text_slices(texts):
        words = Words(data, offsets, fold=LOWER)
        # One blank between words makes each shingle a plain slice of the text.
        sizes = words.ends - words.starts + 1
        at = np.concatenate([[0], np.cumsum(sizes)])
        keep = np.zeros(len(data) + 1, np.int8)
        np.add.at(keep, words.starts, 1)
        np.add.at(keep, words.ends, -1)
        inside = np.cumsum(keep[:-1], dtype=np.int8).astype(bool)
        joined = np.full(at[-1], 32, np.uint8)
        place = np.ones(at[-1], bool)
        place[at[1:] - 1] = False
        joined[place] = words.data[inside]
        text = memoryview(joined.tobytes())
        n = np.maximum(words.counts - shingle_words + 1, np.minimum(words.counts, 1))
        row = np.repeat(np.arange(words.rows), n)
        first = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + words.first[:-1][row]
        last = np.minimum(first + shingle_words, words.first[1:][row])
        hashes = np.fromiter(
            (digest(text[s:e], 42) for s, e in zip(at[first].tolist(), (at[last] - 1).tolist(), strict=True)),
            np.uint64, len(first))
        out.append(_majority(hashes, n))
    values = np.concatenate(out) if out else np.zeros(0, np.uint64)
    return pa.array(values.view(np.int64))


def _majority(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per row, the bits set in more than half of its hashes."""
    ends = np.cumsum(counts)
    result = np.zeros(len(counts), np.uint64)
    for b in range(64):
        bit = ((hashes >> np.uint64(b)) & np.uint64(1)).astype(np.int32)
        sums = np.concatenate([[0], np.cumsum(bit)])
        ones = sums[ends] - sums[ends - counts]
        result |= (2 * ones > counts).astype(np.uint64) << np.uint64(b)
    return result


def _lanes(bits: np.ndarray) -> np.ndarray:
    """Pack booleans into 64-bit words, one lane each."""
    padded = np.zeros(-(-len(bits) // 64) * 64, np.uint8)
    padded[:len(bits)] = bits
    return np.packbits(padded, bitorder="little").view(np.uint64)


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Row ``b`` holds bit ``b`` of all values, packed 64 values a word."""
    return np.stack([_lanes((values >> np.uint64(b)) & np.uint64(1)) for b in range(64)])


def close_pairs(planes: np.ndarray, valid: np.ndarray, by: int, radius: int) -> np.ndarray:
    """Lanes ``i`` whose value differs from that of lane ``i + by`` in ``radius`` bits at most.

    ``valid`` masks the lanes to compare. Counters are stored as bit planes too.
    """
    live = np.flatnonzero(valid)
    over = ~valid[live]
    width = (radius + 1).bit_length()
    counts = [np.zeros(len(live), np.uint64) for _ in range(width)]
    skip, bits = divmod(by, 64)
    last = planes.shape[1] - 1
    for b in range(64):
        plane = planes[b]
        other = plane[np.minimum(live + skip, last)] >> np.uint64(bits)
        if bits:
            other |= plane[np.minimum(live + skip + 1, last)] << np.uint64(64 - bits)
        carry = plane[live] ^ other
        for k in range(width):
            counts[k], carry = counts[k] ^ carry, counts[k] & carry
        over |= carry
        if b % 8 == 7:
            more, equal = np.zeros_like(over), np.full_like(over, ~np.uint64(0))
            for k in reversed(range(width)):
                if radius >> k & 1:
                    equal &= counts[k]
                else:
                    more |= equal & counts[k]
                    equal &= ~counts[k]
            over |= more
            going = over != ~np.uint64(0)
            if not going.all():
                live, over = live[going], over[going]
                counts = [c[going] for c in counts]
                if not len(live):
                    return live
    hits = np.unpackbits((~over).view(np.uint8), bitorder="little").reshape(-1, 64)
    word, lane = np.nonzero(hits)
    return live[word] * 64 + lane


def _join(leader: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups of each pair of rows; the lowest row of a group leads it."""
    a, b = leader[a], leader[b]
    apart = a != b
    if not apart.any():
        return leader
    parent = leader.tolist()
    for x, y in zip(a[apart].tolist(), b[apart].tolist(), strict=True):
        while parent[x] != x:
            x = parent[x]
        while parent[y] != y:
            y = parent[y]
        parent[max(x, y)] = min(x, y)
    leader = np.asarray(parent)
    while (leader[leader] != leader).any():
        leader = leader[leader]
    return leader


def bucket_links(buckets: np.ndarray, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all close values within each bucket; rows come sorted by bucket.

    Returns each row that is close to an earlier one, and the row that leads its group.
    """
    n = len(values)
    leader = np.arange(n)
    if n < 2:
        return leader[:0], leader[:0]
    planes = bit_planes(values)
    starts = np.flatnonzero(np.concatenate([[True], buckets[1:] != buckets[:-1]]))
    left = np.repeat(np.append(starts[1:], n), np.diff(np.append(starts, n))) - np.arange(n)
    for by in range(1, int(left.max())):
        a = close_pairs(planes, _lanes(left > by), by, radius)
        leader = _join(leader, a, a + by)
    rows = np.flatnonzero(leader != np.arange(n))
    return rows, leader[rows]


def _link_batches(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links of a partition sorted by bucket; a bucket may span batches."""
    schema = pa.schema([("src", pa.int64()), ("dst", pa.int64())])

    def links(table: pa.Table) -> pa.RecordBatch:
        key = np.stack([table[c].to_numpy() for c in ("table", "key", "part")])
        new = np.concatenate([[False], (key[:, 1:] != key[:, :-1]).any(axis=0)])
        bucket = np.cumsum(new)
        size = np.bincount(bucket)
        many = size[bucket] > 1
        node = table["node"].to_numpy()[many]
        rows, leaders = bucket_links(bucket[many], table["fp"].to_numpy()[many].view(np.uint64), radius)
        return pa.record_batch([pa.array(node[rows]), pa.array(node[leaders])], schema=schema)

    rest: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        rest = table if rest is None else pa.concat_tables([rest, table])
        last = [rest[c][-1].as_py() for c in ("table", "key", "part")]
        same = np.ones(rest.num_rows, bool)
        for c, v in zip(("table", "key", "part"), last, strict=True):
            same &= rest[c].to_numpy() == v
        whole = int(np.flatnonzero(same)[0])
        if whole:
            yield links(rest.slice(0, whole))
            rest = rest.slice(whole)
    if rest is not None:
        yield links(rest)


def near_links(nodes: DataFrame, max_distance: int = MAX_DISTANCE, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links ``src, dst`` that connect all nodes at ``max_distance`` bits or fewer.

    ``nodes``: ``node`` and ``fp``, each fingerprint once. The 64 bits fall into
    ``max_distance + 2`` groups, of which two always agree. A bucket of more
    than ``bucket_rows`` is cut into parts, and every two parts meet in a task.
    """
    groups = max_distance + 2
    cuts = [round(64 * i / groups) for i in range(groups + 1)]
    masks = [(1 << cuts[i + 1]) - (1 << cuts[i]) for i in range(groups)]
    signed = [m - (1 << 64) if m >> 63 else m for m in (a | b for a, b in combinations(masks, 2))]
    keys = F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in signed])
    keyed = nodes.select("node", "fp", F.posexplode(keys).alias("table", "key"))
    large = (keyed.groupBy("table", "key").count().where(F.col("count") > bucket_rows)
             .withColumn("parts", F.ceil(F.col("count") / (bucket_rows // 2))).drop("count"))
    own = F.pmod(F.xxhash64("fp", F.lit(7)), F.col("parts"))
    dealt = (keyed.join(large, ["table", "key"], "left")
             .withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .where((F.col("parts") == 1) | (F.col("own") != F.col("other")))
             .withColumn("part", F.least("own", "other") * F.col("parts") + F.greatest("own", "other")))
    tasks = dealt.select("table", "key", "part", "node", "fp").repartition("table", "key", "part") \
        .sortWithinPartitions("table", "key", "part", "node")
    return tasks.mapInArrow(lambda batches: _link_batches(batches, max_distance), "src long, dst long")


def near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` (hex) and ``component_id`` of every document.

    Documents are linked at ``max_distance`` or fewer differing bits, and
    ``component_id`` is the smallest ``doc_id`` reachable over links. Null and
    empty texts have fingerprint zero and are linked like any other; rows
    without a ``doc_id`` are left out, repeated rows come back as often as given.
    """
    spark = docs.sparkSession
    fingerprint = F.arrow_udf(lambda t: fingerprints(t, shingle_words), "long")
    prints = materialize(docs.where(F.col("doc_id").isNotNull())
                         .select(F.col("doc_id").cast("long").alias("doc_id"), fingerprint("text").alias("fp")),
                         "fingerprints")
    nodes = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("node")), "fingerprint-nodes")
    found = connected_components(spark, near_links(nodes, max_distance))
    labels = nodes.join(found, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return prints.join(labels, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")

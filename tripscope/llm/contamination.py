"""Find benchmark items in training documents, edited copies included.

Where a document holds a seed, a pair of neighbouring words of an item, the
words around it are aligned with the item by Smith-Waterman: the best local
alignment with gaps and replaced words, as a share of the item's length.

Not every pair has to be a seed. Each error ends at most one run of matched
words, so an alignment of score ``s`` keeps ``s - 1`` or more of the item's
``n - 1`` pairs. Any ``n - s + 1`` of them therefore include a kept one, and the
rarest in the corpus are taken. No alignment that scores enough is missed.

Short items must stand in a document word for word, as a few of their words in
order mean nothing. In scripts without spaces each character is a word.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripscope.llm.words import LOWER, SPLIT_AT_SYMBOLS, Words, mix, text_slices
from tripscope.session import materialize

SEED_WORDS = 2
#: Share of an item's words that must be found in order, after penalties.
MIN_SCORE = 0.5
#: Items of fewer words are found only whole; a character that is a word counts half.
MIN_EDITED_WORDS = 8
FILTER_BITS = 26

LETTER, SYMBOL, ALONE = 0, 1, 2
#: Thai and Lao, Burmese, Khmer, Tai scripts, Han and kana with their extensions.
UNSPACED = ((0x0E01, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x1950, 0x19DF), (0x1A20, 0x1AAF), (0x2E80, 0x2FDF),
            (0x3005, 0x3007), (0x3041, 0x30FF), (0x31F0, 0x31FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xA9E0, 0xA9FF),
            (0xAA60, 0xAADF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x1B000, 0x1B16F), (0x20000, 0x3FFFF))


def _kinds() -> np.ndarray:
    """For each code point: part of a word, between words, or a word of its own."""
    kinds = np.zeros(0x40001, np.uint8)
    for first, last in UNSPACED:
        kinds[first:last + 1] = ALONE
    kinds[[c for c in range(0x80, 0x20000) if unicodedata.category(chr(c))[0] in "PSZ"]] = SYMBOL
    return kinds


#: Made once where the job starts; it goes to the executors with the functions that use it.
KINDS = _kinds()


def _characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, size in bytes and kind of each character outside ASCII."""
    at = np.flatnonzero(data >= 0xC0)
    lead = data[at].astype(np.int64)
    size = 2 + (lead >= 0xE0) + (lead >= 0xF0)
    code = lead & (0x7F >> size)
    for k in range(1, 4):
        more = data[np.minimum(at + k, len(data) - 1)] & 0x3F
        code = np.where(k < size, code << 6 | more, code)
    return at, size, KINDS[np.minimum(code, 0x40000)]


def _words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Runs of letters and digits, and single characters of scripts without spaces."""
    at, size, kind = _characters(data)
    if kind.any():
        data = data.copy()
        for k in range(4):
            data[np.minimum(at + k, len(data) - 1)[(kind == SYMBOL) & (k < size)]] = 32
        alone = kind == ALONE
        # A blank before and after the character, within its text.
        blanks = np.sort(np.concatenate([at[alone], np.minimum(at[alone] + size[alone], len(data))]))
        data, offsets = np.insert(data, blanks, 32), offsets + np.searchsorted(blanks, offsets)
    return Words(data, offsets, SPLIT_AT_SYMBOLS, LOWER)


def _seeds(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of all word pairs; a text of one or two words has one hash, which no longer text has."""
    at, grams = words.grams(SEED_WORDS)
    longer = words.counts[words.row[at]] > SEED_WORDS
    tiny = np.flatnonzero((words.counts > 0) & (words.counts <= SEED_WORDS))
    first, end = words.first[tiny], words.first[tiny + 1]
    whole = mix(words.spans(first, end) + np.uint64(1))
    at, grams = np.concatenate([at[longer], first]), np.concatenate([grams[longer], whole])
    order = np.argsort(at, kind="stable")
    return at[order], grams[order]


def alignment(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Best local alignment of two word sequences: score, first word and end in ``words``.

    A match counts 1; a replaced, missing or added word costs 1.
    """
    n = len(words)
    step = np.arange(n + 1)
    best, score, begin = (0, 0, 0), np.zeros(n + 1, np.int64), step.copy()
    for w in item:
        same = np.where(words == w, 1, -1)
        diagonal, above = score[:-1] + same, score[1:] - 1
        value, start = np.zeros(n + 1, np.int64), step.copy()
        value[1:] = np.maximum(diagonal, above)
        start[1:] = np.where(diagonal >= above, begin[:-1], begin[1:])
        start = np.where(value > 0, start, step)
        value = np.maximum(value, 0)
        # Added words: a score reaches everything to its right, one less a word.
        lifted = value + step
        top = np.maximum.accumulate(lifted)
        source = np.maximum.accumulate(np.where(lifted == top, step, 0))
        score, begin = top - step, start[source]
        at = int(np.argmax(score))
        if score[at] > best[0]:
            best = (int(score[at]), int(begin[at]), at)
    return best


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``item_id``, all word hashes and the seed hashes of each item, and whether it is found only whole."""
    for batch in batches:
        for begin, end, data, offsets in text_slices(batch["text"]):
            words = _words(data, offsets)
            at, grams = _seeds(words)
            place, _, kind = _characters(data)
            alone = np.bincount(np.searchsorted(offsets, place[kind == ALONE], side="right") - 1, minlength=words.rows)
            lists = lambda ends, values: pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values.view(np.int64)))
            yield pa.record_batch([
                batch["item_id"].slice(begin, end - begin), lists(words.first, words.hashes),
                lists(np.searchsorted(words.row[at], np.arange(words.rows + 1)), grams),
                pa.array(words.counts - alone / 2 < MIN_EDITED_WORDS)], names=["item_id", "words", "grams", "whole"])


def _places(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two bits of the filter for each hash."""
    return grams >> np.uint64(64 - FILTER_BITS), grams & np.uint64((1 << FILTER_BITS) - 1)


def _filter(seeds: DataFrame) -> np.ndarray:
    """A Bloom filter of ``2**FILTER_BITS`` bits, whatever the number of seeds; it has no false negatives."""
    gram = F.col("gram")
    places = F.array(F.shiftrightunsigned(gram, 64 - FILTER_BITS), gram.bitwiseAND(F.lit((1 << FILTER_BITS) - 1)))
    cells = (seeds.select(F.explode(places).alias("p")).groupBy(F.shiftright("p", 5).alias("cell"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(p & 31 as int))")).alias("bits")).toArrow())
    bits = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    bits[cells["cell"].to_numpy()] = cells["bits"].to_numpy().astype(np.uint32)
    return bits


def _maybe(bits: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Places of the hashes that may be seeds."""
    hit = np.arange(len(grams))
    for place in _places(grams):
        p = place[hit]
        hit = hit[(bits[p >> np.uint64(5)] >> (p & np.uint64(31)).astype(np.uint32)) & np.uint32(1) > 0]
    return hit


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id``, ``item_id``, ``score``, ``first_word``, ``n_words``.

    One row per document and item, for its best alignment of ``min_score`` or
    more. Words are runs of letters and digits, lower-cased in A-Z, and single
    characters of scripts without spaces. Items of fewer than
    ``MIN_EDITED_WORDS`` words match only word for word, and those of one or two
    words only a document that holds nothing else. Texts without words match nothing.
    """
    spark = docs.sparkSession
    items = (benchmark.where(F.col("item_id").isNotNull()).select("item_id", "text")
             .mapInArrow(_grams, f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, words array<long>, grams array<long>, whole boolean"))
    items = materialize(
        items.where(F.size("words") > 0).withColumn("least", F.when(F.col("whole"), F.greatest(F.lit(1.0), F.lit(float(min_score)))).otherwise(min_score))
        .withColumn("row", F.monotonically_increasing_id()), "benchmark-items")
    longest = items.agg(F.coalesce(F.max(F.size("words")), F.lit(0))).first()[0]
    # Matched and added words together: each added word costs one, and a match gains one.
    reach = math.ceil(longest * max(2 - min_score, 1))
    points = F.ceil(F.col("least") * F.size("words") - F.lit(1e-9))
    grams = items.select("row", (F.size("words") - points + 1).alias("enough"), F.explode("grams").alias("gram"))
    texts = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    every = spark.sparkContext.broadcast(_filter(grams))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch["text"]):
                found = _seeds(_words(data, offsets))[1]
                gram, n = np.unique(found[_maybe(every.value, found)], return_counts=True)
                yield pa.record_batch([pa.array(gram.view(np.int64)), pa.array(n)], names=["gram", "n"])

    counts = texts.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    rarest = Window.partitionBy("row").orderBy(F.coalesce("n", F.lit(0)), "gram")
    seeds = materialize(
        grams.join(counts, "gram", "left").withColumn("place", F.row_number().over(rarest))
        .where("place <= enough and n > 0").select("row", "gram").distinct(), "seeds")
    chosen = spark.sparkContext.broadcast(_filter(seeds))

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Stretches of text around possible seeds, as far to either side as an alignment may go."""
        for batch in batches:
            for begin, _, data, offsets in text_slices(batch["text"]):
                words = _words(data, offsets)
                at, found = _seeds(words)
                hit = _maybe(chosen.value, found)
                at, found = at[hit], found[hit]
                row = words.row[at]
                new = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (at[1:] - at[:-1] > reach)])) if len(at) else at
                ends = np.append(new, len(at))
                for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True):
                    r = row[a]
                    first, end = max(words.first[r], at[a] - reach), min(words.first[r + 1], at[b - 1] + SEED_WORDS + reach)
                    yield pa.record_batch([
                        batch["doc_id"].slice(begin + r, 1), pa.array([first - words.first[r]], pa.int64()),
                        pa.array([words.hashes[first:end].view(np.int64)], pa.list_(pa.int64())),
                        pa.array([np.unique(found[a:b]).view(np.int64)], pa.list_(pa.int64()))], names=["doc_id", "start", "words", "grams"])

    places = materialize(texts.mapInArrow(surroundings, "doc_id long, start long, words array<long>, grams array<long>"), "seed-places")
    pairs = (places.select("doc_id", "start", F.explode("grams").alias("gram")).join(seeds, "gram")
             .select("doc_id", "start", "row").distinct())
    tasks = (pairs.join(places.select("doc_id", "start", "words"), ["doc_id", "start"])
             .join(items.select("row", "item_id", "least", F.col("words").alias("item")), "row"))

    def align(item: pa.Array, words: pa.Array) -> pa.Array:
        found = [alignment(a.values.to_numpy(), b.values.to_numpy()) for a, b in zip(item, words, strict=True)]
        return pa.array([{"score": s / len(a.values), "begin": b, "n": e - b} for (s, b, e), a in zip(found, item, strict=True)],
                        pa.struct([("score", pa.float64()), ("begin", pa.int64()), ("n", pa.int64())]))

    best = F.struct("a.score", (-F.col("start") - F.col("a.begin")).alias("place"), "a.n")
    return (tasks.select("doc_id", "item_id", "start", "least", F.arrow_udf(align, "score double, begin long, n long")("item", "words").alias("a"))
            .where(F.col("a.score") >= F.col("least")).groupBy("doc_id", "item_id").agg(F.max(best).alias("b"))
            .select("doc_id", "item_id", "b.score", (-F.col("b.place")).alias("first_word"), F.col("b.n").alias("n_words")))

"""Remove passages that repeat word for word across documents, by seed and extend.

Seeds are winnowed anchors: of the word 10-grams in any window of 50 words the
one with the least hash is an anchor, so equal windows choose equal anchors.
Each anchor stands for the run of windows that chose it. Documents meet on
equal anchors; a match is extended to both sides of the anchor as far as the
same words surround it in an earlier document, and the windows so matched form
the maximal repeats. Matches are kept per anchor and surrounding words, never
per pair of documents, so a passage in a third of all documents costs no more
than its own length in each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripscope.llm.words import Words, mix, text_slices
from tripscope.session import materialize

MIN_WORDS = 50
ANCHOR_WORDS = 10

_RUNS = "doc_id long, text_key int, seed long, run long, start int, n int"


def _least_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """For each window of ``width`` values, the place of its least value (the last one of equals)."""
    at, size = np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        a, b = at[:-step], at[step:]
        at = np.where(values[b] <= values[a], b, a)
        size += step
    return at


def anchor_runs(words: Words, min_words: int = MIN_WORDS, anchor_words: int = ANCHOR_WORDS) -> dict[str, np.ndarray]:
    """Runs of consecutive windows that share an anchor.

    ``seed``: hash of the anchor; ``run``: hash of all words of its windows and
    of where the anchor lies in them; ``word``: first word; ``n``: windows.
    """
    none = {k: np.zeros(0, np.int64) for k in ("row", "seed", "run", "word", "n")}
    if len(words) < min_words:
        return none
    ends = np.arange(len(words) - anchor_words + 1)
    grams = words.spans(ends, ends + anchor_words)
    anchor = _least_in_window(mix(grams), min_words - anchor_words + 1)
    start = np.arange(len(anchor))
    start = start[words.row[start] == words.row[start + min_words - 1]]
    if not len(start):
        return none
    anchor = anchor[start]
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (start[1:] != start[:-1] + 1)
                                         | (words.row[start[1:]] != words.row[start[:-1]])]))
    first, n = start[new], np.diff(np.append(new, len(start)))
    anchor = anchor[new]
    content = words.spans(first, first + n + min_words - 1)
    run = mix(content ^ mix((anchor - first + 1000 * n).astype(np.uint64)))
    return {"row": words.row[first], "seed": grams[anchor].view(np.int64), "run": run.view(np.int64),
            "word": first, "n": n}


def _find_runs(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, keys = batch["doc_id"].to_numpy(), batch["text_key"].to_numpy()
        for begin, _, data, offsets in text_slices(batch["text"]):
            words = Words(data, offsets)
            r = anchor_runs(words, min_words)
            yield pa.record_batch([
                pa.array(ids[begin + r["row"]]), pa.array(keys[begin + r["row"]]),
                pa.array(r["seed"]), pa.array(r["run"]),
                pa.array((r["word"] - words.first[r["row"]]).astype(np.int32)), pa.array(r["n"].astype(np.int32)),
            ], names=["doc_id", "text_key", "seed", "run", "start", "n"])


def _run_windows(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """The hash of each window of the runs listed with a text."""
    for batch in batches:
        lists = batch["runs"]
        fields = lists.flatten()
        seed, run, start, n = (fields.field(k).to_numpy() for k in ("seed", "run", "start", "n"))
        ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
        for begin, end, data, offsets in text_slices(batch["text"]):
            words = Words(data, offsets)
            own = slice(ends[begin], ends[end])
            row = np.repeat(np.arange(end - begin), np.diff(ends[begin:end + 1]))
            size = n[own]
            i = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            first = np.repeat(words.first[row] + start[own], size) + i
            yield pa.record_batch([
                pa.array(np.repeat(batch["doc_id"].to_numpy()[begin:end][row], size)),
                pa.array(np.repeat(seed[own], size)), pa.array(np.repeat(run[own], size)), pa.array(i.astype(np.int32)),
                pa.array(words.spans(first, first + min_words).view(np.int64)),
            ], names=["doc_id", "seed", "run", "i", "words"])


def _keyed(docs: DataFrame) -> DataFrame:
    """All columns as ``doc``, beside the keys of a text; ``text_key`` tells texts of a repeated id apart."""
    return docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.hash("text").alias("text_key"))


def repeated_spans(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Per text the words to remove: ``doc_id``, ``text_key``, ``spans`` of ``start`` and ``n`` windows.

    A window of ``min_words`` words is listed if the same words also start in a
    document with a smaller ``doc_id``.
    """
    texts = _keyed(docs).select("doc.text", "doc_id", "text_key").where(F.col("doc_id").isNotNull())
    runs = materialize(texts.mapInArrow(lambda b: _find_runs(b, min_words), _RUNS), "anchor-runs")

    # Equal runs are one row from here on, however many documents hold them.
    distinct = runs.groupBy("seed", "run").agg(
        F.min(F.struct("doc_id", "text_key", "start", "n")).alias("first"), F.max("doc_id").alias("last_doc"))
    seeds = distinct.groupBy("seed").agg(F.count("*").alias("runs"), F.min("first.doc_id").alias("a"),
                                         F.max("last_doc").alias("b")).where("a < b")
    shared = materialize(distinct.drop("last_doc").join(seeds.select("seed", "runs"), "seed"), "shared-runs")
    alone = shared.where("runs = 1").select(
        "seed", "run", F.array(F.struct(F.lit(0).alias("i"), F.col("first.doc_id").alias("doc"))).alias("firsts"))

    # An anchor with several surroundings: extend it over each distinct one, window by window.
    several = shared.where("runs > 1").select("seed", "run", "first.*")
    listed = several.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("seed", "run", "start", "n")).alias("runs"))
    windows = materialize(
        texts.join(listed, ["doc_id", "text_key"]).select("doc_id", "text", "runs")
        .mapInArrow(lambda b: _run_windows(b, min_words), "doc_id long, seed long, run long, i int, words long"),
        "run-windows")
    earliest = windows.groupBy("seed", "words").agg(F.min("doc_id").alias("doc"))
    extended = (windows.join(earliest, ["seed", "words"]).groupBy("seed", "run")
                .agg(F.collect_list(F.struct("i", "doc")).alias("firsts")))

    found = runs.join(alone.withColumn("whole", F.lit(True)).unionByName(extended.withColumn("whole", F.lit(False))),
                      ["seed", "run"])
    hits = F.filter("firsts", lambda x: x["doc"] < F.col("doc_id"))
    spans = F.when(F.col("whole"), F.transform(hits, lambda x: F.struct(F.col("start").alias("start"), F.col("n").alias("n")))) \
        .otherwise(F.transform(hits, lambda x: F.struct((F.col("start") + x["i"]).alias("start"), F.lit(1).alias("n"))))
    return (found.select("doc_id", "text_key", spans.alias("spans")).where(F.size("spans") > 0)
            .groupBy("doc_id", "text_key").agg(F.flatten(F.collect_list("spans")).alias("spans")))


def _kept_texts(text: pa.Array, spans: pa.Array, min_words: int) -> pa.StructArray:
    """Each text without the words of its listed windows."""
    lengths = spans.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(lengths)])
    fields = spans.flatten()
    start, n = fields.field("start").to_numpy(), fields.field("n").to_numpy()
    kept, counts, removed = [], [], []
    for begin, end, data, offsets in text_slices(text):
        words = Words(data, offsets)
        counts.append(words.counts)
        row = np.repeat(np.arange(end - begin), lengths[begin:end])
        first = words.first[row] + start[ends[begin]:ends[end]]
        edge = np.zeros(len(words) + 1, np.int64)
        np.add.at(edge, first, 1)
        np.add.at(edge, first + n[ends[begin]:ends[end]] + min_words - 1, -1)
        gone = np.cumsum(edge[:-1]) > 0
        removed.append(words.row_sums(gone.astype(np.int64)))
        raw = data.tobytes()
        for i, cut in enumerate(removed[-1].tolist()):
            if not cut:
                kept.append(raw[offsets[i]:offsets[i + 1]])
                continue
            # Each kept word brings the white space before it, so line breaks stay.
            a, b = words.first[i], words.first[i + 1]
            stay = ~gone[a:b]
            runs = np.flatnonzero(np.diff(np.concatenate([[0], stay.astype(np.int8), [0]])))
            kept.append(b"".join(
                raw[(words.ends[a + s - 1] if s else offsets[i]):words.ends[a + e - 1]]
                for s, e in zip(runs[::2].tolist(), runs[1::2].tolist(), strict=True)).strip(b" "))
    join = lambda x: np.concatenate(x) if x else np.zeros(0, np.int64)
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(join(counts), pa.int64()), pa.array(join(removed), pa.int64())],
        names=["text", "n_words", "n_removed"])


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; adds the column ``repeats``.

    A word goes if it lies in a window of ``min_words`` consecutive words that
    also start in a document with a smaller ``doc_id``; the first document
    keeps the passage. Words are split at ASCII white space and compared as
    they are. ``repeats`` holds ``n_words`` and ``n_removed``. Null texts become
    empty; rows without a ``doc_id`` are kept unchanged and no one's repeats.
    """
    cut = F.arrow_udf(lambda t, s: _kept_texts(t, s, min_words), "text string, n_words long, n_removed long")
    joined = (_keyed(docs).join(repeated_spans(docs, min_words), ["doc_id", "text_key"], "left")
              .withColumn("cut", cut("doc.text", "spans")))
    return joined.select(
        *[F.col("cut.text").alias(c) if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns if c != "repeats"],
        F.struct("cut.n_words", "cut.n_removed").alias("repeats"))


def words_digest(texts: pa.Array) -> pa.Array:
    """SHA-256 of each text's words joined by one blank."""
    return pa.array([hashlib.sha256(b" ".join((t or b"").split())).hexdigest()
                     for t in texts.cast(pa.binary()).to_pylist()], pa.string())

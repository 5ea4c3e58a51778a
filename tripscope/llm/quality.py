"""Quality classifier: a generalised additive model with pairwise interactions.

Each text is described by a few shape features. The model is a sum of lookup
tables, one per feature and a few per pair of features, learned by cyclic
boosting: in every round each feature in turn gets a shallow tree fitted to what
the others have not explained, added into its table with a small step. A score
is then an intercept plus one table entry per feature and pair.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.llm.samples import labelled_sample
from tripscope.llm.words import Words, text_slices

MAX_TRAINING_ROWS = 20_000

#: Byte classes counted per text, each as a share of all its bytes.
BYTE_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "marks": b"#*$%&<>{}[]\\^~_=+@/",
    "bars": b"|",
    "shouts": b"!?",
    "stops": b".,;:",
    "lines": b"\n",
}
FEATURES = ["words", "word_length", "distinct_words", "distinct_triples", "same_as_last", *BYTE_CLASSES]


def _distinct(words: Words, row: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Number of different values in each row."""
    marked = (values & ~np.uint64(0xFFFFF)) ^ (row.astype(np.uint64) & np.uint64(0xFFFFF))
    order = np.sort(marked)
    unique = order[np.concatenate([[True], order[1:] != order[:-1]])] if len(order) else order
    return np.bincount((unique & np.uint64(0xFFFFF)).astype(np.int64), minlength=words.rows)


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text; null and empty texts give zeros."""
    out = [np.zeros((0, len(FEATURES)))]
    for _, _, data, offsets in text_slices(texts):
        words = Words(data, offsets)
        size, n = np.maximum(np.diff(offsets), 1), np.maximum(words.counts, 1)
        hashes = words.hashes
        at, triples = words.grams(3)
        same = np.zeros(len(words), np.int64)
        same[1:] = (hashes[1:] == hashes[:-1]) & (words.row[1:] == words.row[:-1])
        columns = [np.log1p(words.counts), words.row_sums(words.ends - words.starts) / n,
                   _distinct(words, words.row, hashes) / n,
                   _distinct(words, words.row[at], triples) / np.maximum(words.counts - 2, 1),
                   words.row_sums(same) / n]
        for members in BYTE_CLASSES.values():
            hit = np.isin(np.arange(256), np.frombuffer(members, np.uint8))[data]
            sums = np.concatenate([[0], np.cumsum(hit, dtype=np.int64)])
            columns.append((sums[offsets[1:]] - sums[offsets[:-1]]) / size)
        out.append(np.stack(columns, axis=1))
    return np.concatenate(out)


@dataclass
class AdditiveModel:
    """``intercept + sum(table[bin])`` over features and feature pairs, as log-odds."""

    intercept: float
    cuts: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_tables: list[np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        bins = [np.searchsorted(c, x[:, i], side="right") for i, c in enumerate(self.cuts)]
        total = np.full(len(x), self.intercept)
        for b, t in zip(bins, self.tables, strict=True):
            total += t[b]
        for (i, j), t in zip(self.pairs, self.pair_tables, strict=True):
            total += t[bins[i], bins[j]]
        return 1 / (1 + np.exp(-total))


def _gain(g: np.ndarray, h: np.ndarray, ridge: float) -> np.ndarray:
    return g * g / (h + ridge)


def _tree(g: np.ndarray, h: np.ndarray, ridge: float) -> np.ndarray:
    """The best tree of up to three leaves over ordered bins, as a value per bin."""
    gs, hs = np.concatenate([[0], np.cumsum(g)]), np.concatenate([[0], np.cumsum(h)])
    a, b = np.triu_indices(len(g) + 1)
    gain = (_gain(gs[a], hs[a], ridge) + _gain(gs[b] - gs[a], hs[b] - hs[a], ridge)
            + _gain(gs[-1] - gs[b], hs[-1] - hs[b], ridge))
    best = np.argmax(gain)
    value = np.empty(len(g))
    for s, e in ((0, a[best]), (a[best], b[best]), (b[best], len(g))):
        value[s:e] = (gs[e] - gs[s]) / (hs[e] - hs[s] + ridge)
    return value


def _cross_tree(g: np.ndarray, h: np.ndarray, ridge: float) -> tuple[float, np.ndarray]:
    """The best single cut of each of two features, giving four leaves: its gain and a value per cell."""
    gs, hs = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (g, h))

    def four(s: np.ndarray) -> list[np.ndarray]:
        top, left = s[:, -1:], s[-1:, :]
        return [s, top - s, left - s, s[-1, -1] - top - left + s]

    parts = list(zip(four(gs), four(hs), strict=True))
    gain = sum(_gain(x, y, ridge) for x, y in parts)
    i, j = np.unravel_index(np.argmax(gain), gain.shape)
    value = np.empty_like(g)
    for (rows, columns), (x, y) in zip(((slice(0, i), slice(0, j)), (slice(0, i), slice(j, None)),
                                        (slice(i, None), slice(0, j)), (slice(i, None), slice(j, None))), parts, strict=True):
        value[rows, columns] = x[i, j] / (y[i, j] + ridge)
    return float(gain[i, j]), value


def fit_additive_model(x: np.ndarray, y: np.ndarray, bins: int = 32, rounds: int = 150, pairs: int = 6,
                       step: float = 0.15, ridge: float = 5.0) -> AdditiveModel:
    """Boost the lookup tables on features ``x`` and labels ``y`` (0 or 1).

    Without rows every score is 0.5; with one label only, scores lean to it.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    intercept = float(np.log(share / (1 - share)))
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) if len(c) else np.zeros(0) for c in x.T]
    binned = [np.searchsorted(c, v, side="right") for c, v in zip(cuts, x.T, strict=True)]
    tables = [np.zeros(len(c) + 1) for c in cuts]
    total = np.full(len(y), intercept)

    def slopes(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return np.bincount(at, y - p, size), np.bincount(at, p * (1 - p), size)

    for _ in range(rounds):
        for b, t in zip(binned, tables, strict=True):
            value = step * _tree(*slopes(b, len(t)), ridge)
            t += value
            total += value[b]

    shape = lambda i, j: (len(tables[i]), len(tables[j]))
    cell = lambda i, j: binned[i] * len(tables[j]) + binned[j]
    fit = lambda i, j: _cross_tree(*(s.reshape(shape(i, j)) for s in slopes(cell(i, j), np.prod(shape(i, j)))), ridge)
    ranked = sorted(((fit(i, j)[0], i, j) for i in range(len(cuts)) for j in range(i)), reverse=True)
    chosen = [(i, j) for _, i, j in ranked[:pairs]]
    pair_tables = [np.zeros(shape(i, j)) for i, j in chosen]
    for _ in range(rounds // 3):
        for (i, j), t in zip(chosen, pair_tables, strict=True):
            value = step * fit(i, j)[1]
            t += value
            total += value[binned[i], binned[j]]
    return AdditiveModel(intercept, cuts, tables, chosen, pair_tables)


def fit_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> AdditiveModel:
    """Learn ``labels.quality`` from the features of at most ``max_rows`` labelled documents."""
    features = F.arrow_udf(lambda t: pa.array(list(text_features(t)), pa.list_(pa.float64())), "array<double>")
    rows = labelled_sample(docs, labels, "quality", max_rows).select(features("text").alias("x"), "label").toArrow()
    x = rows["x"].combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    return fit_additive_model(x, rows["label"].to_numpy().astype(float))


def quality_score(model: AdditiveModel, text: Column) -> Column:
    """How likely a text is of good quality, 0 to 1; null counts as empty."""
    return F.arrow_udf(lambda t: pa.array(model.score(text_features(t))), "double")(text)

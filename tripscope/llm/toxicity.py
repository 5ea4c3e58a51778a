"""Toxicity from document labels: which sentences make a document toxic.

A document is a bag of sentences, toxic if at least one of them is. Each
sentence has a probability from its words and their stems, and the noisy-or of them is the
document's: ``1 - product(1 - p)``. Training on document labels alone then puts
the weight on the sentences that explain the label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.llm.samples import labelled_sample
from tripscope.llm.words import LOWER, SPLIT_AT_SYMBOLS, Words, mix, text_slices
from tripscope.session import materialize

MAX_TRAINING_ROWS = 20_000
MAX_TERMS = 4_096
#: Log-likelihood ratio from which a word counts as evidence: chance alone gives it to one word in ten million.
MIN_EVIDENCE = 30.0
#: A toxic sentence on its own reaches this probability.
SENTENCE_THRESHOLD = 0.3

#: Inflected words share their beginning.
STEM_BYTES = range(4, 9)

_ENDS = np.isin(np.arange(256), np.frombuffer(b".!?\n", np.uint8))


def _sentences(words: Words, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sentence of each word, numbered over all rows, and the first sentence of each row.

    Sentences end at ``.``, ``!``, ``?`` and line breaks; those without a word do not count.
    """
    ends = np.concatenate([[0], np.cumsum(_ENDS[data])])
    new = np.ones(len(words), bool)
    new[1:] = (ends[words.starts[1:]] != ends[words.starts[:-1]]) | (words.row[1:] != words.row[:-1])
    number = np.cumsum(new) - 1
    first = np.searchsorted(words.row[new], np.arange(words.rows + 1))
    return number, first


def _terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each word and its stems, the first ``STEM_BYTES``: places of the words, and hashes."""
    size = words.ends - words.starts
    at, hashes = [np.arange(len(words))], [words.hashes]
    for k in STEM_BYTES:
        at.append(np.flatnonzero(size > k))
        hashes.append(words.letters(words.starts[at[-1]], words.starts[at[-1]] + k))
    return np.concatenate(at), np.concatenate(hashes)


@dataclass
class SentenceModel:
    """Log-odds of a sentence: ``bias`` plus the weight of each of its known terms (sorted hashes)."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def sentence_scores(self, words: Words, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        number, first = _sentences(words, data)
        at, term = _known(words, self.terms)
        pairs = np.unique(number[at] * len(self.terms) + term) if len(at) else at
        odds = np.full(first[-1], self.bias)
        np.add.at(odds, pairs // max(len(self.terms), 1), self.weights[pairs % max(len(self.terms), 1)])
        return 1 / (1 + np.exp(-odds)), number, first


def _known(words: Words, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words that contain a term, and which."""
    if not len(terms):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # Most words are no terms: a table over the top 16 bits rules them out cheaply.
    may = np.zeros(1 << 16, bool)
    may[terms >> np.uint64(48)] = True
    at, hashes = _terms(words)
    maybe = may[hashes >> np.uint64(48)]
    at, hashes = at[maybe], hashes[maybe]
    term = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    hit = terms[term] == hashes
    return at[hit], term[hit]


def fit_sentence_weights(labels: np.ndarray, sentence_counts: np.ndarray, bag: np.ndarray, sentence: np.ndarray,
                         term: np.ndarray, terms: int, steps: int = 400, rate: float = 0.1,
                         ridge: float = 0.02) -> tuple[np.ndarray, float]:
    """Term weights and bias that maximise the noisy-or likelihood of the bags' labels.

    ``sentence_counts``: sentences per bag. Only sentences with terms are
    listed: each (``sentence``, ``term``) entry once, ``bag`` per sentence.
    """
    theta = np.zeros(terms + 1)
    theta[-1] = -6.0
    plain = sentence_counts - np.bincount(bag, minlength=len(labels))
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for i in range(1, steps + 1):
        odds = theta[-1] + np.bincount(sentence, theta[term], len(bag))
        quiet = np.logaddexp(0, theta[-1])
        clean = np.bincount(bag, np.logaddexp(0, odds), len(labels)) + plain * quiet
        toxic = -np.expm1(-clean)
        pull = np.where(labels > 0, -np.exp(-clean) / np.maximum(toxic, 1e-9), 1.0)
        slope = pull[bag] / (1 + np.exp(-odds))
        grad = np.append(np.bincount(term, slope[sentence], terms),
                         slope.sum() + (pull * plain).sum() / (1 + np.exp(-theta[-1]))) / max(len(labels), 1)
        grad[:-1] += ridge * theta[:-1] / max(len(labels), 1)
        first, second = 0.9 * first + 0.1 * grad, 0.99 * second + 0.01 * grad**2
        theta -= rate * (first / (1 - 0.9**i)) / (np.sqrt(second / (1 - 0.99**i)) + 1e-8)
    return theta[:-1], float(theta[-1])


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per term and label."""
    for batch in batches:
        label = batch["label"].to_numpy()
        for begin, end, data, offsets in text_slices(batch["text"]):
            words = Words(data, offsets, SPLIT_AT_SYMBOLS, LOWER)
            at, hashes = _terms(words)
            row = words.row[at]
            once = np.unique(mix(hashes ^ mix(row.astype(np.uint64))), return_index=True)[1]
            for value in (0, 1):
                term, n = np.unique(hashes[once][label[begin:end][row[once]] == value], return_counts=True)
                yield pa.record_batch([pa.array(term.view(np.int64)), pa.array(np.full(len(term), value, np.int32)),
                                       pa.array(n)], names=["term", "label", "n"])


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS,
                       max_terms: int = MAX_TERMS) -> SentenceModel:
    """Learn ``labels.toxic`` from at most ``max_rows`` labelled documents.

    Terms are the ``max_terms`` words that most favour toxic documents, each
    by a log-likelihood ratio of ``MIN_EVIDENCE`` or more; without labelled rows no text is toxic.
    """
    sample = materialize(labelled_sample(docs, labels, "toxic", max_rows), "toxicity-sample")
    totals = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    t, c = float(totals.get(1, 0)), float(totals.get(0, 0))
    counts = (sample.mapInArrow(_term_counts, "term long, label int, n long").groupBy("term")
              .agg(F.sum(F.col("n") * F.col("label")).alias("t"), F.sum(F.col("n") * (1 - F.col("label"))).alias("c")))
    rate = (F.col("t") + F.col("c")) / max(t + c, 1)
    part = lambda n, of: n * F.log((n + 1e-9) / (rate * of + 1e-9))
    evidence = 2 * (part(F.col("t"), t) + part(F.col("c"), c))
    ranked = (counts.where((F.col("t") * c > F.col("c") * t) & (evidence >= MIN_EVIDENCE))
              .orderBy(-evidence, "term").limit(max_terms))
    terms = np.sort(ranked.select("term").toArrow()["term"].to_numpy().view(np.uint64))

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, _, data, offsets in text_slices(batch["text"]):
                words = Words(data, offsets, SPLIT_AT_SYMBOLS, LOWER)
                number, first = _sentences(words, data)
                at, term = _known(words, terms)
                pairs = np.unique(np.stack([number[at], term]), axis=1)
                row = np.searchsorted(first, pairs[0], side="right") - 1
                cuts = np.searchsorted(row, np.arange(words.rows + 1))
                for i in range(words.rows):
                    own = slice(cuts[i], cuts[i + 1])
                    yield pa.record_batch([
                        pa.array([batch["label"][begin + i].as_py()], pa.int32()), pa.array([first[i + 1] - first[i]], pa.int64()),
                        pa.array([pairs[0, own] - first[i]], pa.list_(pa.int64())), pa.array([pairs[1, own]], pa.list_(pa.int64())),
                    ], names=["label", "sentences", "sentence", "term"])

    rows = sample.mapInArrow(bags, "label int, sentences long, sentence array<long>, term array<long>").toArrow()
    if not rows.num_rows:
        return SentenceModel(terms, np.zeros(len(terms)), -20.0)
    lists = rows["sentence"].combine_chunks()
    bag = np.repeat(np.arange(rows.num_rows), lists.value_lengths().to_numpy())
    owners, sentence = np.unique(np.stack([bag, lists.flatten().to_numpy()]), axis=1, return_inverse=True)
    weights, bias = fit_sentence_weights(
        rows["label"].to_numpy(), rows["sentences"].to_numpy(), owners[0].astype(np.int64), sentence.ravel(),
        rows["term"].combine_chunks().flatten().to_numpy(), len(terms))
    return SentenceModel(terms, weights, bias)


def toxicity(model: SentenceModel, text: Column) -> Column:
    """A struct of ``score`` (0 to 1, by noisy-or) and ``sentences``, the toxic ones.

    Each is a struct of its number in the text (from 0), its ``score`` and its
    words from first to last. Null and empty texts score 0.
    """
    kind = pa.struct([("number", pa.int32()), ("score", pa.float64()), ("text", pa.string())])

    def judge(texts: pa.Array) -> pa.Array:
        scores, found = [], []
        for _, _, data, offsets in text_slices(texts):
            words = Words(data, offsets, SPLIT_AT_SYMBOLS, LOWER)
            p, number, first = model.sentence_scores(words, data)
            sums = np.concatenate([[0], np.cumsum(np.log1p(-np.minimum(p, 1 - 1e-12)))])
            scores.append(-np.expm1(sums[first[1:]] - sums[first[:-1]]))
            own: list[list[dict]] = [[] for _ in range(words.rows)]
            for s in np.flatnonzero(p >= SENTENCE_THRESHOLD).tolist():
                a, b = np.searchsorted(number, [s, s + 1])
                row = int(words.row[a])
                own[row].append({"number": s - int(first[row]), "score": float(p[s]),
                                 "text": data[words.starts[a]:words.ends[b - 1]].tobytes().decode("utf-8", "replace")})
            found += own
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(scores) if scores else np.zeros(0)), pa.array(found, pa.list_(kind))],
            names=["score", "sentences"])

    return F.arrow_udf(judge, "score double, sentences array<struct<number: int, score: double, text: string>>")(text)

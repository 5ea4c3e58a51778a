"""Quality rules in plain Spark expressions: text statistics, and likeness to trusted text.

Likeness compares two multinomials over hashed n-grams (single words and pairs
of words): one counted in trusted documents, one in the whole corpus. A text is
kept if its mean log-likelihood ratio per n-gram reaches the threshold that best
separates documents labelled good from those labelled bad.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.session import materialize

BUCKETS = 1 << 16
#: Mean log-likelihood ratio per n-gram from which a text is kept if no bad documents are known.
MIN_RATIO = -0.5
#: Ratios are counted in steps of this size to find the threshold.
RATIO_STEP = 0.005
SMOOTHING = 1.0
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

BLANKS = r"[\x20\x09-\x0D]+"


def word_array(text: Column) -> Column:
    """The words of a text, split at ASCII white space; null gives none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def hashed_grams(words: Column) -> Column:
    """The bucket of each word and of each pair of neighbouring words."""
    bucket = lambda *w: F.pmod(F.xxhash64(*w), F.lit(BUCKETS)).cast("int")
    return F.concat(F.transform(words, lambda w: bucket(w)),
                    F.slice(F.transform(words, lambda w, i: bucket(w, F.get(words, i + 1))), 1, F.greatest(F.size(words) - 1, F.lit(0))))


def repeated_words(triples: Column, n_words: Column) -> Column:
    """Words covered by a three-word window that occurs twice or more; ``triples``: each window's hash."""
    placed = F.sort_array(F.transform(triples, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    # A one-element array binds the sorted windows to a name, so they are sorted once.
    twice = F.flatten(F.transform(F.array(placed), lambda s: F.filter(
        s, lambda x, k: (x["h"] == F.get(s, k - 1)["h"]) | (x["h"] == F.get(s, k + 1)["h"]))))
    covered = F.array_distinct(F.flatten(F.transform(twice, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))))
    return F.when(n_words < 4, 0).when(F.size(F.array_distinct(triples)) == F.size(triples), 0) \
        .otherwise(F.size(covered)).cast("long")


def _gram_counts(docs: DataFrame) -> DataFrame:
    words = docs.select(word_array(F.col("text")).alias("w"))
    return words.select(F.explode(hashed_grams(F.col("w"))).alias("bucket")).groupBy("bucket").count()


def gram_weights(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``bucket, weight``: log of how much likelier a bucket is in trusted text; ``BUCKETS`` rows."""
    spark = docs.sparkSession
    both = (spark.range(BUCKETS).select(F.col("id").cast("int").alias("bucket"))
            .join(_gram_counts(trusted).withColumnRenamed("count", "t"), "bucket", "left")
            .join(_gram_counts(docs).withColumnRenamed("count", "r"), "bucket", "left").fillna(0, ["t", "r"]))
    both = materialize(both, "gram-counts")
    total = both.agg(F.sum("t").alias("t"), F.sum("r").alias("r")).first()
    share = lambda c: F.log((F.col(c) + SMOOTHING) / (total[c] + SMOOTHING * BUCKETS))
    return materialize(both.select("bucket", (share("t") - share("r")).alias("weight")), "gram-weights")


def separating_ratio(scored: DataFrame, labels: DataFrame) -> float:
    """The threshold with the smallest sum of the shares of good documents below and bad ones above it.

    ``labels``: ``doc_id`` and ``quality``, 1 for good and 0 for bad. Of several
    equally good thresholds it is the middle of the widest gap between ratios.
    Without documents of both kinds it is ``MIN_RATIO``.
    """
    step = F.floor(F.col("ratio") / RATIO_STEP).alias("step")
    counts = (scored.join(labels.select("doc_id", "quality"), "doc_id").groupBy(step)
              .agg(F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad"))
              .where("good + bad > 0").collect())
    good, bad = sum(r["good"] for r in counts), sum(r["bad"] for r in counts)
    if not good or not bad:
        return MIN_RATIO
    steps = sorted((r["step"], r["good"], r["bad"]) for r in counts)
    # Cross-multiplied by both totals, so that equal errors compare equal.
    wrong = good * bad
    best = (wrong, 0, steps[0][0])
    for (at, g, b), (after, _, _) in zip(steps, [*steps[1:], (steps[-1][0] + 1, 0, 0)], strict=True):
        wrong += g * bad - b * good
        best = min(best, (wrong, at + 1 - after, (at + 1 + after) / 2))
    return best[2] * RATIO_STEP


def apply_rules(docs: DataFrame, trusted: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """``doc_id``, text statistics, ``base_failed``, ``ratio`` and ``kept`` of every row of ``docs``.

    ``base_failed``: fewer than 50 words, or over half of them in repeated
    three-word windows. ``kept``: not failed, and ``ratio``, the mean
    log-likelihood ratio per n-gram, reaches the ``separating_ratio`` of the
    labelled documents. Null texts have no words and fail. Without trusted
    documents all n-grams weigh about the same and the ratio decides nothing
    against a text of common words.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    words = F.col("w")
    measured = (
        docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", word_array(F.col("text")).alias("w"),
                    F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                    F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))[0].cast("long").alias("n_dup_lines"))
        .select("*", F.size("w").cast("long").alias("n_words"), F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
                F.slice(F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
                        1, F.greatest(F.size("w") - 2, F.lit(0))).alias("triples"),
                hashed_grams(words).alias("grams"))
        .select("row", "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                repeated_words(F.col("triples"), F.col("n_words")).alias("n_repeat_words"), "grams"))
    keys = ["row", "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    weights = F.broadcast(gram_weights(docs, trusted))
    scored = (measured.select(*keys, F.explode_outer("grams").alias("bucket")).join(weights, "bucket", "left")
              .groupBy(*keys).agg(F.coalesce(F.avg("weight"), F.lit(0.0)).alias("ratio")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = scored.select(*keys[1:], failed.alias("base_failed"), "ratio")
    min_ratio = MIN_RATIO
    if labels is not None:
        judged = materialize(judged, "ratios")
        min_ratio = separating_ratio(judged.where("not base_failed"), labels)
    return judged.select(*keys[1:], "base_failed", (~F.col("base_failed") & (F.col("ratio") >= min_ratio)).alias("kept"), "ratio")

"""Corpus jobs over a folder of tables: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripscope.llm import contamination, languages, likelihood, packing, quality, resampling, rules, simhash, substring, toxicity, vectors


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(parts: int, key: str = "doc_id") -> Column:
    """A fixed random part, 0 to ``parts - 1``, by the CRC-32 of the id."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-copy group of every document."""
    return simhash.near_copies(table(spark, data_dir, "documents"))


def passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document as repeats of earlier documents, with a digest of the rest."""
    cut = substring.remove_repeats(table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "repeats.n_words", "repeats.n_removed",
                      F.arrow_udf(substring.words_digest, "string")("text").alias("kept_sha256"))


def _scored(docs: DataFrame, held_out: Column, score: Column, threshold: float) -> DataFrame:
    return (docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labels."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = quality.fit_quality_model(docs, labels.where(fold(3) != 1))
    return _scored(docs, fold(3) == 1, quality.quality_score(model, F.col("text")), 0.5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document with its toxic sentences, learned from three quarters of the labels."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model = toxicity.fit_toxicity_model(docs, labels.where(fold(4) != 2))
    judged = docs.select("doc_id", toxicity.toxicity(model, F.col("text")).alias("t"))
    return judged.select(
        "doc_id", (fold(4) == 2).alias("held_out"), "t.score",
        (F.col("t.score") >= 0.3).cast("int").alias("predicted"), F.col("t.sentences").alias("toxic_sentences"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of those with a language."""
    docs = table(spark, data_dir, "documents")
    model = languages.fit_languages(docs.where(fold(5) != 0))
    judged = docs.select("doc_id", languages.language(model, F.col("text")).alias("l"))
    return judged.select("doc_id", (fold(5) == 0).alias("held_out"), F.col("l.lang").alias("lang_pred"), "l.score")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 512 to 4,096 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under the attention model and by word frequency."""
    docs = table(spark, data_dir, "documents")
    return likelihood.score_texts(docs.select("doc_id", (fold(10) == 0).alias("held_out"), "text"), docs.where(fold(10) != 0))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the keep decision of every document, learned from those labelled good and bad."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    # Of several labels for one document the largest counts.
    label = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    # Labels grow with the documents, so they are never broadcast.
    return rules.apply_rules(docs, docs.join(label.where("quality = 1").hint("merge"), "doc_id", "left_semi"), label)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, whole or edited."""
    return contamination.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def target_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by their likeness to the benchmark's texts."""
    return resampling.resample(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    vecs = table(spark, data_dir, "embeddings")
    return vectors.top_k(vecs, vecs.where("vec_id % 100 = 0"))

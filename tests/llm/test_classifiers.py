"""Held-out accuracy of the classifiers, and what they do with odd rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tripscope.llm import jobs, languages, quality, toxicity


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.1")


def test_quality_on_held_out_documents(spark, folder):
    rows = jobs.quality_scores(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out")
    share = rows.groupBy("quality").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).collect()
    assert min(r[1] for r in share) > 0.95


def test_toxicity_on_held_out_documents(spark, folder):
    rows = jobs.toxicity_scores(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out")
    hits = {(r["toxic"], r["predicted"]): r["count"] for r in rows.groupBy("toxic", "predicted").count().collect()}
    assert hits[1, 1] / (hits[1, 1] + hits[1, 0]) > 0.8
    assert hits.get((0, 1), 0) / hits[0, 0] < 0.02


def test_languages_of_held_out_documents(spark, folder):
    found = jobs.document_languages(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id")
    assert found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


ENGLISH = "The thing that was with the other and what this has been for"
ODD = [(1, None), (2, ""), (3, "123 !!"), (4, "ß"), (5, "The idiot said so.\nNo. " * 4000), (5, ENGLISH), (None, "The")]


def test_odd_rows_and_missing_labels(spark, docs_of, documents, labels):
    docs = docs_of(ODD)
    for known in (labels, labels.limit(0), labels.where("quality = 1 and toxic = 0")):
        model = quality.fit_quality_model(documents, known)
        scores = [r[0] for r in docs.select(quality.quality_score(model, F.col("text"))).collect()]
        assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)
        judge = toxicity.fit_toxicity_model(documents, known)
        scores = {r["text"]: r["t"]["score"] for r in docs.select("text", toxicity.toxicity(judge, F.col("text")).alias("t")).collect()}
        assert scores[None] == scores[""] == 0 and all(0 <= s <= 1 for s in scores.values())
    assert docs_of([]).select(quality.quality_score(model, F.col("text"))).count() == 0


def test_toxic_sentence_is_located(docs_of, spark):
    # Invented documents: one made-up insult marks the toxic ones.
    plain = ["The rain fell on the hill.", "A cat sat there.", "We walked home late."]
    insults = ["You blorp!", "What blorp said that?", "Go away, blorp.", "Every blorp knows it."]
    docs = docs_of([(i, " ".join(plain[(i + k) % 3] for k in range(4)) + (f" {insults[i // 4 % 4]}" if i % 4 == 0 else "")) for i in range(200)])
    marks = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity_model(docs, marks)
    new = docs_of([(1, "We met. They called him a blorp. Then it rained."), (2, "We met. Then it rained.")])
    found = {r["doc_id"]: r["t"] for r in new.select("doc_id", toxicity.toxicity(model, F.col("text")).alias("t")).collect()}
    assert found[1]["score"] > 0.3 > found[2]["score"]
    assert [s["number"] for s in found[1]["sentences"]] == [1] and "blorp" in found[1]["sentences"][0]["text"]


def test_language_of_odd_rows(docs_of, documents):
    model = languages.fit_languages(documents)
    rows = docs_of(ODD).select("text", languages.language(model, F.col("text")).alias("l")).collect()
    found = {r["text"]: r["l"]["lang"] for r in rows}
    assert [found[t] for t in (None, "", "123 !!")] == ["und"] * 3 and found[ENGLISH] == "en"
    none = languages.fit_languages(documents.limit(0))
    assert {r[0] for r in docs_of(ODD).select(languages.language(none, F.col("text"))["lang"]).collect()} == {"und"}


def test_phrases_are_longest_matches():
    train = b"abracadabra banana cabana "
    model = languages.fit_phrase_model({"x": train})
    for text in (b"bananabra", b"zz", b"cabracad", b"a"):
        phrases, at = 0, 0
        while at < len(text):
            end = at + 1
            while end < len(text) and text[at:end + 1] in train:
                end += 1
            phrases, at = phrases + 1, end
        assert model.phrases(np.frombuffer(text, np.uint8), np.array([0, len(text)]))[0, 0] == phrases

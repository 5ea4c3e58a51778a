import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_pass_documents_on(spark, smoke, documents):
    docs = documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, smoke)
        assert kept.dtypes == documents.dtypes
        rows = kept.count()
        assert 0.8 * docs.count() < rows <= docs.count()
        docs = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, smoke)
    placed = packed.select(F.explode("pieces.doc_id").alias("doc_id")).distinct()
    assert placed.join(docs, "doc_id", "left_anti").count() == 0


def test_empty_documents(spark, smoke, documents):
    docs = documents.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs_out = stage(spark, docs, smoke)
        assert docs_out.count() == 0

import pytest

SCHEMA = "doc_id long, text string, lang string, score double, runs int, n_chars long"


@pytest.fixture(scope="session")
def docs_of(spark):
    """Documents from texts by id; the further columns carry names that the steps use themselves."""
    def make(texts):
        rows = [(i, t, "en", 1.5, 7, len(t or "")) for i, t in texts]
        return spark.createDataFrame(rows, SCHEMA).repartition(3)
    return make


@pytest.fixture(scope="session")
def documents(spark, smoke):
    return spark.read.parquet(f"{smoke}/documents.parquet")


@pytest.fixture(scope="session")
def labels(spark, smoke):
    return spark.read.parquet(f"{smoke}/labels.parquet")

"""Bounded samples of labelled documents for fitting models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``text`` and integer ``label`` of at most ``max_rows`` labelled documents.

    The choice depends on ids alone, so a rerun draws the same rows. Null
    labels are left out; of several labels for one id the largest counts. Only
    the chosen ids, ``max_rows`` at most, are broadcast.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    order = F.xxhash64("doc_id", F.lit(1))
    share = min(1.0, 1.2 * max_rows / max(known.count(), 1))
    picked = (known.where(F.pmod(order, F.lit(1 << 20)) < int(share * (1 << 20)) + 1)
              .groupBy("doc_id").agg(F.max("label").alias("label")).orderBy(order, "doc_id").limit(max_rows))
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label")

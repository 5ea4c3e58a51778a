"""Corpus jobs run where executors have the libraries but not this package."""

import os
import subprocess
import sys

import tripscope

JOBS = """
import sys, tempfile
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession, functions as F
from tripscope.llm import jobs, dialogue
spark = (SparkSession.builder.master("local[*]").config("spark.sql.shuffle.partitions", "4").config("spark.ui.enabled", "false")
         .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp")).getOrCreate())
importable = F.udf(lambda _: __import__("importlib.util").util.find_spec("tripscope") is not None, "boolean")
assert not spark.range(1).select(importable("id")).first()[0]
for name in ("quality_scores", "passages_removed", "near_copy_groups", "packed_sequences", "toxicity_scores", "document_languages",
             "language_model_scores", "benchmark_leaks", "target_like_documents", "nearest_vectors"):
    assert getattr(jobs, name)(spark, sys.argv[2]).count(), name
assert dialogue.repair_report(jobs.table(spark, sys.argv[2], "conversations")).count()
"""


def test_jobs_need_no_package_on_executors(smoke, tmp_path):
    folder = os.path.dirname(os.path.dirname(tripscope.__file__))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", JOBS, folder, smoke], cwd=tmp_path, env=env, capture_output=True, text=True)
    assert done.returncode == 0, done.stderr[-3000:]

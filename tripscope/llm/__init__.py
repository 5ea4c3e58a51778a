"""Preparing text corpora for training language models.

Each module is one step over a table of documents (``doc_id``, ``text`` and
any further columns): scoring, filtering, removing repeats, and packing.
``tripscope.llm.jobs`` applies them to a folder of tables.

Python code ships to the executors with each job, so they need numpy,
pyarrow and the tokenizer libraries, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that prepare text collections for training language models.

Each module holds one operator over DataFrames with an id and a text column:
secret scans, token counts, language-model scores, byte-level BPE, near-copy
detection for texts and embeddings, quality rules, toxicity scores, mixing to
target weights and surrogates for personal data. ``queries`` applies them to
the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job, so that executors
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

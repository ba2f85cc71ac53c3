"""Preparation of text corpora for language-model training.

Each module holds one operation on a table of documents: quality rules,
near-duplicate removal, benchmark decontamination, mixing, sharding, token
shards, secret and licence scans, repeated-passage removal and scoring.
``queries`` applies them to the ``documents`` table of a folder.  Nothing
outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the task, so Python workers need not have it on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

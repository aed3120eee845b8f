"""Text corpus preparation for LLM training: filtering, deduplication, mixing, packing and sharding.

The operators take a DataFrame with ``doc_id`` and ``text`` columns. See ``corpus.prepare_documents`` for how
they handle nulls, duplicate ids and extra columns. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Corpus preparation for language model training: filtering, deduplication, scoring and packing.

A documents table has an integer ``doc_id`` and a ``text`` column. Operators select only the columns they
need, so extra columns never cause name collisions, and filters pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed. Unlike the operator
# classes, task code must therefore not reference the rest of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

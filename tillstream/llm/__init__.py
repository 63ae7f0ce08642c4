"""Text corpus preparation for language-model training: extraction, filtering, deduplication, scanning and packing.

Operators take and return DataFrames. Documents have the columns ``doc_id`` and ``text``. Operators that add
columns overwrite existing columns of the same name and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

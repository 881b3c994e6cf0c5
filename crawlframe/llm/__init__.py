"""Operators that prepare a text corpus for language model training, and the queries that apply them.

Unless documented otherwise, operators read only ``doc_id`` and ``text``, so other columns may have any name. Null text
is treated as empty, text is never truncated, and empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value with the task functions, so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

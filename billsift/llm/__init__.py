"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

Operators take DataFrames and require only their documented columns: `doc_id` (bigint) and `text` for documents. Those
that return their input rows preserve extra columns, and added columns overwrite existing ones with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

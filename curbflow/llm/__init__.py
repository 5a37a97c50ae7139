"""Operators that turn a raw corpus into training data for language models.

They read ``doc_id`` and ``text`` from documents, ``page_id``, ``url`` and ``html`` from pages, and ``vec_id`` and
``embedding`` from vectors. Other columns, regardless of name, are ignored or passed through unchanged by operators
that return their input rows.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

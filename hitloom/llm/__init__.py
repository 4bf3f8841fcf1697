"""Operators that turn a table of documents into training data for language models.

All operators follow these conventions; their own docstrings cover operator-specific behavior:

* An operator reads only the columns it names, so other columns may have any name and are not returned.
* A null ``text`` is treated as empty. A null ``doc_id``, ``lang`` or ``source`` is treated as a regular value.
* Every input row is a document. Duplicate rows are counted and reported once per occurrence.
* Texts are never truncated, and an empty table produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

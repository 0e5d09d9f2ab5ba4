"""Operators that turn a raw text corpus into training data for language models.

Every operator reads a documents table with the columns ``doc_id`` (an integer) and ``text``; some
also read ``lang`` and ``source``. All of them follow these conventions:

* Null text is treated as an empty string, and a null language or source is a distinct value.
* Every row is a document, even if its ID is null or duplicated.
* Text is never truncated, and an empty input produces an empty result.
* Extra columns never affect the result, regardless of their names. Operators that return documents
  pass them through, except that output columns overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with tasks and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

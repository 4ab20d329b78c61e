"""Corpus preparation for language-model training: filtering, deduplication, mixing and packing.

The operators take a DataFrame of documents with at least ``doc_id`` (an integer) and ``text``. Unless an
operator documents otherwise, these conventions apply:

- Null text is treated as empty text. A null ``doc_id`` sorts last.
- Rows are keyed by id and text together, so rows that share only an id are treated as distinct.
- Other columns pass through unchanged, unless an output column of the same name overwrites them.
- Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

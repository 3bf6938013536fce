"""Operators that turn a large text corpus into training data.

A document is a row with an integer ``doc_id`` and a ``text``. Unless an operator documents otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Empty input produces an empty result with the usual schema.
- Unreferenced input columns are never read, so they cannot collide with an operator's own columns.
- Row-level operators return a result for every row, including duplicates and rows with a null id.
- Cross-document operators drop rows with a null id and deduplicate by id, keeping the row with the
  lexicographically greatest text.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that prepare a text corpus for training language models.

All operators take a DataFrame of documents with an integer ``doc_id`` and a string ``text``, and
handle edge cases consistently:

- Null text is treated as an empty string. Documents are always read in full; task memory scales
  with the longest document, not with the corpus size.
- Every row is a separate document, even if its ``doc_id`` is null or duplicated. When ordering by
  ID, nulls sort last.
- Other columns pass through. An output column replaces an input column of the same name.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

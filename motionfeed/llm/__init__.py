"""Text corpus preprocessing for language model training: extraction, filtering, deduplication and tokenization.

Operators take a DataFrame with ``doc_id`` and ``text``, or ``page_id``, ``url`` and ``html``, and follow these rules:

- Null text is treated as an empty string, empty input produces empty output, and text is never truncated.
- Other columns are ignored regardless of their names. Functions that return documents pass them through unchanged.
- Row-wise operators return one result per input row, including duplicates.
- Operators that compare documents deduplicate by id and text and return one result per document. Different
  texts with the same id are separate documents. Rows with a null id are excluded from comparisons.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Text corpus preprocessing for language model training: filtering, deduplication, pseudonymisation and token output.

Nothing else in the library imports this package. All of its operators handle edge cases the same way:

- Every row is a separate document, even if its `doc_id` is null or duplicated, or the entire row is duplicated.
- Null text is treated as an empty string, and invalid UTF-8 bytes as U+FFFD. Texts are never truncated.
- An empty input produces an empty result with the usual schema.
- Extra input columns are never read, regardless of their names. An operator that adds columns to its input overwrites
  existing columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

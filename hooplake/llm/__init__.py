"""Text corpus preparation for language model training: filtering, deduplication, mixing and packing.

Every operator takes a DataFrame of documents with `doc_id` and `text`, and handles edge cases the same way:

- Unused columns are ignored, regardless of their names.
- Rows with a null `doc_id` cannot be identified in the output and are dropped.
- Rows are deduplicated by `doc_id`. If duplicates differ, the row that sorts highest is kept.
- Null text is treated as empty. Texts are never truncated.
- An empty table produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

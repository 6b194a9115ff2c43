"""Text preparation for LLM training: filtering, deduplication, mixing, formatting and storage.

Operators read only their documented columns, such as ``doc_id`` and ``text``. Operators that add
columns overwrite existing columns of the same name and preserve the rest.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

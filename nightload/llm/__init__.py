"""Prepare text corpora for language-model training: filter, deduplicate, mix and pack.

Nothing else in the library depends on this package. Its operators follow these conventions:

- They read only the specified columns, so other columns may have any name.
- Null text is treated as empty, and texts of any length are processed without truncation.
- Operators that compare documents identify them by an integer id. Rows with a null id are
  dropped, and duplicate ids are resolved by keeping the row whose text sorts last.
- Empty input produces an empty result with the same output schema.
- Intermediate results are written to ``spark.checkpoint.dir``, so at most one step is recomputed
  after an executor is lost.
"""

import sys

from pyspark import cloudpickle

# Serialize this package by value so that it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

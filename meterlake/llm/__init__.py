"""Prepare text for language model training: filter, deduplicate, scan and mix.

Nothing else in the library depends on this package. Its operators follow these conventions:

- Null text is treated as empty, text is never truncated, and empty input produces empty output.
- Operators that add columns return one row per input row, including duplicates. Output columns
  overwrite input columns of the same name; all other columns are preserved regardless of name.
- Results are deterministic regardless of input partitioning or task retries.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

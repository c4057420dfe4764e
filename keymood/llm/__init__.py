"""Operators that turn a raw corpus into training data for language models.

All operators follow the same conventions. Null text is treated as empty. Duplicate rows are each processed and
preserved in the output. Empty input produces empty output. An operator that adds columns overwrites input columns
with the same names and passes the rest through.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

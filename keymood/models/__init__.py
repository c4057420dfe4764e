"""Models for distributed training and inference.

The models run Python on the executors. Their code is pickled by value and shipped with each task, so the
executors need numpy, pyarrow and tokenizers installed, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Its executor-side code is pickled by value, so executors need
NumPy, pandas, PyArrow, regex, xxhash and tiktoken, but do not need this library or a tokenizer file installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

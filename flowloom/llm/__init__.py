"""Operators that turn raw text into training data for language models.

Nothing else in the library imports this package. Functions that run inside tasks are pickled by
value, so executors need the third-party dependencies but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Preparation of text corpora for training language models.

Functions in this package are pickled by value and shipped with their tasks, so executors need
the third-party dependencies installed but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

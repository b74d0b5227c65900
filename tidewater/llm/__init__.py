"""Operators for preparing language-model training data: archives, deduplication, quality, mixing, tokens.

Functions of this package that run inside tasks travel with the plan by value,
so executors need numpy, pyarrow and the hashing and regex packages, not this one.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

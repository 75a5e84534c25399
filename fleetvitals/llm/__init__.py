"""Operators that prepare text corpora for training language models.

This package is pickled by value and shipped with each task, so executors only need its third-party dependencies
installed. The rest of ``fleetvitals`` does not import it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

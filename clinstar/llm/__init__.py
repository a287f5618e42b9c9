"""Operators that prepare text for training language models, as Spark jobs.

Functions that run inside tasks are sent to the executors with their code, so
the executors need this package's dependencies but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

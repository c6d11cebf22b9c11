"""Spark jobs for analysing rail ridership and the neighbourhoods around stations."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the NumPy helpers used inside tasks are serialized with them. Executors then
# need only NumPy and PyArrow, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

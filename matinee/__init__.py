"""PySpark data jobs for a movie recommendation service."""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side functions by value so that this package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

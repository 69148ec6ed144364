"""Credit-risk feature preparation, model training, scoring and monitoring on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle by value so the NumPy helpers are serialized with the tasks that use them and
# executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

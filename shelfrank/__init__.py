"""Offline book recommendation and ranking evaluation on Apache Spark.

``plans`` and ``streaming.jobs`` contain the runnable jobs. They are built from ``operators`` and ``models``
(DataFrame transformations), ``functions`` (column expressions) and ``sources`` (readers and writers).
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle task functions by value so that this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

"""Find related documents in wikis and other text collections with PySpark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the NumPy kernels with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

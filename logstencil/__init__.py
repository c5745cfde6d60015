"""Log template mining and gateway log analytics on Spark."""

import sys

from pyspark import cloudpickle

from logstencil.settings import MiningSettings

__all__ = ["MiningSettings"]

# Pickle the Python helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

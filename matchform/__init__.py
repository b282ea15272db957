"""Pre-match form, outcome models and forecast analytics for football results, on Spark."""

import sys

from pyspark import cloudpickle

# Pickle task-side helpers by value so the package doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

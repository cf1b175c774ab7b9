"""Viral genomic surveillance on Spark: from metadata dumps and registries to lineage trends."""

import sys

from pyspark import cloudpickle

# Pickle the Python worker helpers by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

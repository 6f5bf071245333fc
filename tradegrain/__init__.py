"""Spark jobs for studying how timber due-diligence laws affect bilateral trade."""

import sys

from pyspark import cloudpickle

from tradegrain.config import DEFAULT_CONFIG, StudyConfig

__all__ = ["DEFAULT_CONFIG", "StudyConfig"]

# Pickle the few NumPy kernels by value with their tasks, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

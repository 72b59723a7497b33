"""Feature engineering, training and evaluation for customer statement histories on Apache Spark."""

import sys

from pyspark import cloudpickle

from tallyfold.panel import Panel, Roles
from tallyfold.session import build_session

__all__ = ["Panel", "Roles", "build_session"]

# Pickle the few functions that run in Python workers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

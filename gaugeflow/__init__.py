"""Spark jobs that turn raw river-gauge records into an analysis-ready monthly discharge dataset."""

import sys

from pyspark import cloudpickle

from gaugeflow.config import Bounds, Calendar, DatasetConfig

__all__ = ["Bounds", "Calendar", "DatasetConfig"]

# Pickle by value so the few helpers that run in Python workers are serialized with their tasks
# and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

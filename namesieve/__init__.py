"""Watchlist screening, reconciliation and data-quality jobs for Apache Spark."""

import sys

from pyspark import cloudpickle

from namesieve.operators.ingest import unify
from namesieve.operators.screening import Screener
from namesieve.rules import MatchRules

__all__ = ["MatchRules", "Screener", "unify"]

# Pickle the few Arrow UDFs by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

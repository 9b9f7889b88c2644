"""connwatch: attack detection on network connection records with Spark.

Batch jobs import labelled connection records into keyed normal and anomaly
tables, encode and select features, balance classes and train random-forest,
naive-Bayes and logistic-regression classifiers. A Structured Streaming job
scores the live connection feed, routes each record to a table, raises alerts
and commits offsets so that it resumes without losing or repeating records.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run on executors (pandas UDFs, grouped maps)
# travel with the job, so executors need not have the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

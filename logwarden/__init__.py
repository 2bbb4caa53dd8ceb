"""Find anomalous clients in web server access logs with Apache Spark.

The package parses access log lines into typed requests, profiles every client
IP, scores the profiles with an isolation forest or a dense autoencoder trained
on Spark, and reports the scored clients and the requests of flagged ones.

Python code that runs inside Spark tasks (the model UDFs and the per-tree and
per-shard training functions) is shipped to executors by value, so executors do
not need this package installed; installing it there or passing it with
``--py-files`` works as well.
"""

import sys

from pyspark import cloudpickle as _cloudpickle

_cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"

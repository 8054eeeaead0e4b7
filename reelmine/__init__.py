"""Ratings analytics and market-basket mining on Spark DataFrames.

The package is split by role:

* ``reelmine.functions`` - column expressions (rating periods, text parsing,
  Java-style number text, UTF-16 ordering keys).
* ``reelmine.sources`` - readers for the Parquet tables and the raw comma
  separated text files, and the text sinks.
* ``reelmine.operators`` - DataFrame-in / DataFrame-out building blocks:
  genre trends, baskets, itemset mining, rules, data quality, sketches and
  models.
* ``reelmine.plans`` - end-to-end jobs that read a folder of tables, take
  ``(spark, data_dir)`` and return a result DataFrame.
* ``reelmine.streaming`` - Structured Streaming versions of the ingest and
  aggregate jobs.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's Python functions (pandas UDF bodies) to the workers by
# value, so executors need not have the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

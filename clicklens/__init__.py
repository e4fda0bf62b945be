"""clicklens: clickstream and customer analytics as Spark jobs.

The package is organised in layers:

* ``clicklens.functions`` -- column expressions (time buckets, keys, text escapes).
* ``clicklens.sources`` -- readers for delimited feed files, daily logs, object listings,
  zip archives and JDBC tables, all producing DataFrames.
* ``clicklens.operators`` -- DataFrame -> DataFrame building blocks (filters, de-duplication,
  row numbering, aggregations, clustering, nearest neighbours, reports).
* ``clicklens.plans`` -- whole jobs over named tables; each public ``*(spark, root)``
  function reads the tables under ``root`` and returns the job's result DataFrame.
* ``clicklens.streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions this package hands to Spark (zip expansion, neighbour scoring, stream state)
# travel to the executors by value, so executors need not have the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

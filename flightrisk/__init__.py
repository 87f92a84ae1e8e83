"""Flight delay and cancellation risk on Spark.

The package cleans raw on-time records, trains class-weighted logistic
models with MLlib, scores scheduled flights, stores the scores per outcome
and answers day-by-day risk lookups for an itinerary. Every operator is a
plain function over DataFrames; the caller owns the SparkSession.

Subpackages:

* ``functions``  column expressions: text parsing, labels, metrics.
* ``sources``    readers and writers for raw files and result stores.
* ``operators``  DataFrame-to-DataFrame building blocks.
* ``plans``      named queries over a folder of tables.
* ``streaming``  Structured Streaming versions of the ingest, scoring,
  merge and lookup jobs.
* ``jobs``       end-to-end jobs that maintain stored tables, with a
  command line (``python -m flightrisk.jobs --help``).
"""

__version__ = "0.1.0"

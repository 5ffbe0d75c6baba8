"""foldwise: leakage-safe feature engineering, validation and blending as Spark jobs.

Every operator is a ``DataFrame -> DataFrame`` transformation built from Spark SQL
expressions, windows, joins and aggregates; only recurrences and small per-group
solves use Arrow-batched pandas functions.  ``foldwise.plans`` holds the named
jobs over the raw tables; ``foldwise.streaming`` holds the incremental ones.
"""

__version__ = "0.1.0"

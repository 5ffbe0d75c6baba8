"""Named jobs over the raw tables, one module per domain.

Every job is a function ``(spark, data_dir) -> DataFrame``.  Where SQL can state the
result exactly, the module carries it as a ``*_SQL`` constant written for DuckDB over
the same tables; the tests compare the two.
"""

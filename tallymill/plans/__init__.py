"""Named queries over a dataset directory. Each is a function of ``(spark, data_dir)`` that returns a DataFrame.

A query that wraps a whole job runs that job and writes its outputs to the shared scratch directory. Where a query can
be expressed in plain SQL, an adjacent ``*_SQL`` constant holds the DuckDB equivalent, and the tests compare the two.
"""

"""Named queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that persist output write to a new directory under ``spark.checkpoint.dir``; the data directory is read-only.
The ``*_SQL`` constant next to a query is its DuckDB SQL equivalent, and the tests compare the two results.
"""

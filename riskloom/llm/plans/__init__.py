"""Named corpus queries. Each takes a SparkSession and a data directory and applies one operator to a full table.

Where all or part of a result can be expressed in SQL, a constant next to the query holds the DuckDB reference query,
and tests compare the two results.
"""

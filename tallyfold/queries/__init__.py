"""Named queries: each takes a SparkSession and a data directory and returns a DataFrame.

They bind the library's jobs to the standard tables and parameters. Queries with an exact expected
result have an independent DuckDB reference query in the adjacent `<NAME>_SQL` constant, and the
tests compare the two. Queries that write data use a fresh scratch directory.
"""

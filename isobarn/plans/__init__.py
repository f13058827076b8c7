"""Batch jobs. Each takes a SparkSession and the input tables, and returns a DataFrame.

Jobs that write also take `warehouse`, the output directory, which defaults to a new directory under
`spark.checkpoint.dir`. Each module has a matching `<module>_sql.py` with DuckDB reference queries for the tests.
"""

"""Built-in queries over a directory containing the standard tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job give it
a new scratch directory and return the output written there. Each ``*_sql`` module provides
independent DuckDB reference SQL for the corresponding query module, for use in tests.
"""

"""Predefined queries over a directory containing the seven Parquet input tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that can be expressed in
plain SQL have an equivalent ``*_SQL`` constant in DuckDB's dialect, and the tests check that both
return the same result.
"""

"""Predefined queries that run the library's jobs over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. The input directory is never
modified. A query that needs a warehouse or landing area builds one in a scratch directory and
reads its result back from there. The ``*_sql`` modules define the equivalent DuckDB SQL, and the
tests compare the results of the two.
"""

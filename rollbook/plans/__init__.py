"""Named queries over a directory of tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that wrap a full job write its output to a new directory under ``spark.checkpoint.dir``.
The ``*_sql`` modules provide reference implementations in plain DuckDB SQL, which the tests compare against.
"""

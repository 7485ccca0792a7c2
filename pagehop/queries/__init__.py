"""Predefined jobs over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The data directory contains the tables defined in ``pagehop.sources.tables``. Optional arguments
select the name, topic or dump to query, and the output ``folder``, which defaults to a new path in
the shared directory. Each module has a companion ``*_sql`` module with equivalent DuckDB SQL, which
the tests use as a reference.
"""

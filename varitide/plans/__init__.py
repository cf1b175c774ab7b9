"""Predefined laboratory queries: library calls with preconfigured settings.

Each query takes a Spark session and the input table directory. Queries that write accept an
optional ``output`` directory, which defaults to a new directory under ``spark.checkpoint.dir``.

Queries expressible in SQL have a DuckDB reference implementation in an adjacent ``<NAME>_SQL``
constant. It shares no code with the query, and the tests compare their results.
"""

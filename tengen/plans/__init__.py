"""Predefined queries over a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write results also take an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

If a query can be expressed in SQL, the adjacent ``<NAME>_SQL`` constant holds its DuckDB reference implementation,
which reads views named after the input tables. The tests check that both return the same result.
"""

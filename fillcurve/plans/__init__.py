"""Predefined queries and jobs over a data directory of named Parquet tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that persist results write to ``output``, which defaults
to a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules define equivalent queries in DuckDB SQL.
"""

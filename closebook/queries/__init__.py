"""Predefined queries over a data directory, each a function of ``(spark, data_dir)``.

The directory contains the tables in :mod:`closebook.schemas` as ``<name>.parquet``. Queries that
write tables use a new directory under ``spark.checkpoint.dir``; to choose the output location,
call the underlying job in :mod:`closebook.plans` or :mod:`closebook.streaming`.

The ``*_sql`` modules are independent DuckDB SQL reference implementations used by the tests.
"""

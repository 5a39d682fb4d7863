"""Predefined queries over a directory containing the service's tables as ``NAME.parquet``.

Every query takes ``(spark, data_dir)`` and treats the directory as read-only. Queries that write accept a
``destination``; without one, their output is deleted when the process exits. A ``_SQL`` constant next to
a query is the equivalent DuckDB SQL, used by the tests as an independent reference implementation.
"""

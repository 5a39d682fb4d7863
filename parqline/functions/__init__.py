"""Scalar functions implemented as Spark SQL expressions.

Each function takes a SQL string (usually a column name) and returns a SQL string for use in
``selectExpr``, ``where`` or ``F.expr``. All expressions run in the JVM and are independent of the
session time zone and ANSI mode.
"""

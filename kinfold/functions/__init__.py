"""Spark SQL expression builders.

Each takes column names or SQL expressions and returns a SQL string for ``selectExpr``, ``where`` or
``expr``. This lets a wide projection reach the JVM in one call, with no evaluation in Python.
"""

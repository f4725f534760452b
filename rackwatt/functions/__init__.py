"""Scalar Spark SQL expression builders.

Each function takes SQL expression strings (including column names) and returns one, so calls can be nested and passed
directly to ``selectExpr``, ``where`` or ``expr``. All expressions run in the JVM and are independent of the session
time zone.
"""

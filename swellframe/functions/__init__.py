"""Scalar SQL expression builders.

Each function takes SQL expression strings and returns one for use in ``selectExpr``, ``where`` or ``expr``. All
expressions run in the JVM, never fail on malformed values and are independent of the session time zone.
"""

"""Streaming queries that keep stored datasources up to date.

`archives` and `readings` keep state in the stored table, so rows may arrive arbitrarily late and a micro-batch rewrites
only the affected partitions. `windows` keeps state in Spark's state store with a watermark, and its output is
append-only. Each entry point starts a streaming query and returns it.
"""

"""Data sources and sinks: stored tables, uploaded files, array files, listings and the result cache."""

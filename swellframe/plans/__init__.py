"""Translation of query documents into DataFrame operations, either individually or as a batch from a table."""

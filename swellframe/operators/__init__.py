"""DataFrame transformations that take column names and are independent of storage and query models."""

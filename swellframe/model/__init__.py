"""User-facing data model: queries, datasources, geometries, times and coordinate reference systems."""

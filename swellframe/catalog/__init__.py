"""Bulk validation, reporting, search and maintenance for the catalog table."""

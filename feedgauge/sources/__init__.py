"""Readers that load tables, raw exports and database queries as schema-validated, typed DataFrames."""

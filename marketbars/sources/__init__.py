"""Readers: landed tables, files and databases into typed DataFrames."""

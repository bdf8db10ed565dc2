"""Readers and writers for input tables, files, the catalog and relational databases."""

"""Readers and writers for extracts, delivered files, price pages and documents, stored tables and databases."""

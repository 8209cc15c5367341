"""Text preprocessing for LLM training: extraction, filtering, deduplication, scoring, formatting and packing.

Each module provides one operator that works on any DataFrame, and ``jobs`` applies them to source tables.
Nothing else in the library depends on this package.
"""

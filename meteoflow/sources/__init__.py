"""Readers for the landed tables, metadata, registries, listings and raw files."""

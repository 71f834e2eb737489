"""Schemas, readers and writers for lap data."""

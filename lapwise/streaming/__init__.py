"""Structured Streaming jobs that keep lap tables and derived results current."""

"""Readers for schema files, CSV lines, JSON lines and JSON documents, from files or tables."""

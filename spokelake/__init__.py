"""Ingest raw data into published tables, maintain those tables and build reports from them."""

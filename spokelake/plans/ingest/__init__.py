"""Jobs that ingest raw deliveries into canonical and error datasets."""

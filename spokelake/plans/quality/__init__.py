"""Data quality reports for raw deliveries and published tables."""

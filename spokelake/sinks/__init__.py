"""Writers for whole datasets, catalog tables, and tables that are updated per partition."""

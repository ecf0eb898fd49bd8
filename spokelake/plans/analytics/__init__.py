"""Reports on riders, bikes and stations."""

"""Jobs that merge, clean and restructure the published tables."""

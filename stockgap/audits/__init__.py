"""Data quality checks for source rows that the mart would silently drop, skip or duplicate."""

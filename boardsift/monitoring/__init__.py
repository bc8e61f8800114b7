"""Reports on collector health and data quality."""

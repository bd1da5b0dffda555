"""Data quality checks for deliveries, landed rows, staged rows and pending keys."""

"""Warehouse jobs: landing, cleaning, staging, star schema and mart builds, and maintenance."""

"""Tallyhouse turns delivered person records into a star schema, marts and reports on Spark."""

__version__ = "0.1.0"

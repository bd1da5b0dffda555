"""The load pipeline as Structured Streaming jobs that restart without data loss or duplicates."""

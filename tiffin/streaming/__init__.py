"""Structured Streaming jobs: feeds read as file streams into the warehouse,
and live views kept current as new rows arrive."""

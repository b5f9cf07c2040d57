"""Reusable DataFrame operators: upserts, ordered scans, checked broadcasts,
quality checks and surrogate keys."""

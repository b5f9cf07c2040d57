"""Readers for the raw feeds and the batch shapes the loads read them in."""

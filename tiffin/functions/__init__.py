"""Column expressions shared by the loads: JSON fields, times, money and tiers.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

"""Reusable DataFrame operators: dense keys, null-safe joins, expressions evaluated once."""

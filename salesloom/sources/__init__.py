"""Readers for the raw sources and the stored warehouse."""

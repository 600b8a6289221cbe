"""Readers and parsers for the three raw feeds and the lookup tables."""

"""Queries that run streaming jobs, with their reference SQL."""

"""Queries on the signalling records, with their reference SQL."""

"""Queries on the access logs, with their reference SQL."""

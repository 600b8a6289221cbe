"""Queries on visits and the movement model, with their reference SQL."""

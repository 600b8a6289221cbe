"""Cross-feed queries and their reference SQL."""

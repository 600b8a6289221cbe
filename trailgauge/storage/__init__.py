"""Storage for text reports, Parquet tables and shared scratch data."""

"""Data quality monitoring for the feeds and their downstream tables."""

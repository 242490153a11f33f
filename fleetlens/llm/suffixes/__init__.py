"""Substring deduplication using a distributed suffix sort. See ``dedup`` for the entry point."""

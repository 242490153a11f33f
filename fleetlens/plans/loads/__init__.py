"""Incrementally loaded tables."""

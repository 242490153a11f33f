"""Tariffs, fares and revenue."""

"""Spatial and network analysis of trips, vehicles, stations and zones."""

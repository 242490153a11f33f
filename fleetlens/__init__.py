"""Spark analytics for shared scooter and bike fleets, built on GBFS feeds."""

from fleetlens.settings import Settings, SpeedRules, TripRules

__all__ = ["Settings", "SpeedRules", "TripRules"]

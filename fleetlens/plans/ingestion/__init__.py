"""Archiving and inspecting the raw feed documents."""

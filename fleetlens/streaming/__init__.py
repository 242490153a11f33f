"""Structured Streaming jobs.

Each stream stores its checkpoint alongside its tables and resumes without data loss or duplicates.
With ``interval=None`` a stream processes all available data and stops; with a trigger interval such
as ``"60 seconds"`` it keeps running.
"""

"""Tables updated incrementally by scheduled or streaming loads.

Each table exposes ``apply_load(load_id, rows)`` and ``read()``. Loads are idempotent, and an
interrupted load can be retried safely.
"""

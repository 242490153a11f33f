"""Utilities for half-open text spans."""

from collections.abc import Iterable

SPANS_TYPE = "array<struct<start: long, end: long>>"


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def split_around_spans(text: bytes, spans: list[tuple[int, int]]) -> list[bytes]:
    """Return the segments of ``text`` before, between and after sorted, non-overlapping spans."""
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return [text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])]

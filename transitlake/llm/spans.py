"""Spans of a text, asked about many times."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable
from itertools import accumulate


class Spans:
    """Spans (start, end, ...) in any order, the end exclusive; each question takes a binary search."""

    def __init__(self, spans: Iterable[tuple]):
        ordered = sorted(s[:2] for s in spans)
        self.starts = [a for a, _ in ordered]
        self.reach = [0, *accumulate((b for _, b in ordered), max)]  # how far the first 0, 1, 2 ... spans go

    def overlap(self, start: int, end: int) -> bool:
        """Whether any of them overlaps the given span."""
        return self.reach[bisect_left(self.starts, end)] > start

    def cover(self, start: int, end: int) -> bool:
        """Whether any one of them holds the whole given span."""
        before = bisect_right(self.starts, start)
        return before > 0 and self.reach[before] >= end

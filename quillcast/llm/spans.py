"""Spans found in texts: arrays of (kind, start, end) in code points, end exclusive."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<kind:string,start:int,end:int>"


def of_kinds(spans: Column, kinds: Sequence[str]) -> Column:
    """The spans of some kinds, in their order."""
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def in_text_order(spans: list[tuple], kinds: Sequence[str]) -> list[tuple]:
    """Sorts spans by start, then by the order of ``kinds``."""
    rank = {k: i for i, k in enumerate(kinds)}
    return sorted(spans, key=lambda s: (s[1], rank[s[0]], s[2]))


class Covered:
    """Tells whether a span overlaps any of some given ones."""

    def __init__(self, spans: list[tuple]) -> None:
        ordered = sorted((s[1], s[2]) for s in spans)
        self._starts = [s for s, _ in ordered]
        self._reach = list(accumulate((e for _, e in ordered), max))

    def __call__(self, start: int, end: int) -> bool:
        before = bisect_left(self._starts, end)
        return before > 0 and self._reach[before - 1] > start

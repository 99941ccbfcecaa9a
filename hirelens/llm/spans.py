"""Spans found in a text: (start, end, kind), in code points, the end exclusive."""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterable

Span = tuple[int, int, str]


def written(spans: Iterable[Span], kinds: tuple[str, ...]) -> str:
    """``kind:start:end`` of each span, comma-joined, by start and then in the order of ``kinds``."""
    ordered = sorted(spans, key=lambda span: (span[0], kinds.index(span[2]), span[1]))
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in ordered)


def digest(spans: Iterable[Span], kinds: tuple[str, ...]) -> str:
    return hashlib.sha256(written(spans, kinds).encode()).hexdigest()


def free_of(spans: Iterable[Span], taken: Iterable[Span]) -> list[Span]:
    """The spans that share no character with one of ``taken``."""
    starts, ends = [], []
    for start, end, _ in sorted(taken):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    places = ((span, bisect_left(starts, span[1])) for span in spans)  # taken stretches that start before the span ends
    return [span for span, before in places if not before or ends[before - 1] <= span[0]]

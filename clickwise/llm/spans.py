"""Spans that text scanners find, and their short forms."""

from __future__ import annotations

import hashlib

# (start, place of the kind in the scanner's list, end), in code points, end exclusive.
Span = tuple[int, int, int]


def joined(spans: list[Span], kinds: tuple[str, ...]) -> str:
    """``kind:start:end`` of each span, by start and then kind, comma-joined."""
    return ",".join(f"{kinds[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def digest(spans: list[Span], kinds: tuple[str, ...]) -> str:
    return hashlib.sha256(joined(spans, kinds).encode()).hexdigest()

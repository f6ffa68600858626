"""Text form of character spans, shared by the scanners."""

from __future__ import annotations

import hashlib


def joined(spans: list[tuple[str, int, int]], kinds: tuple[str, ...]) -> str:
    """``kind:start:end`` of all spans by start, then kind in the given order, comma-joined."""
    rank = {kind: i for i, kind in enumerate(kinds)}
    return ",".join(f"{k}:{i}:{j}" for k, i, j in sorted(spans, key=lambda s: (s[1], rank[s[0]], s[2])))


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()

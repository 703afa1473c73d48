"""Words and stable hashes shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import numpy as np
import xxhash

_held: dict[str, Any] = {}


def held_by_worker(name: str, build: Callable[[], Any]) -> Any:
    """What ``build`` returns, kept for later tasks of this Python process under ``name``.
    A process keeps one such thing: it may serve other operators later, and their tables
    would add up."""
    if name not in _held:
        _held.clear()
        _held[name] = build()
    return _held[name]


def words(text: bytes | None) -> list[bytes]:
    """Runs of bytes other than space, tab, line feed, vertical tab, form feed
    and carriage return; a missing text has none."""
    return text.split() if text else []


def word_hashes() -> dict[bytes, int]:
    """The hashes that this process remembers between tasks, for :func:`hash_words`."""
    return held_by_worker("word hashes", dict)


def hash_words(terms: list[bytes], known: dict[bytes, int], limit: int = 100_000) -> np.ndarray:
    """64-bit hashes of ``terms``. ``known`` remembers hashes between calls and is
    emptied when it holds ``limit`` of them, which bounds memory, not results."""
    if len(known) > limit:
        known.clear()
    out = list(map(known.get, terms))
    if None in out:
        for i, h in enumerate(out):
            if h is None:
                out[i] = known[terms[i]] = xxhash.xxh64_intdigest(terms[i])
    return np.array(out, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys evenly (the finaliser of the SplitMix64 generator)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))

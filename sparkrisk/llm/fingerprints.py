"""Document fingerprints by consistent weighted sampling.

A document is a set of weighted words. For every slot of the fingerprint each
word draws, from its own hash, two gamma variates and one uniform; the word with
the smallest resulting key is the slot's sample, together with the quantised
weight at which it was drawn. Two documents agree in a slot with a probability
equal to their generalised Jaccard similarity, the sum of the smaller weights
over the sum of the larger ones.

A word weighs its number of occurrences times its length in bytes, so that the
similarity speaks of shared text, not of articles and prepositions.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkrisk.llm.words import hash_words, mix, words
from sparkrisk.session import share_package

SLOTS = 64
CODE = 4  # hexadecimal digits of one slot


class WeightedSampler:
    """Fingerprints of byte texts; keeps the keys of frequent weighted words.

    ``remember`` bounds the number of kept words; it affects speed only.
    """

    def __init__(self, slots: int = SLOTS, remember: int = 200_000):
        self.slots, self.remember = slots, remember
        self.seeds = mix(np.arange(1, slots + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        self.table = np.empty((remember, slots), dtype=np.uint64)
        self.block = np.empty((min(2048, remember // 8), slots), dtype=np.uint64)
        self.rows: dict[tuple[bytes, int], int] = {}
        self.hashes: dict[bytes, int] = {}

    def keys(self, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """One 64-bit key per word and slot: the sampling key, as an ordered
        integer, in the upper half and the sample's identity in the lower."""
        draws = [mix(hashes[:, None] ^ self.seeds)]
        for factor in (0xD1342543DE82EF95, 0xAF251AF3B0F025B5):
            draws.append((draws[-1] ^ (draws[-1] >> np.uint64(29))) * np.uint64(factor))
        # Two uniform variates from the halves of each 64-bit hash.
        (r1, r2), (c1, c2), (shift, _) = (
            np.moveaxis((d.view(np.uint32).astype(np.float32) + np.float32(0.5)).reshape(*d.shape, 2), 2, 0)
            * np.float32(2.0**-32) for d in draws)
        r = -np.log(r1 * r2)
        log_c = np.log(-np.log(c1 * c2))
        t = np.floor(np.log(weights.astype(np.float32))[:, None] / r + shift)
        log_a = log_c - r * (t - shift) - r
        bits = log_a.view(np.uint32)
        ordered = np.where(bits >> 31, ~bits, bits | np.uint32(0x80000000)).astype(np.uint64)
        step = t.astype(np.int64).view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        identity = (draws[2] + (step & np.uint64(0xFFFFFFFF00000000))) >> np.uint64(32)
        return (ordered << np.uint64(32)) | identity

    def learn(self, terms: list[tuple[bytes, int]]) -> None:
        first = len(self.rows)
        names = [w for w, _ in terms]
        sizes = np.array([n * len(w) for w, n in terms], dtype=np.float64)
        self.table[first:first + len(terms)] = self.keys(hash_words(names, self.hashes), sizes)
        self.rows.update(zip(terms, range(first, first + len(terms)), strict=True))

    def lowest(self, terms: list[tuple[bytes, int]]) -> np.ndarray:
        """Smallest key of every slot over the weighted words ``terms``."""
        rows = list(map(self.rows.get, terms))
        if None in rows:
            new = [x for x, i in zip(terms, rows, strict=True) if i is None]
            if len(self.rows) + len(new) > self.remember:
                self.rows.clear()
                new = terms
            self.learn(new)
            rows = [self.rows[x] for x in terms]
        found = self.block[:len(rows)]
        np.take(self.table, rows, axis=0, out=found, mode="clip")
        return found.min(axis=0)

    def fingerprint(self, text: bytes | None) -> str:
        terms = list(Counter(words(text)).items())
        if not terms:
            return "0" * (CODE * self.slots)
        block = len(self.block)
        best = self.lowest(terms[:block])
        for i in range(block, len(terms), block):
            best = np.minimum(best, self.lowest(terms[i:i + block]))
        codes = (best % np.uint64(16**CODE - 1)).astype(np.uint16) + np.uint16(1)
        return codes.astype(">u2").tobytes().hex()


_samplers: dict[int, WeightedSampler] = {}


def fingerprint(text: Column, slots: int = SLOTS) -> Column:
    """The fingerprint of a text column: ``slots`` samples of four hex digits.

    Equal texts have equal fingerprints. Texts without words, null included, get
    zeros only, which no other text has in any slot.
    """

    share_package()

    @F.pandas_udf("string")
    def sample(texts: pd.Series) -> pd.Series:
        sampler = _samplers.setdefault(slots, WeightedSampler(slots))
        return pd.Series([sampler.fingerprint(x) for x in texts], dtype=object)

    return sample(text.cast("binary"))


def likeness(left: Column, right: Column) -> Column:
    """Share of equal slots of two fingerprints of the same length, an estimate of
    the generalised Jaccard similarity. Null when either is null."""

    @F.pandas_udf("double")
    def share(a: pd.Series, b: pd.Series) -> pd.Series:
        both = (a.notna() & b.notna()).to_numpy()
        out = pd.Series(np.full(len(a), np.nan), dtype="Float64").mask(~both)
        if both.any():
            x, y = (np.frombuffer("".join(s[both]).encode(), dtype=f"S{CODE}").reshape(both.sum(), -1)
                    for s in (a, b))
            out[both] = (x == y).mean(axis=1)
        return out

    return share(left, right)

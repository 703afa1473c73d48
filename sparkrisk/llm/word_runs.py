"""Periodic runs of words, found on a grammar of the texts.

A run is a stretch of words with a smallest period q, at least ``TIMES`` periods and
``LEAST`` words long, that cannot be extended. Inside a run every pair of neighbouring words
occurs again, so that pairs seen once cut a text into segments without losing any run.

1. The word ids of the segments are compressed by Re-Pair: the most frequent pairs become
   new symbols until no pair repeats.
2. A run crosses the seam between the halves of the smallest symbol that holds it. Every
   symbol is searched once at its seam, whatever the number of places it derives; what is
   left of a segment at the end is searched along a balanced tree of its symbols.
3. Findings are carried to all places of a symbol. Of those with one period only the
   maximal ones stay, and of equal stretches the smallest period.

All texts of a batch are handled at once in arrays.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrisk.llm.words import mix, words
from sparkrisk.session import share_package

#: A run has at least this many periods and words.
TIMES, LEAST = 4, 6
#: Words handled at once, unless a single text has more.
CHUNK = 100_000
#: Rows of a batch that are returned together.
ROWS = 1000
#: Pairs of places compared at once.
PLACES = 200_000


def _pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dense numbers of the pairs (a, b), and how often each occurs."""
    _, numbers, counts = np.unique(a * (int(b.max(initial=0)) + 1) + b, return_inverse=True, return_counts=True)
    return numbers, counts


def _segments(ids: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places, symbols and segments of the words that may lie in a run. Words of different
    segments have different symbols."""
    places, segment = np.arange(len(ids)), text
    while True:
        symbols = _pairs(segment, ids[places])[0] if len(places) else places
        if len(places) < LEAST:
            return places[:0], symbols[:0], segment[:0]
        numbers, counts = _pairs(symbols[:-1], symbols[1:])
        segment = np.concatenate([[0], np.cumsum(counts[numbers] == 1)])
        keep = np.bincount(segment)[segment] >= LEAST
        done = keep.sum() > 0.9 * len(places)
        places, segment, symbols = places[keep], segment[keep], symbols[keep]
        if done:
            return places, _pairs(segment, symbols)[0], segment


def re_pair(symbols: np.ndarray, segment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace repeated pairs by new symbols, the most frequent of each segment first.

    Returns one row for every place at which a rule was applied (rule, start, seam, end),
    and the starts of the symbols that are left. Pairs whose counts lie between the same
    powers of two are taken together, if they cannot overlap.
    """
    at, end = np.arange(len(symbols)), np.arange(1, len(symbols) + 1)
    starts = np.ones(len(symbols), dtype=bool)
    applied, rules, fresh, turn = [], 0, int(symbols.max(initial=0)) + 1, 0
    while len(symbols) > 1:
        # Symbols are neighbours if one ends where the next starts, in the same segment.
        i = np.flatnonzero((end[:-1] == at[1:]) & (segment[1:] == segment[:-1]))
        numbers, counts = _pairs(symbols[i], symbols[i + 1])
        often = counts[numbers] > 1
        i, numbers = i[often], numbers[often]
        if not len(i):
            break
        level = np.log2(counts[numbers]).astype(np.int64)
        top = np.zeros(int(segment.max()) + 1, dtype=np.int64)
        np.maximum.at(top, segment[i], level)
        first = level == top[segment[i]]
        same = first & (symbols[i] == symbols[i + 1])
        if same.any():
            # Every other place of a row of equal symbols.
            j = i[same]
            head = np.maximum.accumulate(np.where(np.diff(j, prepend=-2) > 1, np.arange(len(j)), 0))
            chosen = np.flatnonzero(same)[(np.arange(len(j)) - head) % 2 == 0]
        else:
            # A coin for each symbol says on which side of a pair it may stand.
            coin = mix((symbols + (turn << 40)).astype(np.uint64)) & np.uint64(1)
            chosen = np.flatnonzero(first & (coin[i] == 0) & (coin[i + 1] == 1))
        turn += 1
        kinds, rule = np.unique(numbers[chosen], return_inverse=True)
        j = i[chosen]
        applied.append(np.stack([rule + rules, at[j], at[j + 1], end[j + 1]]))
        starts[at[j + 1]] = False
        # Pairs seen once never repeat later, so that symbols in no other pair are done.
        keep = np.zeros(len(symbols), dtype=bool)
        keep[i] = keep[i + 1] = True
        symbols[j], end[j] = rule + fresh, end[j + 1]
        keep[j + 1] = False
        rules, fresh = rules + len(kinds), fresh + len(kinds)
        symbols, at, end, segment = symbols[keep], at[keep], end[keep], segment[keep]
    return np.concatenate(applied, axis=1) if applied else np.empty((4, 0), dtype=np.int64), np.flatnonzero(starts)


def _classes(symbols: np.ndarray, longest: int) -> np.ndarray:
    """For every power of two up to ``longest``, equal numbers at the starts of equal
    stretches of that many symbols."""
    n, width = len(symbols), 1
    out = [np.append(symbols, -1)]
    while 2 * width <= longest:
        last, width = out[-1], 2 * width
        fresh = np.arange(n, 2 * n + 1)
        fresh[:n - width + 1] = _pairs(last[:n - width + 1], last[width // 2:n - width // 2 + 1])[0]
        out.append(fresh)
    return np.array(out, dtype=np.int64)


def _common(classes: np.ndarray, a: np.ndarray, b: np.ndarray, back: bool) -> np.ndarray:
    """How many symbols agree from the places a < b on, or before them."""
    a, b, total = a.copy(), b.copy(), np.zeros(len(a), dtype=np.int64)
    last = classes.shape[1] - 1
    for level in range(len(classes) - 1, -1, -1):
        step = 1 << level
        if back:
            fits = a >= step
            fits &= classes[level, np.maximum(a - step, 0)] == classes[level, np.maximum(b - step, 0)]
        else:
            fits = classes[level, np.minimum(a, last)] == classes[level, np.minimum(b, last)]
        move = np.where(fits, step, 0)
        total += move
        a, b = (a - move, b - move) if back else (a + move, b + move)
    return total


def _at_seams(classes: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Runs (node, start, end, period) inside each of the ``nodes`` (start, seam, end) that
    reach two periods to one side of its seam."""
    start, seam, end = nodes
    found = [np.empty((4, 0), dtype=np.int64)]
    for right in (True, False):
        periods = np.minimum((end - seam if right else seam - start) // 2, (end - start) // TIMES)
        cuts = np.flatnonzero(np.diff(np.cumsum(periods) // PLACES)) + 1
        for low, high in zip([0, *cuts], [*cuts, len(periods)], strict=True):
            node = np.repeat(np.arange(low, high), periods[low:high])
            q = np.arange(len(node)) - np.repeat(np.cumsum(periods[low:high]) - periods[low:high], periods[low:high]) + 1
            c = seam[node]
            level = np.minimum(np.log2(q).astype(np.int64), len(classes) - 1)
            a, b = (c, c + q) if right else (c - q - (1 << level), c - (1 << level))
            alike = classes[level, a] == classes[level, b]
            node, q, c = node[alike], q[alike], c[alike]
            a, b = (c, c + q) if right else (c - q, c)
            s = np.maximum(a - _common(classes, a, b, back=True), start[node])
            e = np.minimum(b + _common(classes, a, b, back=False), end[node])
            long = e - s >= np.maximum(LEAST, TIMES * q)
            found.append(np.stack([node, s, e, q])[:, long])
    return np.concatenate(found, axis=1)


def _maximal(s: np.ndarray, e: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Rows (start, end, period) in no other of the same period, with the smallest period
    of each stretch, by start and period."""
    order = np.lexsort((-e, s, q))
    s, e, q = s[order], e[order], q[order]
    reach = q * (int(e.max(initial=0)) + 1) + e
    new = np.ones(len(s), dtype=bool)
    new[1:] = reach[1:] > np.maximum.accumulate(reach)[:-1]
    s, e, q = s[new], e[new], q[new]
    order = np.lexsort((q, e, s))
    s, e, q = s[order], e[order], q[order]
    new = np.ones(len(s), dtype=bool)
    new[1:] = (s[1:] != s[:-1]) | (e[1:] != e[:-1])
    s, e, q = s[new], e[new], q[new]
    order = np.lexsort((q, s))
    return np.stack([s[order], e[order], q[order]])


def find_runs(ids: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Runs as columns (start, end, period) over the words ``ids`` of several texts, one
    after the other; ``text`` is the number of the text that each word belongs to."""
    places, symbols, segment = _segments(ids, text)
    if not len(places):
        return np.empty((3, 0), dtype=np.int64)
    sizes = np.unique(segment, return_counts=True)[1]
    classes = _classes(symbols, int(sizes.max()))
    applied, starts = re_pair(symbols.copy(), segment)
    applied = applied[:, np.argsort(applied[0], kind="stable")]
    rules, first, times = np.unique(applied[0], return_index=True, return_counts=True)
    node, s, e, q = _at_seams(classes, applied[1:, first])
    # To every place that the rule derives.
    count = times[node]
    row = np.repeat(np.arange(len(node)), count)
    place = first[node[row]] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    shift = applied[1, place] - applied[1, first[node[row]]]
    # Symbol k of a segment starts the right half of a node as wide as its lowest bit.
    own = segment[starts]
    head = np.searchsorted(own, own)
    k = np.arange(len(starts)) - head
    inner = k > 0
    width, g = (k & -k)[inner], np.flatnonzero(inner)
    stop = np.append(starts, len(symbols))[np.minimum(g + width, np.searchsorted(own, own[inner], side="right"))]
    _, s2, e2, q2 = _at_seams(classes, np.stack([starts[g - width], starts[g], stop]))
    runs = _maximal(np.concatenate([s[row] + shift, s2]), np.concatenate([e[row] + shift, e2]), np.concatenate([q[row], q2]))
    runs[1] = places[runs[1] - 1] + 1
    runs[0] = places[runs[0]]
    return runs


def _collapsed(terms: list[bytes], runs: np.ndarray) -> str:
    """The words joined by a space, without what follows the first period of a run."""
    if runs.size:
        depth = np.zeros(len(terms) + 1, dtype=np.int64)
        np.add.at(depth, runs[0] + runs[2], 1)
        np.add.at(depth, runs[1], -1)
        terms = [terms[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
    return b" ".join(terms).decode()


def runs_of_texts(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, str]]:
    """For each text its runs, as columns (start, end, period) in numbers of words, and the
    collapsed text."""
    chunk: list[list[bytes]] = []

    def results() -> Iterator[tuple[np.ndarray, str]]:
        known: dict[bytes, int] = defaultdict()
        known.default_factory = known.__len__
        sizes = np.array([len(t) for t in chunk])
        ids = np.fromiter((known[w] for t in chunk for w in t), dtype=np.int64, count=int(sizes.sum()))
        runs = find_runs(ids, np.repeat(np.arange(len(chunk)), sizes))
        firsts = np.cumsum(sizes) - sizes
        cuts = np.searchsorted(runs[0], np.append(firsts, sizes.sum()))
        for i, terms in enumerate(chunk):
            own = runs[:, cuts[i]:cuts[i + 1]] - np.array([[firsts[i]], [firsts[i]], [0]])
            yield own, _collapsed(terms, own)

    held = 0
    for text in texts:
        terms = words(text.encode() if text else None)
        if held and held + len(terms) > CHUNK:
            yield from results()
            chunk.clear()
            held = 0
        chunk.append(terms)
        held += len(terms)
    if chunk:
        yield from results()


def _find(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        for first in range(0, len(rows), ROWS):
            part = rows.iloc[first:first + ROWS]
            found = [([{"start": s, "length": e - s, "period": q} for s, e, q in runs.T.tolist()], collapsed)
                     for runs, collapsed in runs_of_texts(part["text"])]
            yield pd.DataFrame(found, columns=["runs", "collapsed"]).assign(key=part["key"].to_numpy())


def word_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, runs and collapsed for every row of ``docs``.

    ``runs`` is an array of start, length and period in words, by start and then period;
    ``collapsed`` has the words joined by a space, without the repeats in runs. Null and
    empty texts have no runs and collapse to an empty text."""
    share_package(docs.sparkSession)
    schema = "runs array<struct<start:bigint, length:bigint, period:bigint>>, collapsed string, key " \
        + docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(_find, schema) \
        .select(F.col("key").alias(key), "runs", "collapsed")

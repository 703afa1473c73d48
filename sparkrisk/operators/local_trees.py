"""Boosted trees and random forests on a block of rows in memory.

For training sets of bounded size: one Spark task, or the driver, holds the rows, and
Spark spreads whole fits (settings, folds) or the trees of a forest over the executors.
Features are cut at their own distinct values, or at quantiles, and trees grow by levels.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

#: Rows that go down a tree at once; they stay in the processor's cache.
SLICE = 8192
#: Sums of derivatives that are compared at once, for the same reason.
CELLS = 32_768


@dataclass
class Tree:
    """Nodes by number from 0, the root. Leaves have feature -1."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray  # the right child follows
    value: np.ndarray
    gain: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        inner = self.feature >= 0
        # Leaves lead to themselves, so that all rows take as many steps as the deepest.
        feature, threshold = np.where(inner, self.feature, 0), np.where(inner, self.threshold, np.inf)
        left = np.where(inner, self.left, np.arange(len(inner)))
        depth, level = 0, np.zeros(1, dtype=np.int64)
        while len(level := level[inner[level]]):
            level, depth = np.concatenate([left[level], left[level] + 1]), depth + 1
        found = np.empty(len(x), dtype=np.int64)
        for first in range(0, len(x), SLICE):
            part = x[first:first + SLICE]
            cells, start, node = part.ravel(), np.arange(len(part)) * x.shape[1], np.zeros(len(part), dtype=np.int64)
            for _ in range(depth):
                node = left.take(node) + (cells.take(start + feature.take(node)) > threshold.take(node))
            found[first:first + SLICE] = node
        return self.value[found]

    def pack(self) -> bytes:
        """Features of all nodes, thresholds and gains of splits, values of leaves."""
        inner = self.feature >= 0
        parts = self.feature.astype(np.int16), self.threshold[inner], self.gain[inner], self.value[~inner]
        return len(inner).to_bytes(8, "little") + b"".join(part.tobytes() for part in parts)

    @classmethod
    def unpack(cls, packed: bytes) -> Tree:
        n = int.from_bytes(packed[:8], "little")
        feature = np.frombuffer(packed, np.int16, n, 8).astype(np.int64)
        inner = feature >= 0
        splits = np.count_nonzero(inner)
        numbers = np.frombuffer(packed[8 + 2 * n:], np.float64)
        threshold, gain, left = np.zeros(n), np.zeros(n), np.zeros(n, dtype=np.int64)
        threshold[inner], gain[inner] = numbers[:splits], numbers[splits:2 * splits]
        left[inner] = 1 + 2 * np.arange(splits)  # as nodes are numbered by level
        leaves = numbers[2 * splits:].reshape(n - splits, -1)
        value = np.zeros((n, leaves.shape[1]))
        value[~inner] = leaves
        return cls(feature, threshold, left, value if leaves.shape[1] > 1 else value[:, 0], gain)


class PackedTrees(Sequence):
    """Trees that take little memory and are unpacked one at a time."""

    def __init__(self, packed: list[bytes]):
        self.packed = packed

    def __len__(self) -> int:
        return len(self.packed)

    def __getitem__(self, i: int) -> Tree:
        return Tree.unpack(self.packed[i])


def _cuts(column: np.ndarray, bins: int | None) -> np.ndarray:
    """The values that split a feature: all distinct ones but the last, or those that cut
    it into ``bins`` of about equally many rows if there are more."""
    values = np.unique(column)
    if bins and len(values) > bins:
        return np.setdiff1d(np.quantile(column, np.arange(1, bins) / bins, method="lower"), values[-1])
    return values[:-1]


@dataclass
class Blocks:
    """Features as positions among their cuts, numbered through all features."""

    cuts: list[np.ndarray]
    bins: np.ndarray
    starts: np.ndarray
    feature_of: np.ndarray
    values: np.ndarray  # the cut above each bin; the last bin of a feature has none
    columns: np.ndarray  # the bins of each feature, numbered from 0, in a row of their own

    @classmethod
    def of(cls, x: np.ndarray, bins: int | None = None) -> Blocks:
        cuts = [_cuts(x[:, j], bins) for j in range(x.shape[1])]
        widths = np.array([len(c) + 1 for c in cuts])
        starts = np.cumsum(widths) - widths
        columns = np.stack([np.searchsorted(c, x[:, j]).astype(np.int32) for j, c in enumerate(cuts)])
        return cls(cuts, columns.T.astype(np.int64) + starts, starts, np.repeat(np.arange(len(cuts)), widths),
                   np.concatenate([np.append(c, np.nan) for c in cuts]), columns)

    def usable(self, allowed: np.ndarray) -> np.ndarray:
        """Bins of the allowed features that have a cut above them."""
        return np.isin(self.feature_of, allowed) & ~np.isnan(self.values)


def _gain(gl, hl, total_g, total_h, reg_lambda: float, min_child_weight: float):
    """Gain of cuts with ``gl`` and ``hl`` below them; -inf where a side weighs too little."""
    gr, hr, least = total_g - gl, total_h - hl, max(min_child_weight, 1e-12)
    score = gl**2 / (hl + reg_lambda) + gr**2 / (hr + reg_lambda) - total_g**2 / (total_h + reg_lambda)
    return np.where((hl >= least) & (hr >= least), score, -np.inf)


def _by_table(data: Blocks, rows, at, allowed, g, h, total_g, total_h, reg_lambda, min_child_weight):
    """The best cut of every node, as (node, bin, G below, H below, gain), from a table of
    all bins for every node. Nodes without a cut are left out."""
    count, size = len(total_g), len(data.feature_of)
    tables = np.zeros((2, count, size))
    own = [w.take(rows) for w in (g, h)]
    # Memory is used again for each feature, as fresh memory takes longer than the sums.
    bin_of, index, offset, offset_width = np.empty(len(rows), dtype=np.int32), np.empty_like(at), np.empty_like(at), 0
    for f in allowed:
        start, width = data.starts[f], len(data.cuts[f]) + 1
        if width != offset_width:
            np.multiply(at, width, out=offset)
            offset_width = width
        np.add(offset, data.columns[f].take(rows, out=bin_of, mode="clip"), out=index)
        for table, w in zip(tables, own, strict=True):
            table[:, start:start + width] = np.bincount(index, w, count * width).reshape(count, width)
    bins = np.flatnonzero(data.usable(allowed))
    if not len(bins):
        return (np.empty(0, dtype=np.int64),) * 2 + (np.empty(0),) * 3
    before = data.starts[data.feature_of[bins]] - 1
    best, step = [], max(1, CELLS // size)
    for first in range(0, count, step):
        own = slice(first, first + step)
        gl, hl = ((run := np.cumsum(table[own], axis=1)).take(bins, axis=1) - np.where(before >= 0, run.take(before, axis=1), 0.0) for table in tables)
        score = _gain(gl, hl, total_g[own, None], total_h[own, None], reg_lambda, min_child_weight)
        node, top = np.arange(len(score)), score.argmax(axis=1)
        best.append((first + node, bins[top], gl[node, top], hl[node, top], score[node, top]))
    return tuple(np.concatenate(part) for part in zip(*best, strict=True))


def _by_rows(data: Blocks, rows, at, allowed, g, h, total_g, total_h, reg_lambda, min_child_weight):
    """The same for small nodes, from the sorted values of their rows."""
    size = len(data.feature_of)
    key = (at[:, None] * size + data.bins[rows][:, allowed]).ravel()
    order = np.argsort(key)
    key, cell = key[order], rows[order // len(allowed)]
    node, value = np.divmod(key, size)
    group = node * len(data.cuts) + data.feature_of[value]
    fresh = np.r_[True, group[1:] != group[:-1]]
    cut = np.flatnonzero((key[1:] != key[:-1]) & ~fresh[1:])
    start = np.flatnonzero(fresh)[np.cumsum(fresh)[cut] - 1]
    gl, hl = ((run := np.cumsum(w[cell]))[cut] - np.where(start > 0, run[start - 1], 0.0) for w in (g, h))
    node, value = node[cut], value[cut]
    score = _gain(gl, hl, total_g[node], total_h[node], reg_lambda, min_child_weight)
    best = first_best(score, node)
    return node[best], value[best], gl[best], hl[best], score[best]


def first_best(score: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Where each group has its greatest score first; the rows of a group lie together."""
    if not len(score):
        return np.empty(0, dtype=np.int64)
    start = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    top = np.repeat(np.maximum.reduceat(score, start), np.diff(np.r_[start, len(score)]))
    best = np.flatnonzero(score == top)
    return best[np.r_[True, group[best][1:] != group[best][:-1]]]


def grow_tree(data: Blocks, g: np.ndarray, h: np.ndarray, rows: np.ndarray, allowed: np.ndarray, depth: int,
              reg_lambda: float, gamma: float, min_child_weight: float) -> Tree:
    """One regression tree on first and second derivatives ``g`` and ``h``.

    A node is split where G_l^2/(H_l+lambda) + G_r^2/(H_r+lambda) - G^2/(H+lambda), the
    gain, is largest, if that exceeds ``gamma`` and both sides weigh enough. Ties go to
    the earlier feature, then to the smaller value.
    """
    at, cells = np.zeros(len(rows), dtype=np.int64), data.columns.ravel()  # place among the nodes of the level
    total_g, total_h, first, levels = np.array([g[rows].sum()]), np.array([h[rows].sum()]), 0, []
    for level in range(depth + 1):
        n = len(total_g)
        feature, threshold, left, gain = np.full(n, -1), np.zeros(n), np.zeros(n, dtype=np.int64), np.zeros(n)
        levels.append((feature, threshold, left, -total_g / (total_h + reg_lambda + 1e-12), gain))
        first += n
        # Nodes that weigh enough for two sides.
        wide = np.flatnonzero(total_h >= 2 * min_child_weight * (1 - 1e-9))
        if len(wide) < n:
            place = np.full(n, -1)
            place[wide] = np.arange(len(wide))
            at = place[at]
            rows, at = rows[at >= 0], at[at >= 0]
        if level == depth or not len(rows):
            break
        search = _by_table if len(wide) * len(data.feature_of) < 4 * len(rows) * len(allowed) else _by_rows
        node, cut, gl, hl, score = search(data, rows, at, allowed, g, h, total_g[wide], total_h[wide], reg_lambda, min_child_weight)
        better = score > max(gamma, 1e-9)
        node, cut, gl, hl, score = (v[better] for v in (node, cut, gl, hl, score))
        if not len(node):
            break
        split = wide[node]
        feature[split], gain[split], threshold[split] = data.feature_of[cut], score, data.values[cut]
        left[split] = first + 2 * np.arange(len(split))
        place, limit, column = np.full(len(wide), -1), *np.zeros((2, len(wide)), dtype=np.int64)
        place[node], limit[node], column[node] = 2 * np.arange(len(split)), cut - data.starts[feature[split]], feature[split] * len(data.bins)
        if len(node) < len(wide):
            kept = place.take(at) >= 0
            rows, at = rows[kept], at[kept]
        at = place.take(at) + (cells.take(column.take(at) + rows) > limit.take(at))
        total_g, total_h = (np.stack([low, total[split] - low], axis=1).ravel() for low, total in ((gl, total_g), (hl, total_h)))
    return Tree(*(np.concatenate(part) for part in zip(*levels, strict=True)))


@dataclass
class LocalBoost:
    """Trees by round and class; their values already hold the learning rate."""

    classes: int
    rounds: list[list[Tree]]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probabilities, one row for each row of ``x``."""
        margin = np.zeros((len(x), self.classes))
        for trees in self.rounds:
            for c, tree in enumerate(trees):
                margin[:, c] += tree.predict(x)
        return softmax(margin)

    def importances(self, features: int) -> np.ndarray:
        """Share of every feature in the mean gain per split, adding up to 1."""
        total, count = np.zeros(features), np.zeros(features)
        for tree in (t for trees in self.rounds for t in trees):
            inner = tree.feature >= 0
            np.add.at(total, tree.feature[inner], tree.gain[inner])
            np.add.at(count, tree.feature[inner], 1)
        mean = total / np.maximum(count, 1)
        return mean / mean.sum() if mean.sum() else mean


def softmax(margin: np.ndarray) -> np.ndarray:
    p = np.exp(margin - margin.max(axis=1, keepdims=True))
    return p / p.sum(axis=1, keepdims=True)


def fit_local_boost(x: np.ndarray, y: np.ndarray, classes: int, rounds: int = 100, depth: int = 6,
                    learning_rate: float = 0.3, reg_lambda: float = 1.0, gamma: float = 0.0,
                    min_child_weight: float = 1.0, subsample: float = 1.0, colsample: float = 1.0,
                    seed: int = 42, bins: int | None = None) -> LocalBoost:
    """Boosted trees for the classes 0 to ``classes`` - 1: each round grows one tree for
    every class on the derivatives of the softmax loss. A feature with more than ``bins``
    values is cut at quantiles only."""
    rng = np.random.default_rng(seed)
    data, n, features = Blocks.of(x, bins), len(x), x.shape[1]
    hot = np.eye(classes)[y]
    margin = np.zeros((n, classes))
    out = []
    for _ in range(rounds):
        p = softmax(margin)
        g, h = p - hot, np.maximum(2 * p * (1 - p), 1e-16)
        trees = []
        for c in range(classes):
            rows = np.flatnonzero(rng.random(n) < subsample) if subsample < 1 else np.arange(n)
            allowed = np.sort(rng.permutation(features)[:max(1, int(colsample * features))])
            tree = grow_tree(data, g[:, c], h[:, c], rows, allowed, depth, reg_lambda, gamma, min_child_weight)
            tree.value *= learning_rate
            trees.append(tree)
            margin[:, c] += tree.predict(x)
        out.append(trees)
    return LocalBoost(classes, out)


def grow_stump(x: np.ndarray, y: np.ndarray, weight: np.ndarray, classes: int, rng: np.random.Generator) -> Tree:
    """A tree of one split by Gini impurity on codes ``x`` (whole numbers from 0) of rows
    with a ``weight``. ``value`` holds the class shares of each node."""
    total, best = np.bincount(y, weight, classes), (1e-9, -1, 0, None)
    for f in rng.random(x.shape[1]).argsort():
        width = int(x[:, f].max(initial=0)) + 1
        lower = np.cumsum(np.bincount(x[:, f] * classes + y, weight, width * classes).reshape(width, classes), axis=0)
        # Values that occur, but for the last, have rows on both sides.
        cut = np.unique(x[:, f])[:-1]
        if len(cut):
            lower = lower[cut]
            upper = np.maximum(total - lower, 0.0)
            score = (lower**2).sum(axis=1) / lower.sum(axis=1) + (upper**2).sum(axis=1) / upper.sum(axis=1) - (total**2).sum() / total.sum()
            at = int(score.argmax())
            if score[at] > best[0]:
                best = float(score[at]), int(f), int(cut[at]), np.stack([total, lower[at], upper[at]])
    gain, feature, threshold, sums = best
    if feature < 0:
        return Tree(np.array([-1]), np.zeros(1), np.zeros(1, dtype=np.int64), total[None] / total.sum(), np.zeros(1))
    return Tree(np.array([feature, -1, -1]), np.array([threshold, 0.0, 0.0]), np.array([1, 0, 0]),
                sums / sums.sum(axis=1, keepdims=True), np.array([gain, 0.0, 0.0]))


def grow_class_tree(x: np.ndarray, y: np.ndarray, weight: np.ndarray, drawn: np.ndarray, tried: int, depth: int,
                    min_split: int, min_leaf: int, rng: np.random.Generator) -> Tree:
    """One classification tree by Gini impurity on codes ``x`` (whole numbers from 0).

    A row counts ``drawn`` times, and those of a class weigh ``weight`` each. Every node
    tries ``tried`` features at random. ``value`` holds the class shares of each node.

    Row counts of all classes are added up in one whole number, each in bits of its own,
    and a row is sorted as one number made of its node, code and place. Impurity drops most
    at an end of a stretch of rows of one class, so that only such cuts are weighed.
    """
    classes, rows = len(weight), np.flatnonzero(drawn)
    bits, code_bits, row_bits = (int(v).bit_length() for v in (drawn.sum(), x.max(initial=0), len(rows)))
    if classes * bits > 63 or 1 + 2 * row_bits + code_bits > 63:
        raise ValueError(f"{len(rows)} rows are too many for a tree in memory")
    shifts = np.arange(classes) * bits
    # Feature by feature, so that rows in order read memory in order.
    unit, kinds, cells, height = drawn << shifts[y], y.astype(np.int8), np.ascontiguousarray(x.T).ravel(), len(x)

    def by_class(packed: np.ndarray) -> list[np.ndarray]:
        return [packed >> s & (1 << bits) - 1 for s in shifts]

    def squares(counts: list[np.ndarray]) -> np.ndarray:
        """Squared weights of the classes by their sum."""
        masses = [c * w for c, w in zip(counts, weight, strict=True)]
        return sum(m * m for m in masses) / sum(masses)

    def best_cuts(codes: np.ndarray, at: np.ndarray, units: np.ndarray, kind: np.ndarray, totals: np.ndarray, parent: np.ndarray,
                  ends: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, ...]:
        """The best cut of each node by one feature: (node, code, rows below, drop of impurity)."""
        key = np.sort((at << code_bits + row_bits) + (codes.astype(np.int64) << row_bits) + np.arange(len(at)))
        place = key & (1 << row_bits) - 1
        key >>= row_bits
        kind = kind.take(place)
        changes = np.cumsum(np.r_[False, kind[1:] != kind[:-1]], dtype=np.int32)
        last = np.flatnonzero(np.r_[key[1:] != key[:-1], True])  # rows of each code
        first = np.r_[0, last[:-1] + 1]
        node = key.take(last) >> code_bits
        # Both codes beside a cut belong to one node, and their rows to several classes
        # or to the least rows of a side.
        useful = changes.take(last[1:]) > changes.take(first[:-1])
        if min_leaf > 1:
            useful |= (first[:-1] - np.r_[0, ends].take(node[:-1]) < min_leaf) | (ends.take(node[1:]) - last[1:] <= min_leaf)
        cut = np.flatnonzero(useful & (node[1:] == node[:-1]))
        run = np.cumsum(units.take(place))
        node, cut = node[cut], last[cut]
        found = []
        for i in range(0, len(cut), SLICE):
            own, here = node[i:i + SLICE], cut[i:i + SLICE]
            below = run.take(here) - before.take(own)
            low, high = by_class(below), by_class(totals.take(own) - below)
            score = squares(low) + squares(high) - parent.take(own)
            if min_leaf > 1:
                score[(sum(low) < min_leaf) | (sum(high) < min_leaf)] = -np.inf
            best = first_best(score, own)
            found.append((own[best], here[best], below[best], score[best]))
        if not found:
            return (np.empty(0, dtype=np.int64),) * 3 + (np.empty(0),)
        node, cut, below, score = (np.concatenate(part) for part in zip(*found, strict=True))
        best = first_best(score, node)
        return node[best], key[cut[best]] & (1 << code_bits) - 1, below[best], score[best]

    at, totals, levels, first = np.zeros(len(rows), dtype=np.int64), np.array([unit.sum()]), [], 0
    for level in range(depth + 1):
        n = len(totals)
        feature, threshold, left, gain = np.full(n, -1), np.zeros(n), np.zeros(n, dtype=np.int64), np.zeros(n)
        levels.append((feature, threshold, left, totals, gain))
        first += n
        if level == depth or not len(rows):
            break
        draws = rng.random((n, x.shape[1]))
        # Nodes of one class or of too few rows are done.
        counts = by_class(totals)
        size = sum(counts)
        open_ = (size >= max(min_split, 2 * min_leaf)) & (np.maximum.reduce(counts) < size)
        kept = open_[at]
        rows, at = rows[kept], at[kept]
        if not len(rows):
            break
        features = np.zeros((tried, n), dtype=np.int64)
        features[:, open_] = draws[open_].argsort(axis=1)[:, :tried].T
        own = np.where(open_, totals, 0)
        shared = (at, unit.take(rows), kinds.take(rows), totals, squares(counts), np.cumsum(np.bincount(at, minlength=n)), np.cumsum(own) - own)
        gain[:], below = 1e-9, np.zeros(n, dtype=np.int64)
        for tries in features:
            node, code, low, score = best_cuts(cells.take(tries.take(at) * height + rows), *shared)
            better = score > gain[node]
            node = node[better]
            feature[node], threshold[node], below[node], gain[node] = tries[node], code[better], low[better], score[better]
        split = np.flatnonzero(feature >= 0)
        gain[feature < 0] = 0
        if not len(split):
            break
        left[split] = first + 2 * np.arange(len(split))
        place = np.full(n, -1)
        place[split] = 2 * np.arange(len(split))
        kept = place[at] >= 0
        rows, at = rows[kept], at[kept]
        at = place.take(at) + (cells.take(feature.take(at) * height + rows) > threshold.take(at))
        totals = np.stack([below[split], totals[split] - below[split]], axis=1).ravel()
    feature, threshold, left, totals, gain = (np.concatenate(part) for part in zip(*levels, strict=True))
    sums = np.stack(by_class(totals), axis=1) * weight
    return Tree(feature, threshold, left, sums / np.maximum(sums.sum(axis=1, keepdims=True), 1e-300), gain)


def fit_forest_trees(x: np.ndarray, y: np.ndarray, classes: int, seeds: list[int], depth: int = 30, min_split: int = 2,
                     min_leaf: int = 1, bootstrap: bool = True) -> list[Tree]:
    """One tree for each of ``seeds``, of a forest in which all classes weigh the same.
    Nodes try the square root of the number of features. Features are any numbers."""
    values = [np.unique(x[:, j]) for j in range(x.shape[1])]
    codes = np.stack([np.searchsorted(v, x[:, j]).astype(np.int32) for j, v in enumerate(values)]).T
    sizes = np.bincount(y, minlength=classes)
    weight = len(y) / (max(1, np.count_nonzero(sizes)) * np.maximum(sizes, 1))
    trees = []
    for seed in seeds:
        rng = np.random.default_rng(seed)
        drawn = np.bincount(rng.integers(0, len(y), len(y)), minlength=len(y)) if bootstrap else np.ones(len(y), dtype=np.int64)
        tree = grow_class_tree(codes, y, weight, drawn, max(1, int(x.shape[1] ** 0.5)), depth, min_split, min_leaf, rng)
        for f in range(x.shape[1]):
            own = tree.feature == f
            tree.threshold[own] = values[f][tree.threshold[own].astype(np.int64)]
        trees.append(tree)
    return trees


@dataclass
class LocalForest:
    classes: int
    trees: Sequence[Tree]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Mean class shares of the leaves, one row for each row of ``x``."""
        return sum(t.predict(x) for t in self.trees) / len(self.trees)

    def importances(self, features: int) -> np.ndarray:
        """Mean over the trees of each feature's share in the drop of impurity."""
        total = np.zeros(features)
        for t in self.trees:
            inner = t.feature >= 0
            own = np.bincount(t.feature[inner], t.gain[inner], features)
            total += own / own.sum() if own.sum() else 0.0
        return total / total.sum() if total.sum() else total


def stable_order(key: np.ndarray) -> np.ndarray:
    """The places of ``key``, whole numbers from 0, in sorted order, equal ones as they come.
    Numbers that end in their place are sorted many times faster than places by a key."""
    bits = len(key).bit_length()
    if int(key.max(initial=0)).bit_length() + bits > 63:
        return np.argsort(key, kind="stable")
    return np.sort((key << bits) + np.arange(len(key))) & (1 << bits) - 1


def grow_value_tree(codes: np.ndarray, y: np.ndarray) -> Tree:
    """A full classification tree by Gini impurity for any number of classes.

    Splits until no node can be divided further. ``value`` holds the most frequent class
    of each node, the smallest of equally frequent ones. Sums over classes are kept up
    while the rows pass in order, so that their number costs nothing.
    """
    features, width, classes = codes.shape[1], int(codes.max(initial=0)) + 1, int(y.max(initial=0)) + 1
    rows, at, n, first = np.arange(len(y)), np.zeros(len(y), dtype=np.int64), 1, 0
    levels = []
    while n:
        feature, threshold, left, gain = np.full(n, -1), np.zeros(n), np.zeros(n, dtype=np.int64), np.zeros(n)
        found, count = np.unique(at * classes + y[rows], return_counts=True)
        order = np.lexsort((found, -count, found // classes))
        value = (found % classes)[order[np.r_[True, np.diff(found[order] // classes) > 0]]]
        levels.append((feature, threshold, left, value, gain))
        first += n
        size = np.bincount(at, minlength=n)
        squares = np.bincount(found // classes, count.astype(float) ** 2, n)
        keep = squares[at] < size[at].astype(float) ** 2  # rows of nodes with several classes
        rows, at = rows[keep], at[keep]
        if not len(rows):
            break
        key = ((at[:, None] * features + np.arange(features)) * width + codes[rows]).ravel()
        order = stable_order(key)
        key, cell = key[order], rows[order // features]
        group = key // width
        by_class = stable_order(group * classes + y[cell])
        kind = (group * classes + y[cell])[by_class]
        run = np.flatnonzero(np.r_[True, kind[1:] != kind[:-1]])
        length = np.diff(np.r_[run, len(kind)])
        seen, total = np.empty(len(key)), np.empty(len(key))
        seen[by_class] = np.arange(len(kind)) - np.repeat(run, length)  # earlier rows of the class below the cut
        total[by_class] = np.repeat(length, length)
        low, cross = np.cumsum(2 * seen + 1), np.cumsum(total)
        cut = np.flatnonzero((key[1:] != key[:-1]) & (group[1:] == group[:-1]))
        if not len(cut):
            break
        start = np.searchsorted(group, group[cut])
        low = low[cut] - np.where(start > 0, low[start - 1], 0.0)
        cross = cross[cut] - np.where(start > 0, cross[start - 1], 0.0)
        node, below = group[cut] // features, cut + 1 - start
        score = low / below + (squares[node] - 2 * cross + low) / (size[node] - below) - squares[node] / size[node]
        best = first_best(np.round(score, 9), node)
        split, chosen = node[best], cut[best]
        feature[split], threshold[split], gain[split] = group[chosen] % features, key[chosen] % width, score[best]
        left[split] = first + 2 * np.arange(len(split))
        place = np.full(n, -1)
        place[split] = 2 * np.arange(len(split))
        kept = place[at] >= 0
        rows, at = rows[kept], at[kept]
        at = place[at] + (codes[rows, feature[at]] > threshold[at])
        n = 2 * len(split)
    return Tree(*(np.concatenate(part) for part in zip(*levels, strict=True)))

"""Imputers, encoder and learners: the laws they promise, on built data."""

import random

import pytest

import numpy as np
from sparkrisk.operators.local_trees import fit_local_boost, softmax
from sparkrisk.operators.imputation import TreeImputer
from sparkrisk.sources import RISK_LEVELS


def _imputation_rows(n=400, seed=5):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        a, b = rnd.choice(["p", "q", "r"]), rnd.randint(0, 9)
        target = {"p": "Cook", "q": "Nurse", "r": " nurse"}[a] if b < 7 else "Driver"
        if i % 4 == 0:
            target = None
        rows.append((i, a, float(b), target))
    return rows


def test_tree_imputer_laws(spark):
    df = spark.createDataFrame(_imputation_rows(), "id long, a string, b double, t string")
    out = TreeImputer("t", ["a", "b"], ["a"]).fit(df).transform(df).persist()
    assert out.where("t IS NULL").count() == 0
    src = {r["id"]: r for r in df.collect()}
    for r in out.collect():
        s = src[r["id"]]
        if s["t"] is not None:
            assert r["t"] == s["t"]
        else:   # the planted rule is recovered
            assert r["t"] == ({"p": "Cook", "q": "Nurse", "r": " nurse"}[s["a"]]
                              if s["b"] < 7 else "Driver")


def test_tree_imputer_with_many_classes(spark):
    """Each of 500 values is a class, and a number with fine cut points decides."""
    rows = [(i, float(i % 1500), float(i % 1500 // 3) if i % 7 else None) for i in range(6000)]
    df = spark.createDataFrame(rows, "id long, x double, days double")
    out = TreeImputer("days", ["x"]).fit(df).transform(df)
    assert out.where("days is null or days != floor(x / 3)").count() == 0


def test_tree_imputer_follows_rules_of_two_predictors(spark, tmp_path):
    """No single split improves on this rule; the tree finds it all the same, and again
    after saving and loading."""
    rows = [(i % 2, i // 2 % 2, None if i % 7 == 0 else "same" if i % 2 == i // 2 % 2 else "other") for i in range(400)]
    df = spark.createDataFrame(rows, "a int, b int, t string")
    TreeImputer("t", ["a", "b"]).fit(df).save(str(tmp_path / "tree"))
    out = TreeImputer.load(spark, str(tmp_path / "tree")).transform(df)
    assert out.where("(t = 'same') != (a = b)").count() == 0


def _learning_rows(spark, n=900, seed=9):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        a, b = rnd.randint(0, 9), rnd.randint(0, 9)
        lvl = RISK_LEVELS[0] if a < 3 else (RISK_LEVELS[1] if b < 4 else RISK_LEVELS[2])
        rows.append(((0, i, 0), i, lvl, float(a), float(b)))
    return spark.createDataFrame(rows, "row_key struct<file:bigint,row:bigint,copy:int>, "
                                       "ID long, risk_level string, a double, b double")


def _plain_tree(x, g, h, depth, lam, gamma, least):
    """A regression tree by trying every split of every node, as nested tuples."""
    def score(mask):
        return g[mask].sum() ** 2 / (h[mask].sum() + lam)

    def grow(mask, left):
        best = (gamma, None)
        for j in range(x.shape[1]) if left else []:
            for cut in np.unique(x[mask, j])[:-1]:
                a, b = mask & (x[:, j] <= cut), mask & (x[:, j] > cut)
                gain = score(a) + score(b) - score(mask)
                if min(h[a].sum(), h[b].sum()) >= least and gain > best[0] + 1e-9:
                    best = (gain, (j, cut, a, b))
        if best[1] is None:
            return -g[mask].sum() / (h[mask].sum() + lam)
        j, cut, a, b = best[1]
        return j, cut, grow(a, left - 1), grow(b, left - 1)

    return grow(np.ones(len(g), dtype=bool), depth)


def _as_tuples(tree, rate, node=0):
    if tree.feature[node] < 0:
        return tree.value[node] / rate
    left = tree.left[node]
    return (tree.feature[node], tree.threshold[node], _as_tuples(tree, rate, left), _as_tuples(tree, rate, left + 1))


def _same(a, b):
    if isinstance(a, tuple) != isinstance(b, tuple):
        return False
    return a[:2] == b[:2] and _same(a[2], b[2]) and _same(a[3], b[3]) if isinstance(a, tuple) else abs(a - b) < 1e-9


@pytest.mark.parametrize("gamma", [0.0, 1.5])
def test_boosted_trees_equal_a_plain_booster(gamma):
    """Splits and leaves are those of a search over all splits, round by round."""
    rng = np.random.default_rng(4)
    x = rng.integers(0, 9, (150, 3)).astype(float)
    y = ((x[:, 0] > 4).astype(int) + (x[:, 1] + rng.integers(0, 3, 150) > 6)).astype(int)
    model = fit_local_boost(x, y, 3, rounds=4, depth=3, learning_rate=0.3, gamma=gamma)
    margin = np.zeros((150, 3))
    for trees in model.rounds:
        p = softmax(margin)
        for c, tree in enumerate(trees):
            plain = _plain_tree(x, p[:, c] - (y == c), 2 * p[:, c] * (1 - p[:, c]), 3, 1.0, gamma, 1.0)
            assert _same(_as_tuples(tree, 0.3), plain)
            margin[:, c] += tree.predict(x)


def _plain_class_tree(x, y, weight, depth):
    """Class shares of each row's leaf by trying every split of every node."""
    def impurity(rows):
        mass = np.bincount(y[rows], minlength=len(weight)) * weight
        return (mass**2).sum() / mass.sum(), mass / mass.sum()

    def grow(rows, left):
        best = (1e-9, None)
        for j in range(x.shape[1]) if left else []:
            for cut in np.unique(x[rows, j])[:-1]:
                a, b = rows[x[rows, j] <= cut], rows[x[rows, j] > cut]
                gain = impurity(a)[0] + impurity(b)[0] - impurity(rows)[0]
                if gain > best[0] + 1e-9:
                    best = (gain, (a, b))
        if best[1] is None:
            out[rows] = impurity(rows)[1]
        else:
            grow(best[1][0], left - 1), grow(best[1][1], left - 1)

    out = np.zeros((len(y), len(weight)))
    grow(np.arange(len(y)), depth)
    return out


def test_class_trees_equal_a_search_over_all_splits():
    from sparkrisk.operators.local_trees import Tree, grow_class_tree
    rng = np.random.default_rng(6)
    x, weight = np.stack([rng.permutation(120), rng.permutation(120)], axis=1), np.array([1.0, 2.5, 0.7])
    y = (x[:, 0] > 50).astype(int) + (x[:, 1] + rng.integers(0, 30, 120) > 70)
    tree = grow_class_tree(x, y, weight, np.ones(120, dtype=np.int64), 2, 3, 2, 1, rng)
    assert np.allclose(tree.predict(x), _plain_class_tree(x, y, weight, 3))
    packed = tree.pack()
    assert len(packed) < 30 * len(tree.feature) + 8  # large forests must fit the driver
    again = Tree.unpack(packed)
    assert (again.predict(x) == tree.predict(x)).all() and (again.left == tree.left).all() and (again.gain == tree.gain).all()


def _peak_bytes(work) -> int:
    import tracemalloc
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("leaf", [1, 3])
def test_class_trees_of_coarse_and_fine_features_take_little_memory(leaf):
    """Tasks that grow trees side by side share the machine's caches."""
    from sparkrisk.operators.local_trees import grow_class_tree
    rng = np.random.default_rng(3)
    n = 20_000
    x = np.stack([rng.permutation(n) if j % 2 else rng.integers(0, 5, n) for j in range(6)]).astype(np.int32).T
    y = (x[:, 1] > n / 2).astype(np.int64) + (x[:, 2] > 2)
    trees = []
    peak = _peak_bytes(lambda: trees.append(grow_class_tree(x, y, np.ones(3), np.ones(n, dtype=np.int64), 6, 12, 2, leaf, rng)))
    assert (trees[0].predict(x).argmax(axis=1) == y).all()
    assert peak < 300 * n


def test_boosted_trees_with_many_nodes_take_little_memory():
    rng = np.random.default_rng(4)
    x = rng.random((20_000, 8))
    y = ((x[:, 0] > 0.5).astype(int) + (rng.random(len(x)) > 0.6)).astype(np.int64)
    assert _peak_bytes(lambda: fit_local_boost(x, y, 3, rounds=1, depth=8, bins=256)) < 750 * len(x)


def test_stable_order_keeps_equal_keys_as_they_come():
    from sparkrisk.operators.local_trees import stable_order
    rng = np.random.default_rng(8)
    for most in (1, 50, 2**40, 2**62):
        key = rng.integers(0, most, 5000)
        assert (stable_order(key) == np.argsort(key, kind="stable")).all()
    assert len(stable_order(np.empty(0, dtype=np.int64))) == 0

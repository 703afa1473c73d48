"""Random search over model settings, scored by stratified k-fold weighted F1.

Settings are drawn with a seeded generator from the spaces below. Every fit of a setting
without one of the folds is a task of its own. Fold membership comes from
:func:`.splitting.stratified_folds`.
"""

from __future__ import annotations

import json
import random
from dataclasses import asdict

from pyspark.sql import DataFrame

from .learners import BoostParams, ForestParams, search_scores

SEED = 42
# Forest space: trees 100-499, depth from the list (None and 40 mean the
# deepest tree allowed), split minimum 2-10, leaf minimum 1-4, bootstrap or not.
FOREST_DEPTHS = [None, 10, 15, 20, 25, 30, 40]


def draw_forest_settings(n: int = 10, seed: int = SEED) -> list[ForestParams]:
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        depth = rng.choice(FOREST_DEPTHS)
        out.append(ForestParams(num_trees=rng.randint(100, 499),
                                max_depth=30 if depth is None or depth > 30 else depth,
                                min_samples_split=rng.randint(2, 10),
                                min_samples_leaf=rng.randint(1, 4),
                                bootstrap=rng.choice([True, False])))
    return out


def draw_boost_settings(n: int = 20, seed: int = SEED) -> list[BoostParams]:
    """Rounds 50-499, rate 0.01-0.31, depth 3-14, row and column sampling
    0.6-1.0, minimum child weight 1-9, gamma 0-5."""
    rng = random.Random(seed + 1)
    out = []
    for _ in range(n):
        out.append(BoostParams(rounds=rng.randint(50, 499),
                               learning_rate=0.01 + 0.3 * rng.random(),
                               max_depth=rng.randint(3, 14),
                               subsample=0.6 + 0.4 * rng.random(),
                               colsample=0.6 + 0.4 * rng.random(),
                               min_child_weight=float(rng.randint(1, 9)),
                               gamma=5.0 * rng.random()))
    return out


def random_search(kind: str, folded: DataFrame, features: list[str], settings: list,
                  n_folds: int = 5) -> DataFrame:
    """One row per setting: model, setting (1-based), params, mean_f1, std_f1, rank."""
    scores = search_scores(folded, features, settings, n_folds).groupby("setting")["f1"]
    mean, std = scores.mean(), scores.std(ddof=0)
    order = sorted(range(len(settings)), key=lambda i: (-mean[i], i))
    rows = [(kind, i + 1, json.dumps(asdict(s), sort_keys=True), float(mean[i]), float(std[i]), order.index(i) + 1)
            for i, s in enumerate(settings)]
    return folded.sparkSession.createDataFrame(
        rows, "model string, setting int, params string, mean_f1 double, std_f1 double, rank int")

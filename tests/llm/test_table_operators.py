"""Operators on whole tables, held against brute force on small built rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sparkrisk.llm.components import components
from sparkrisk.llm.mixing import mix_sources
from sparkrisk.llm.near_duplicates import near_duplicates
from sparkrisk.llm.neighbours import nearest


def _groups(links, nodes):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {n: root(n) for n in nodes}


def test_components(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(400, 460)] + [(7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    want = _groups(links, {n for x in links for n in x})
    assert {n: found.get(n, n) for n in want} == want
    assert components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_near_duplicates_equal_brute_force(spark):
    """Invented texts: exact copies, copies with changed, added and left out words, and
    texts that share a long passage only."""
    rng = random.Random(6)

    def word():
        return "w" + str(rng.randrange(4000))

    texts = []
    for _ in range(6):
        base = [word() for _ in range(rng.randrange(5, 120))]
        for _ in range(12):
            copy = [x for x in base if rng.random() > 0.01]
            copy = [word() if rng.random() < 0.02 else x for x in copy]
            texts.append(" ".join(copy))
        texts += [" ".join(base).upper()] * 2
    passage = " ".join(word() for _ in range(40))
    texts += [passage + " " + " ".join(word() for _ in range(rng.randrange(3, 60))) for _ in range(25)]
    texts += [None, "", " \n", "one", "ONE", "one two", "x y z x y z x y z"]
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and 100 * len(a & b) >= 80 * len(a | b)]
    want = _groups(links, range(len(texts)))
    df = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], "doc_id long, text string, same string, id int")
    found = {r.doc_id: r for r in near_duplicates(df, width=4).collect()}
    assert {i: r.component_id for i, r in found.items()} == want
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert near_duplicates(df.limit(0)).count() == 0


def test_mix_meets_its_targets(spark):
    """Small sources fill up at three times their size, the others share the rest."""
    rng = random.Random(7)
    rows = [(i, " ".join(["w"] * rng.randrange(1, 400)), s, 9) for i, s in enumerate(["a"] * 30 + ["b"] * 900 + ["c"] * 300 + [None] * 50)]
    rows += [(5000, None, "a", 9), (5001, "", "empty", 9)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    found = mix_sources(df).collect()
    sizes, weights = {}, {"a": 5, "b": 2, "c": 1, "empty": 5, None: 2}
    for r in found:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
    targets, full = {}, {}
    while True:
        rest = sum(sizes.values()) - sum(full.values())
        free = {s: w for s, w in weights.items() if s not in full}
        targets = full | {s: rest * w / sum(free.values()) for s, w in free.items()}
        over = {s: 3 * sizes[s] for s in free if targets[s] > 3 * sizes[s]}
        if not over:
            break
        full |= over
    taken = dict.fromkeys(sizes, 0)
    for r in found:
        assert 0 <= r.copies <= 3 and r.target == pytest.approx(targets[r.source])
        taken[r.source] += r.copies * r.size
    assert all(abs(taken[s] - targets[s]) <= 0.01 * targets[s] for s in sizes)
    assert len(found) == len(rows) and sorted(found) == sorted(mix_sources(df.repartition(3)).collect())
    assert mix_sources(df.limit(0)).count() == 0


def test_nearest_against_brute_force(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(700, 24))
    x[100:400] = x[:3].repeat(100, axis=0) + 0.05 * rng.normal(size=(300, 24))
    x[500:560] = x[500]  # equal vectors tie
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    odd = [(900, None, "x"), (920, [0.0] * 24, "x"), (940, [float("nan")] * 24, "x"), (960, [None] * 24, "x")]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, bucket string")
    found: dict = {}
    for r in nearest(df, df.where(F.col("vec_id") % 20 == 0), count=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    scores = x @ x.T
    hits = 0
    for q in range(0, 700, 20):
        order = [i for i in np.lexsort((np.arange(700), -np.round(scores[q], 9))) if i != q][:10]
        hits += len(set(order) & set(found[q]))
    assert set(found) == set(range(0, 700, 20)) and hits >= 0.9 * 350
    assert found[520] == [i for i in range(500, 511) if i != 520][:10]
    few = df.where("vec_id < 5")
    assert nearest(few, few.where("vec_id = 0")).count() == 4
    assert nearest(df.limit(0), df.limit(0)).count() == 0


def test_pipeline_keeps_odd_rows_in_order(spark):
    """Nulls in every column, repeated rows, an empty text and columns with names that
    the stages use themselves. The address is made up for this test."""
    text = "the quick brown fox jumps over the lazy dog and writes to fox@mail.example.org about it"
    rows = [(1, text, "en", "a", 5), (1, text, "en", "a", 5), (2, text, None, None, None), (3, None, "en", "a", 0), (4, "", "en", "b", 0),
            (None, "a text without an id", "en", "b", 1), (5, "der schnelle braune fuchs springt über den faulen hund", "de", "b", 9),
            (5, "ein anderer text mit derselben nummer wie der vorige", "de", "b", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .withColumn("copies", F.lit("mine")).withColumn("id", F.lit("mine")).withColumn("found", F.lit(1))
    for table in (docs, docs.limit(0)):
        df = table
        for name, stage in corpus_pipeline.STAGES[:-1]:
            df = stage(spark, df, "").checkpoint() if spark.sparkContext.getCheckpointDir() else stage(spark, df, "")
            assert df.columns == docs.columns, name
            if table is docs and name == "near-duplicate removal":
                assert sorted((r.doc_id or 0) for r in df.collect()) == [0, 1, 5, 5]
            if table is docs and name == "personal data":
                assert "[EMAIL]" in df.where("doc_id = 1").first().text
        last = corpus_pipeline.STAGES[-1][1](spark, df, "")
        assert (last.count() > 0) == (table is docs) and last.where("not exact").count() == 0

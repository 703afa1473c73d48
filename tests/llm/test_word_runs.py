"""Periodic runs of words, held against a search over all periods."""

import random

import numpy as np
import pytest

from sparkrisk.llm import word_runs


def plain_runs(terms):
    """Every maximal stretch of every period, tried one after the other."""
    found = {}
    for q in range(1, len(terms) // 4 + 1):
        start = 0
        for i in range(q, len(terms) + 1):
            if i == len(terms) or terms[i] != terms[i - q]:
                if i - start >= max(6, 4 * q):
                    found.setdefault((start, i), q)
                start = i - q + 1
    return sorted((s, e, q) for (s, e), q in found.items())


def texts():
    """Invented texts: few different words, planted repeats of repeats, and odd ones."""
    rng = random.Random(11)
    out = [None, "", " \n", "a", "a a a a a", "a a a a a a", "x " * 500, "a b a b a b a b", "a b a b a b a", "é é\té é\né é z"]
    for _ in range(400):
        terms = [rng.choice("abcd"[:rng.randrange(1, 5)]) for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(4)):
            piece = terms[:rng.randrange(1, 9)] if rng.random() < 0.5 else [f"w{rng.randrange(50)}" for _ in range(rng.randrange(1, 40))]
            terms += piece * rng.randrange(1, 9) + piece[:rng.randrange(len(piece) + 1)] + terms[-5:]
        out.append(" ".join(terms))
    return out


@pytest.mark.parametrize("chunk, places", [(400_000, 1_000_000), (100, 50)])
def test_runs_equal_brute_force(monkeypatch, chunk, places):
    monkeypatch.setattr(word_runs, "CHUNK", chunk)
    monkeypatch.setattr(word_runs, "PLACES", places)
    every = texts()
    found = list(word_runs.runs_of_texts(every))
    assert len(found) == len(every)
    for text, (runs, collapsed) in zip(every, found, strict=True):
        terms = (text or "").split()
        want = plain_runs(terms)
        assert [tuple(r) for r in runs.T.tolist()] == sorted(want, key=lambda r: (r[0], r[2])), text
        gone = {i for s, e, q in want for i in range(s + q, e)}
        assert collapsed == " ".join(w for i, w in enumerate(terms) if i not in gone)


def test_grammar_derives_the_text():
    """Each place of a rule derives equal words, and no pair is left that repeats."""
    rng = np.random.default_rng(12)
    words = np.concatenate([np.tile(rng.integers(0, 9, 30), 7), rng.integers(0, 9, 300)])
    applied, starts = word_runs.re_pair(words.copy(), np.zeros(len(words), dtype=np.int64))
    bodies = {}
    for rule, start, seam, end in applied.T.tolist():
        assert start < seam < end
        assert bodies.setdefault(rule, (words[start:end].tolist(), seam - start)) == (words[start:end].tolist(), seam - start)
    left = [tuple(words[a:b]) for a, b in zip(starts, [*starts[1:], len(words)], strict=True)]
    pairs = list(zip(left, left[1:]))
    assert all(pairs.count(p) == 1 or p[0] == p[1] for p in pairs)


def test_table(spark):
    df = spark.createDataFrame([("a", "go on and on and on and on and on now", 1), ("b", None, 2), (None, "", 3)], "runs string, words string, key int")
    found = {r[0]: r for r in word_runs.word_runs(df, "runs", "words").toDF("id", "runs", "collapsed").collect()}
    assert [tuple(x) for x in found["a"].runs] == [(1, 9, 2)] and found["a"].collapsed == "go on and now"
    assert found["b"].runs == found[None].runs == [] and found["b"].collapsed == ""
    assert word_runs.word_runs(df.limit(0), "key", "words").count() == 0

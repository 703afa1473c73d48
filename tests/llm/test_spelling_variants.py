"""Spelling variants, held against a comparison of all words."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from sparkrisk.llm.spelling_variants import SuffixIndex, near_words, spelling_variants


def near(a, b):
    """Whether one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def vocabulary(rng, count, letters="abé"):
    return sorted({"".join(rng.choice(letters) for _ in range(rng.randrange(5, 10))) for _ in range(count)})


def test_index_finds_errors_before_the_exact_end():
    words = [w.encode("latin-1") for w in vocabulary(random.Random(13), 300)]
    words.sort()
    exact = np.array([len(w) - len(w) // 2 for w in words])
    query, entry = SuffixIndex(words).one_error(words, exact, np.ones(len(words), dtype=bool))
    found = set(zip(query.tolist(), entry.tolist(), strict=True))
    for i, a in enumerate(words):
        for j, b in enumerate(words):
            if near(a, b) and a[-exact[i]:] == b[-exact[i]:]:
                assert (i, j) in found, (a, b)
    assert all(near(words[i], words[j]) for i, j in found)


@pytest.mark.parametrize("index_words", [100_000, 40])
def test_near_words_equal_brute_force(spark, index_words):
    """Also where halves are shared by more words than an index takes."""
    words = vocabulary(random.Random(14), 400)
    df = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    found = [(r.word, r.near) for r in near_words(df, index_words).collect()]
    assert sorted(found) == sorted((a, b) for a in words for b in words if near(a, b))


def test_variants_equal_brute_force(spark):
    """Invented words; chains of forms, ties, capitals, null and empty texts."""
    rng = random.Random(15)
    texts = [None, "", "12 ÷× --", "Straße STRAße straße Strasse", "letter " * 9 + "lettre " * 3 + "LETTTER " * 4 + "lettters " * 3]
    pool = vocabulary(rng, 120, "abcÀ")
    texts += [", ".join(rng.choices(pool, weights=[2 ** (i % 9) for i in range(len(pool))], k=200)) for _ in range(30)]
    counts = Counter()
    for t in texts:
        counts.update(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    forms, near_count = {}, {}
    for w, n in words.items():
        others = sorted((-words[v], v) for v in words if near(w, v))
        near_count[w] = len(others)
        forms[w] = others[0][1] if others and -others[0][0] >= 2 * n else None
    df = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    rows = spelling_variants(df).collect()
    assert len(rows) == len(words) and any(forms.get(forms[w]) for w in words)
    for r in rows:
        root = r.word
        while forms[root]:
            root = forms[root]
        assert (r.n, r.n_near, r.form, r.form_n, r.root) == (
            words[r.word], near_count[r.word], forms[r.word], words.get(forms[r.word]), root)
    assert spelling_variants(df.limit(0)).count() == 0

"""Similar documents by shared signatures, held against a comparison of all pairs."""

import random
import tracemalloc

import numpy as np
import pandas as pd
import pytest

from sparkrisk.llm.jaccard_join import signatures, similar_documents
from sparkrisk.llm.set_links import _exact_links
from tests.llm.test_table_operators import _groups


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_always_share_a_signature(percent):
    rng = np.random.default_rng(16)
    met = 0
    for _ in range(3000):
        n = int(rng.integers(1, 200))
        a = rng.integers(0, 1 << 63, n).astype(np.uint64)
        gone, new = rng.integers(0, 2 + n // 8, 2)
        b = np.concatenate([a[gone:], rng.integers(0, 1 << 63, new).astype(np.uint64)])
        common = max(0, n - int(gone))
        if new + gone and len(b) and 100 * common >= percent * (n + new):
            met += 1
            assert set(signatures(a, percent).tolist()) & set(signatures(b, percent).tolist()), (n, gone, new)
    assert met > 500


def test_unlike_sets_seldom_share_a_signature():
    rng = np.random.default_rng(18)
    far = [set(signatures(rng.integers(0, 1 << 63, 60).astype(np.uint64), 90).tolist()) for _ in range(50)]
    assert not any(far[i] & far[j] for i in range(50) for j in range(i))


def test_groups_equal_brute_force(spark):
    """Invented texts: exact copies, chains of small edits, and texts that share most of
    a passage only."""
    rng = random.Random(17)

    def word():
        return "w" + str(rng.randrange(3000))

    texts = []
    for _ in range(8):
        base = [word() for _ in range(rng.randrange(4, 150))]
        for _ in range(15):
            texts.append(" ".join(base))
            base = [word() if rng.random() < 0.012 else x for x in base]
        texts.append(texts[-1].upper())
    passage = " ".join(word() for _ in range(60))
    texts += [passage + " " + " ".join(word() for _ in range(rng.randrange(1, 9))) for _ in range(30)]
    texts += [None, "", " \n", "one", "ONE", "one two", "x y x y x y x y"]
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i:i + 3]) for i in range(max(1, len(w) - 2))} if w else set())
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and 100 * len(a & b) >= 90 * len(a | b)]
    want = _groups(links, range(len(texts)))
    df = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], "doc_id long, text string, same string, id int")
    found = {r.doc_id: r for r in similar_documents(df, width=3, percent=90).collect()}
    assert {i: r.component_id for i, r in found.items()} == want
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert similar_documents(df.limit(0)).count() == 0


def test_blocks_of_long_sets_are_compared_in_little_memory():
    rng = np.random.default_rng(19)
    base = [np.unique(rng.integers(0, 1 << 62, 10_000)) for _ in range(64)]
    rows = pd.DataFrame({"id": range(64), "items": base})
    columns = pd.DataFrame({"id_b": range(64, 128), "items_b": [x[i * 50:] for i, x in enumerate(base)]})
    size = sum(x.nbytes for x in base)
    tracemalloc.start()
    found = _exact_links(80)(rows, columns)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sorted(zip(found["a"], found["b"], strict=True)) == [
        (i, 64 + i) for i, x in enumerate(base) if 100 * (len(x) - i * 50) >= 80 * len(x)]
    assert peak < 20 * size

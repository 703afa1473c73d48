"""Spelling variants: frequent words with the rarer ones that differ in one letter.

Of two words with one letter inserted, deleted or replaced, either the first or the last
half is the same. A word is therefore looked up in an FM-index of the vocabulary, words in
order with a delimiter behind each: the search starts at the delimiter, matches one half
exactly and goes on into the other with one error allowed, narrowing an interval of suffix
ranks at every letter. A second index of the mirrored words serves the search in the other
direction.

The vocabulary is spread over indexes of bounded size. Words go where their halves lead, so
that near words meet in one index; a half that very many words share is dealt over several.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrisk.session import checkpoint_root, new_run_dir, share_package

#: Words of one index, more or less, and words that are looked up at once.
INDEX_WORDS, ASKED = 50_000, 5_000


class SuffixIndex:
    """An FM-index of distinct words in ascending order, searched from the ends of words.
    Words are in Latin-1, where a letter is one byte."""

    def __init__(self, words: list[bytes]):
        text = np.frombuffer(b"\0".join(words) + b"\0", dtype=np.uint8).astype(np.int64)
        ends = np.flatnonzero(text == 0)
        # The delimiters sort by the words behind them; the first word follows the last.
        ranks = text + len(words)
        ranks[ends] = np.roll(np.arange(len(words)), -1)
        width = 1
        while width <= int(np.diff(ends, prepend=-1).max()):
            ranks = np.unique(ranks * (int(ranks.max()) + 1) + np.roll(ranks, -width), return_inverse=True)[1]
            width *= 2
        self.size = len(text)
        self.before = np.empty(self.size, dtype=np.int64)
        self.before[ranks] = np.roll(text, 1)
        self.rows = np.sort(self.before * (self.size + 1) + np.arange(self.size))
        self.letters = np.unique(text)[1:]
        self.words = len(words)

    def extend(self, letters: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intervals of the suffixes with one more letter in front."""
        base = letters * (self.size + 1)
        return np.searchsorted(self.rows, base + low), np.searchsorted(self.rows, base + high)

    def one_error(self, words: list[bytes], exact: np.ndarray, indexed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (number in ``words``, number in the index) of words with one error before
        the last ``exact`` letters. ``indexed`` tells which of ``words`` are in the index."""
        text = np.frombuffer(b"".join(words), dtype=np.uint8).astype(np.int64)
        sizes = np.array([len(w) for w in words])
        first = np.cumsum(sizes) - sizes
        query, left = np.arange(len(words)), sizes.copy()  # letters still to match
        low, high = np.zeros(len(words), dtype=np.int64), np.full(len(words), self.words)
        erred: list[np.ndarray] = []
        while len(query):
            free = left <= (sizes - exact)[query]
            if free.any():
                q, r, lo, hi = query[free], left[free], low[free], high[free]
                erred.append(np.stack([q, r - 1, lo, hi])[:, r > 0])  # a letter less
                # Letters in front of the interval: its own if they are few, else all.
                count = np.minimum(hi - lo, len(self.letters))
                at = np.repeat(np.arange(len(q)), count)
                offset = np.arange(len(at)) - np.repeat(np.cumsum(count) - count, count)
                few = (hi - lo <= len(self.letters))[at]
                letter = np.where(few, self.before[np.where(few, lo[at] + offset, 0)], self.letters[np.where(few, 0, offset)])
                at, letter = at[letter > 0], letter[letter > 0]
                lo, hi = self.extend(letter, lo[at], hi[at])
                q, r = q[at], r[at]
                other = (r > 0) & (letter != text[np.maximum(first[q] + r - 1, 0)])
                erred += [np.stack([q, r, lo, hi])[:, lo < hi], np.stack([q, r - 1, lo, hi])[:, (lo < hi) & other]]
            more = left > 0
            query, left, low, high = query[more], left[more] - 1, low[more], high[more]
            low, high = self.extend(text[first[query] + left], low, high)
            # An interval that holds only the word itself leads to no other.
            more = high - low > indexed[query]
            query, left, low, high = query[more], left[more], low[more], high[more]
        found = [np.empty((2, 0), dtype=np.int64)]
        query, left, low, high = np.concatenate(erred, axis=1) if erred else np.empty((4, 0), dtype=np.int64)
        while len(query):
            done = left == 0
            lo, hi = self.extend(np.zeros(int(done.sum()), dtype=np.int64), low[done], high[done])
            found.append(np.stack([query[done], lo])[:, lo < hi])
            query, left, low, high = query[~done], left[~done] - 1, low[~done], high[~done]
            low, high = self.extend(text[first[query] + left], low, high)
            more = low < high
            query, left, low, high = query[more], left[more], low[more], high[more]
        return tuple(np.unique(np.concatenate(found, axis=1), axis=1))


def _search(rows: pd.DataFrame) -> pd.DataFrame:
    """Near words of those that ask among those that are entries; all rows are of one side."""
    mirrored = bool(rows["mirrored"].iloc[0])
    rows = rows.groupby("word", as_index=False)[["n", "entry", "asks"]].max()
    rows["key"] = [w.encode("latin-1")[::-1 if mirrored else 1] for w in rows["word"]]
    entries = rows[rows["entry"]].sort_values("key")
    asking = rows[rows["asks"]]
    if entries.empty or asking.empty:
        return pd.DataFrame(columns=["word", "near", "near_n"])
    index, found = SuffixIndex(entries["key"].to_list()), []
    for first in range(0, len(asking), ASKED):
        part = asking.iloc[first:first + ASKED]
        sizes = part["key"].str.len().to_numpy()
        query, entry = index.one_error(part["key"].to_list(), sizes // 2 if mirrored else sizes - sizes // 2, part["entry"].to_numpy())
        found.append(pd.DataFrame({"word": part["word"].to_numpy()[query], "near": entries["word"].to_numpy()[entry],
                                   "near_n": entries["n"].to_numpy()[entry]}))
    return pd.concat(found)


def near_words(words: DataFrame, index_words: int = INDEX_WORDS) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for all pairs of different ``words`` (word, n) that
    one inserted, deleted or replaced letter turns into each other, both ways round. Words
    are distinct, of Latin-1 letters, and two letters long at least."""
    share_package(words.sparkSession)
    size = F.length("word")

    def places(mirrored: bool) -> list[Column]:
        """Where a word is an entry: under the half that a word of length m would share."""
        return [F.struct(F.lit(mirrored).alias("mirrored"), (size + d).alias("m"), (F.lit(d) == 0).alias("asks"), (
            F.left("word", F.floor((size + d) / 2).cast("int")) if mirrored else
            F.right("word", F.ceil((size + d) / 2).cast("int"))).alias("half")) for d in (-1, 0, 1)]

    placed = words.select("word", "n", F.inline(F.array(*places(False), *places(True)))) \
        .withColumn("key", F.xxhash64("mirrored", "m", "half")).drop("m", "half")
    # At most one row for every `index_words` entries.
    hot = placed.groupBy("key").count().where(F.col("count") > index_words) \
        .select("key", F.ceil(F.col("count") / index_words).cast("int").alias("blocks"))
    shards = -(-6 * words.count() // index_words) + 1
    # The entries of a hot half in block i meet its questions in block j.
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    cells = F.array_union(F.transform(every, lambda i: F.struct(i.alias("i"), F.col("own").alias("j"))),
                          F.transform(every, lambda j: F.struct(F.col("own").alias("i"), j.alias("j"))))
    rows = placed.join(F.broadcast(hot), "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))) \
        .withColumn("own", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")) \
        .select("word", "n", "mirrored", "key", "asks", "own", F.inline(cells)) \
        .select("word", "n", "mirrored", (F.col("i") == F.col("own")).alias("entry"),
                (F.col("asks") & (F.col("j") == F.col("own"))).alias("asks"),
                F.pmod(F.xxhash64("key", "i", "j"), F.lit(shards)).alias("shard"))
    return rows.groupBy("mirrored", "shard").applyInPandas(_search, "word string, near string, near_n long").distinct()


def words_of(texts: Column) -> Column:
    """The runs of letters of a text, one row each. Only A to Z become small letters."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.explode(F.regexp_extract_all(F.translate(texts, capitals, capitals.lower()), F.lit("[a-z\u00C0-\u00FF]+"), F.lit(0)))


def _roots(forms: DataFrame) -> DataFrame:
    """word and root, the last form that a chain of ``forms`` (word, form) leads to. Each
    step doubles the length of chain that is known."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        if joined.where("next is not null").isEmpty():
            return joined.select("word", "root")
        roots = joined.drop("next")


def spelling_variants(docs: DataFrame, text: str = "text", length: int = 5, least: int = 3,
                      index_words: int = INDEX_WORDS) -> DataFrame:
    """One row for every word of at least ``length`` letters that occurs ``least`` times.

    ``n`` counts occurrences and ``n_near`` the words one letter away. ``form`` is the most
    frequent of those, the first in code-point order of equals, if it occurs at least twice
    as often as the word, and ``form_n`` its count. ``root`` is where forms lead in the end.
    Null and empty texts have no words.
    """
    spark = docs.sparkSession
    share_package(spark)
    checkpoint_root(spark)
    folder = new_run_dir(spark, "spelling-variants")
    docs.select(words_of(F.col(text)).alias("word")).where(F.length("word") >= length) \
        .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least) \
        .write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    near = near_words(words, index_words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("best"))
    fits = -F.col("best.minus") >= 2 * F.col("n")
    words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(fits, F.col("best.near")).alias("form"),
        F.when(fits, -F.col("best.minus")).alias("form_n")).write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")
    return forms.join(_roots(forms.where("form is not null")), "word", "left") \
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

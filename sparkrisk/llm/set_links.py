"""Links between sets of word shingles that share a bucket, without all pairs of a bucket.

1. A document whose shingles occur in no other candidate can be linked with nothing
   if too few are left. Such documents drop out, and the same bound rejects pairs.
2. In every bucket all documents are held against one hub only, the one with the
   smallest share of shingles of its own. A document meets the hub that it shares most
   buckets with first, and others only if it is not of their component by then.
3. Only documents that did not join their hub are held against all that met the same
   hub. Blocks of full sets are compared, and only true links come out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrisk.llm.components import components
from sparkrisk.llm.words import hash_words, mix, word_hashes, words

#: Parts that a join is cut into where one key may hold a large share of the rows.
WAYS = 16
#: Words that two blocks of sets are compared on at a time, which bounds memory.
STRIP = 4096


def shingles(text: bytes | None, width: int, known: dict[bytes, int]) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``width`` words, letters A-Z in lower
    case. A shorter text is one run; a text without words has none."""
    terms = words(text.lower()) if text else []
    if not terms:
        return np.empty(0, dtype=np.uint64)
    hashes = hash_words(terms, known)
    if len(hashes) < width:
        hashes = np.concatenate([hashes, np.zeros(width - len(hashes), dtype=np.uint64)])
    count = len(hashes) - width + 1
    total = np.zeros(count, dtype=np.uint64)
    for i in range(width):
        total = mix(total + hashes[i:i + count])
    return np.unique(total)


def _sets(width: int):
    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = word_hashes()
        for rows in batches:
            for i in range(0, len(rows), 500):
                part = rows.iloc[i:i + 500]
                yield pd.DataFrame({"id": part["id"], "items": [
                    shingles(x, width, known).view(np.int64) for x in part["text"]]})
    return run


def _exact_links(percent: int):
    """Links between two blocks of sets, by counting what each pair has in common."""
    def run(rows: pd.DataFrame, columns: pd.DataFrame) -> pd.DataFrame:
        if rows.empty or columns.empty:
            return pd.DataFrame({"a": [], "b": []})
        words = np.intersect1d(*(np.concatenate(items.to_list()) for items in (rows["items"], columns["items_b"])))
        if not len(words):
            return pd.DataFrame({"a": [], "b": []})

        def places(items: pd.Series) -> tuple[np.ndarray, np.ndarray]:
            """Set and word of every item that is among ``words``, by word."""
            found, owner = np.concatenate(items.to_list()), np.repeat(np.arange(len(items)), items.str.len())
            at = np.minimum(np.searchsorted(words, found), len(words) - 1)
            hits = np.flatnonzero(words[at] == found)
            hits = hits[np.argsort(at[hits])]
            return owner[hits], at[hits]

        sides = [(len(items), *places(items)) for items in (rows["items"], columns["items_b"])]
        common = np.zeros((len(rows), len(columns)), dtype=np.float32)
        for first in range(0, len(words), STRIP):
            strips = []
            for count, owner, at in sides:
                part = slice(*np.searchsorted(at, (first, first + STRIP)))
                strips.append(np.zeros((count, STRIP), dtype=np.float32))
                strips[-1][owner[part], at[part] - first] = 1
            common += strips[0] @ strips[1].T
        union = np.add.outer(rows["items"].str.len().to_numpy(), columns["items_b"].str.len().to_numpy()) - common
        i, j = np.nonzero(common * 100 >= union * percent)
        a, b = rows["id"].to_numpy()[i], columns["id_b"].to_numpy()[j]
        return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)})[a != b]
    return run


def spread_join(df: DataFrame, small: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Join of ``df`` with one row or none of ``small`` for each key. The rows of a key in
    ``df`` are dealt over several tasks by their id."""
    ways = small.withColumn("way", F.explode(F.sequence(F.lit(0), F.lit(WAYS - 1))))
    return df.withColumn("way", F.pmod(F.xxhash64("id"), F.lit(WAYS)).cast("int")).join(ways, [on, "way"], how).drop("way")


def linked_groups(docs: DataFrame, buckets: DataFrame, texts: DataFrame, width: int, percent: int,
                  written: Callable[[str, DataFrame], DataFrame], likely: Column | None = None) -> DataFrame:
    """``node`` and ``component`` of the links between ``docs`` (id, n and more), whose sets
    of ``width`` words are distinct and have n elements.

    Two documents are linked if they share one of the ``buckets`` (id, bucket) and have at
    least ``percent`` hundredths of their union in common. ``texts`` has id and text,
    ``written`` stores a table under a name, and ``likely`` may rule out pairs with a hub
    from the columns of both documents, which end in _a and _b.
    """
    shared = written("shared", buckets.join(
        buckets.groupBy("bucket").agg(F.count("*").alias("c")).where("c > 1").select("bucket"), "bucket"))
    candidates = shared.select("id").distinct()
    sets = written("sets", texts.join(candidates, "id").mapInPandas(_sets(width), "id long, items array<long>"))
    alone = sets.select("id", F.explode("items").alias("item")).groupBy("item") \
        .agg(F.count("*").alias("c"), F.min("id").alias("id")).where("c = 1").groupBy("id").agg(F.count("*").alias("own"))
    # core: shingles that some other candidate has as well.
    members = written("members", docs.join(candidates, "id").join(alone, "id", "left")
                      .withColumn("core", F.col("n") - F.coalesce("own", F.lit(0))).drop("own")
                      .where(F.col("core") * 100 >= F.col("n") * percent))
    placed = shared.join(members.select("id", (F.col("core") / F.col("n")).alias("share")), "id")
    hubs = placed.groupBy("bucket").agg((-F.max(F.struct("share", (-F.col("id")).alias("minus")))["minus"]).alias("hub"))
    meetings = written("meetings", placed.join(hubs, "bucket").groupBy("id", "hub").agg(F.count("*").alias("times")))

    def linked(pairs: DataFrame) -> DataFrame:
        """Of pairs (id, hub), the links (a, b)."""
        pairs = pairs.where("id != hub").select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b")).distinct()
        for side in ("a", "b"):
            pairs = pairs.join(members.select(F.col("id").alias(side), *(
                F.col(c).alias(f"{c}_{side}") for c in members.columns if c != "id")), side)
        most = F.least("core_a", "core_b")
        pairs = pairs.where(most * 100 >= (F.col("n_a") + F.col("n_b") - most) * percent)
        if likely is not None:
            pairs = pairs.where(likely)
        pairs = pairs.select("a", "b", "n_a", "n_b")
        for side in ("a", "b"):
            pairs = pairs.join(sets.select(F.col("id").alias(side), F.col("items").alias(f"s_{side}")), side)
        common = F.size(F.array_intersect("s_a", "s_b"))
        return pairs.where(common * 100 >= (F.col("n_a") + F.col("n_b") - common) * percent).select("a", "b")

    def apart(groups: DataFrame) -> DataFrame:
        """Meetings with a hub of another component, with both components."""
        out = meetings
        for name in ("id", "hub"):
            out = out.join(groups.select(F.col("node").alias(name), F.col("component").alias(f"{name}_group")), name, "left") \
                .withColumn(f"{name}_group", F.coalesce(f"{name}_group", name))
        return out.where("id_group != hub_group")

    usual = meetings.where("id != hub").groupBy("id").agg(F.max_by("hub", F.struct("times", "hub")).alias("hub"))
    links = written("usual_links", linked(usual))
    links = written("hub_links", links.union(linked(apart(components(links, "a", "b")))))
    groups = components(links, "a", "b")

    # A document apart from its hub may belong to any document that met the same one.
    strangers = written("strangers", apart(groups).select(F.col("hub_group").alias("field"), "id").distinct())
    own = members.select("id").join(groups.select(F.col("node").alias("id"), "component"), "id", "left") \
        .select("id", F.coalesce("component", "id").alias("field"))
    others = written("others", spread_join(own, strangers.select("field").distinct(), "field").select("field", "id")
                     .union(strangers).distinct())
    blocks = strangers.groupBy("field").agg(F.ceil(F.count("*") / 128).alias("rows")) \
        .join(others.groupBy("field").agg(F.ceil(F.count("*") / 512).alias("columns")), "field")

    def dealt(df: DataFrame, own: str, across: str) -> DataFrame:
        """Each document in its block, once for every block that it meets."""
        return spread_join(df, blocks, "field").join(sets, "id").select(
            "field", "id", "items", F.pmod(F.xxhash64("id"), own).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(across) - 1)).alias(across))

    left = dealt(strangers, "rows", "columns").toDF("field", "id", "items", "rows", "columns")
    right = dealt(others, "columns", "rows").toDF("field_b", "id_b", "items_b", "columns_b", "rows_b")
    left_over = left.groupBy("field", "rows", "columns").cogroup(right.groupBy("field_b", "rows_b", "columns_b")) \
        .applyInPandas(_exact_links(percent), "a long, b long")
    return components(written("links", links.union(left_over.distinct())), "a", "b")

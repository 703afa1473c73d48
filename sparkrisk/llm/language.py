"""Language identification by prediction by partial matching (PPM).

For every language a tree of byte contexts holds how often each byte followed the two
bytes, the one byte or no byte before it. A byte that a context has not seen costs an
escape to the next shorter one; the shortest knows all 256. The counts are frozen after
training, so that the length of every (context, byte) in bits is fixed, and a text's
code length under a language is a sum over its bytes. The shortest code names the
language.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrisk.llm.words import held_by_worker
from sparkrisk.session import share_package

UNKNOWN = "und"
LETTER = re.compile(r"[^\W\d_]")
#: Documents of each language that the statistics are drawn from, at most (on average).
TRAINING_DOCUMENTS = 4000
#: Bytes that are counted at once, unless a single text has more.
COUNTED = 1_000_000


def _codes(text: str) -> np.ndarray:
    """Bytes of a text in lower case, behind two spaces."""
    return np.frombuffer(b"  " + text.lower().encode(), dtype=np.uint8)


def _escape(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities along the last axis. An escape counts as often as there are
    different bytes in the context, and passes on to the ``shorter`` one."""
    kinds = (counts > 0).sum(axis=-1, keepdims=True)
    total = np.maximum(counts.sum(axis=-1, keepdims=True) + kinds, 1)
    return np.where(counts > 0, counts / total, np.where(kinds > 0, kinds / total, 1.0) * shorter)


@dataclass
class ContextTrees:
    """Counts of three successive bytes for each language, as ``trigrams`` (first byte
    in the high bits) and ``counts``."""

    languages: list[str]
    trigrams: list[np.ndarray]
    counts: list[np.ndarray]
    _bits: tuple | None = field(default=None, repr=False)

    def __getstate__(self):
        return self.__dict__ | {"_bits": None}

    def bits(self) -> tuple[np.ndarray, np.ndarray]:
        """A class for each byte value, and the code length of the third byte for every
        three classes and language. Bytes that no language has seen share class 0."""
        if self._bits is None:
            seen = np.zeros(256, dtype=bool)
            for t in self.trigrams:
                for shift in (0, 8, 16):
                    seen[(t >> shift) & 255] = True
            classes = np.where(seen, np.cumsum(seen), 0)
            size = int(seen.sum()) + 1
            lengths = np.empty((size**3, len(self.languages)), dtype=np.float32)
            for i, (t, n) in enumerate(zip(self.trigrams, self.counts, strict=True)):
                full = np.zeros((size, size, size), dtype=np.float32)
                np.add.at(full, tuple(classes[(t >> shift) & 255] for shift in (16, 8, 0)), n)
                one = full.sum(axis=0)
                none = _escape(one.sum(axis=0), np.float32(1 / 256))
                lengths[:, i] = -np.log2(_escape(full, _escape(one, none))).ravel()
            self._bits = classes.astype(np.int64), lengths
        return self._bits

    def code_lengths(self, text: str) -> np.ndarray:
        """Bits that the whole text takes under each language."""
        classes, lengths = self.bits()
        size = int(classes.max()) + 1
        total = np.zeros(len(self.languages))
        codes = _codes(text)
        for i in range(0, len(codes) - 2, 1 << 16):
            c = classes[codes[i:i + (1 << 16) + 2]]
            total += lengths[(c[:-2] * size + c[1:-1]) * size + c[2:]].sum(axis=0, dtype=np.float64)
        return total

    def identify(self, text: str | None) -> tuple[str, float]:
        """The language with the shortest code, the earlier of equal ones, and its
        probability if all are equally frequent. ``und`` and 0 for texts without a
        letter, and where no language was learned."""
        if not self.languages or text is None or not LETTER.search(text):
            return UNKNOWN, 0.0
        lengths = self.code_lengths(text)
        best = int(lengths.argmin())
        return self.languages[best], float(1 / np.exp2(np.maximum(lengths[best] - lengths, -1000.0)).sum())


def _count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        for lang, texts in rows.groupby("lang")["text"]:
            held: list[np.ndarray] = []
            size = 0
            for i, text in enumerate(texts, 1):
                c = _codes(text).astype(np.int32)
                held.append((c[:-2] << 16) | (c[1:-1] << 8) | c[2:])
                size += len(c)
                if size > COUNTED or i == len(texts):
                    keys, n = np.unique(np.concatenate(held), return_counts=True)
                    yield pd.DataFrame({"lang": lang, "trigram": keys, "n": n})
                    held, size = [], 0


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                    documents: int = TRAINING_DOCUMENTS) -> ContextTrees:
    """Context trees of the languages in ``labelled``. Rows without text or language
    are left out. Where a language has more than ``documents`` rows, a share of them
    chosen by a hash of ``key`` is used, that many on average."""
    share_package(labelled.sparkSession)
    rows = labelled.select(F.xxhash64(key).alias("hash"), F.col(text).alias("text"), F.col(lang).alias("lang")) \
        .dropna()
    shares = rows.groupBy("lang").agg((documents / F.count("*")).alias("share"))
    sample = rows.join(F.broadcast(shares), "lang") \
        .where(F.pmod("hash", F.lit(1_000_000)) < F.col("share") * 1_000_000)
    # At most one row for every three bytes and language, whatever the input.
    grams = sample.select("lang", "text").mapInPandas(_count, "lang string, trigram int, n long") \
        .groupBy("lang", "trigram").agg(F.sum("n").alias("n")).toPandas().sort_values(["lang", "trigram"])
    groups = [(k, g) for k, g in grams.groupby("lang")]
    return ContextTrees([k for k, _ in groups], [g["trigram"].to_numpy(np.int64) for _, g in groups],
                        [g["n"].to_numpy(np.float32) for _, g in groups])


def identify_language(text: Column, trees: ContextTrees) -> Column:
    """A struct of lang and score for a text column."""
    spark = SparkSession.active()
    share_package(spark)
    name = hashlib.md5(b"".join(x.tobytes() for x in [*trees.trigrams, *trees.counts]), usedforsecurity=False).hexdigest()
    shared = spark.sparkContext.broadcast(trees)

    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        known = held_by_worker(name, lambda: shared.value)
        return pd.DataFrame([known.identify(x) for x in texts], columns=["lang", "score"])

    return identify(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document. A fifth of the documents, by a checksum
    of their id, is held out from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet") \
        .withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)
    trees = learn_languages(docs.where(~F.col("held_out")))
    return docs.select("doc_id", "held_out", identify_language(F.col("text"), trees).alias("found")) \
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")

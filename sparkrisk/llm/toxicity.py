"""Toxicity scores from boosted trees over dense features.

The features of a text are densities of lexicon words (alone, close to a second person
pronoun, and in disguise), capitals, punctuation and disguised words. The lexicon is a
short list of common insults and what the labelled texts add to it: words that are far
more frequent in toxic ones, and such beginnings of words, which also catch inflected
and compound forms. Isotonic calibration turns scores into probabilities.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrisk.llm.calibration import CalibratedTrees, fit_calibrated
from sparkrisk.session import share_package

#: Labelled documents that the trees learn from, at most (on average).
TRAINING_DOCUMENTS = 16_000
#: From this score on a text is called toxic.
THRESHOLD = 0.3

#: Values of a hash by which most texts without a given label are told apart. Every task gets those in use.
SLOTS = 1 << 20

#: Common insults.
INSULTS = frozenset("""
    asshole bastard bitch clown crap creep cretin cunt damn dickhead disgusting dumb dumbass dumbest fool freak
    fuck fucking garbage hideous idiot idiotic idiots imbecile jerk lame liar loser losers lunatic moron moronic
    morons nasty parasite pathetic pig prick psycho retard scum scumbag shit shitty shut sick slut stupid sucker
    sucks trash ugly useless vermin whore worthless
    arschloch depp dumm idioten schlampe abschaum connard idiote imbécile salaud imbécil estúpido idiota basura
""".split())
#: Second person pronouns in English, German, French and Spanish.
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine tu toi te ton ta tes vous usted tú ti".split())

WORD = re.compile(r"\w+")
#: Tried only where a run of letters starts, so that long runs take no longer than others.
DISGUISED = re.compile(r"(?<![^\W\d_])[^\W\d_]++(?:[@$!*0134578#]++[^\W\d_]++)++")
#: Signs and the letters that they stand for in disguised words.
LETTERS = str.maketrans({"@": "a", "4": "a", "$": "s", "5": "s", "!": "i", "1": "i", "0": "o", "3": "e", "7": "t", "8": "b"})
NEAR = 5
#: Letters in the beginning of a word; entries of a lexicon that end in * are beginnings.
STEM = 5

_KIND = np.zeros(256, dtype=np.int64)  # 1 capitals, 2 small letters, 3 other signs than letters, digits and white space
for _range, _kind in (((65, 91), 1), ((97, 123), 2), ((33, 48), 3), ((58, 65), 3), ((91, 97), 3), ((123, 127), 3)):
    _KIND[slice(*_range)] = _kind
FEATURES = ("hits", "hit_density", "distinct_hits", "near_second_person", "disguised_hits", "second_person_density",
            "capitals", "signs", "exclamations", "disguised_density", "log_words", "first_hit")


def text_features(text: str, lexicon: frozenset[str]) -> tuple[float, ...]:
    """The values of ``FEATURES`` for a whole text; zeros if it has no words."""
    words = WORD.findall(text.lower())
    if not words:
        return (0.0,) * len(FEATURES)
    hits = [i for i, w in enumerate(words) if w in lexicon or w[:STEM] + "*" in lexicon]
    persons = [i for i, w in enumerate(words) if w in SECOND_PERSON]
    near = 0
    if hits and persons:
        p = np.array(persons)
        at = np.searchsorted(p, hits)
        gaps = np.minimum(np.abs(p[np.minimum(at, len(p) - 1)] - hits), np.abs(p[np.maximum(at - 1, 0)] - hits))
        near = int((gaps <= NEAR).sum())
    disguised = DISGUISED.findall(text)
    unmasked = sum(w.lower().translate(LETTERS) in lexicon for w in disguised)
    kinds = np.bincount(_KIND[np.frombuffer(text.encode(), dtype=np.uint8)], minlength=4)
    n = len(words)
    return (len(hits), len(hits) / n, len({words[i] for i in hits}), near, unmasked, len(persons) / n,
            kinds[1] / max(1, kinds[1] + kinds[2]), kinds[3] / len(text), text.count("!") / n, len(disguised) / n,
            math.log1p(n), (hits[0] + 1) / n if hits else 0.0)


def _word_rows(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents by word, added up within a batch."""
    for rows in batches:
        counts: Counter = Counter()
        for text in rows["text"]:
            found = set(WORD.findall(text.lower()))
            counts.update(found)
            counts.update({w[:STEM] + "*" for w in found if len(w) > STEM})
        yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})


def _word_counts(texts: DataFrame, name: str) -> DataFrame:
    return texts.select("text").mapInPandas(_word_rows, "word string, n long").groupBy("word").agg(F.sum("n").alias(name))


def learn_lexicon(toxic: DataFrame, texts: DataFrame, share: float, size: int = 500, least: int = 5) -> frozenset[str]:
    """``INSULTS`` and the words and beginnings of words of at least ``least`` of the ``toxic`` texts that are ten
    times as likely in them as in clean ones, ``size`` at most, the most telling first.

    How often clean texts have a word follows from all ``texts``, of which the ``share`` is toxic, by
    subtraction, so that clean texts need not be told from unlabelled ones."""
    n_toxic, n_all = toxic.count() + 1, texts.count() + 1
    in_toxic = F.col("toxic") / float(n_toxic)
    in_clean = F.greatest((F.col("all") + 0.5) / float(n_all) - share * in_toxic, F.lit(0.5 / n_all)) / float(max(1 - share, 1e-9))
    found = _word_counts(toxic, "toxic").where(F.col("toxic") >= least).join(_word_counts(texts, "all"), "word") \
        .withColumn("odds", in_toxic / in_clean).where("odds >= 10") \
        .orderBy(F.desc(F.col("toxic") * F.log("odds")), "word").limit(size).collect()
    return INSULTS | {r["word"] for r in found}


def _labelled(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``texts`` whose id is in ``ids``. A text is moved for the comparison only if it shares one of the ``SLOTS``
    with an id that is wanted."""
    slot = F.pmod(F.xxhash64(F.col("id").cast("string")), F.lit(SLOTS))
    slots = ids.select(slot.alias("slot")).distinct()
    return texts.withColumn("slot", slot).join(F.broadcast(slots), "slot", "left_semi").drop("slot").join(ids, "id")


@dataclass
class ToxicityModel:
    lexicon: frozenset[str]
    trees: CalibratedTrees

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        x = np.array([text_features(t or "", self.lexicon) for t in texts], dtype=float)
        return self.trees.predict(x.reshape(-1, len(FEATURES)))


def learn_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic",
                   documents: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """A model of the labels 0 and 1 in ``toxic`` of ``labels``, which share ``key`` with ``docs``. Null texts are
    empty. The lexicon comes from all toxic documents and from all of ``docs``. Above ``documents`` labels, the
    trees learn from a share of them chosen by a hash of ``key``, that many on average."""
    spark = docs.sparkSession
    share_package(spark)
    texts = docs.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    marks = labels.select(F.col(key).alias("id"), F.col(toxic).cast("int").alias("toxic"), F.xxhash64(key).alias("hash")) \
        .where("toxic in (0, 1)")
    total, toxic_share = marks.agg(F.count("*"), F.coalesce(F.avg("toxic"), F.lit(0.0))).first()
    # Few texts are toxic and few are in the sample: only those are looked up.
    lexicon = learn_lexicon(_labelled(texts, marks.where("toxic = 1").select("id")), texts, toxic_share)
    sample = marks.where(F.pmod("hash", F.lit(1_000_000)) < documents / max(1, total) * 1_000_000)
    rows = texts.join(F.broadcast(sample), "id")

    def features(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([text_features(t, lexicon) for t in batch["text"]], columns=list(FEATURES), dtype=float) \
                .assign(toxic=batch["toxic"].to_numpy(), hash=batch["hash"].to_numpy())

    table = rows.mapInPandas(features, ", ".join(f"{f} double" for f in FEATURES) + ", toxic int, hash long") \
        .toPandas().sort_values(["hash", *FEATURES])
    return ToxicityModel(lexicon, fit_calibrated(
        table[list(FEATURES)].to_numpy(float), table["toxic"].to_numpy(np.int64), rounds=40, depth=4,
        learning_rate=0.15, min_child_weight=4.0))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability that each text is toxic."""
    spark = SparkSession.active()
    share_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(texts))

    return score(text)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document. A quarter of the documents, by a checksum of their
    id, is held out from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text") \
        .withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = learn_toxicity(docs.where(~F.col("held_out")), labels)
    return docs.select("doc_id", "held_out", toxicity(F.col("text"), model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))

"""Personal data in texts: e-mail and IP addresses, payment cards, phone numbers and more.

Four base kinds follow fixed formats with checks. Beside them, generators propose further
number-like spans, which may overlap, and boosted trees judge each by its format and the
words before it: national phone numbers, personal identity numbers and bank accounts.
The trees are trained on examples made by rules, and a span is taken from a calibrated
probability of ``THRESHOLD`` on.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrisk.llm.calibration import CalibratedTrees, fit_calibrated
from sparkrisk.session import share_package

#: These two match every run of signs that may begin an address, and have a group where one follows. No run is
#: then tried twice, however long it is.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
BASE = ("email", "ip", "card", "phone")

#: Generators of further candidates.
PROPOSALS = {
    "local_phone": re.compile(r"(?<![\w+.,-])\(?[0-9][0-9()\x20./-]{5,18}[0-9](?![\w.,-]?[0-9])"),
    "identity": re.compile(r"(?<![\w-])[0-9]{2,4}[\x20-][0-9]{2,4}[\x20-][0-9]{3,5}(?![\w-])"),
    "account": re.compile(r"(?<!\w)[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?!\w)"),
}
KINDS = (*BASE, *PROPOSALS)
#: Words that tell what a number is, by what they speak for.
CONTEXT = {
    "phone": "phone tel telephone call mobile cell fax telefon handy anrufen appel téléphone teléfono llamar móvil",
    "identity": "ssn social security identity passport insurance personal taxpayer ausweis steuernummer dni nif",
    "account": "iban account bank konto compte cuenta transfer",
    "other": "order invoice version page isbn item part serial model total price ticket article year date room no number",
}
_WORDS = {w: i for i, words in enumerate(CONTEXT.values()) for w in words.split()}
THRESHOLD = 0.9
#: Texts that are searched and returned at once.
PART = 500


def luhn(digits: str) -> bool:
    """Whether a row of digits ends in its Luhn check digit."""
    values = [int(d) for d in digits]
    return (sum(values[-1::-2]) + sum(sum(divmod(2 * d, 10)) for d in values[-2::-2])) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, rank of the kind, end) of the base kinds, leftmost matches first taken
    and then checked."""
    found = []
    if "@" in text:
        found += [(m.start(), 0, m.end()) for m in EMAIL.finditer(text) if m[1]]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text)
              if m[1] and all(int(p[-4:]) <= 255 and len(p.lstrip("0")) < 4 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = re.sub("[^0-9]", "", m[0])
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(found)


def candidate_features(kind: str, text: str, start: int, end: int) -> list[float]:
    """Format of a span and the telling words in the 40 characters before it."""
    span = text[start:end]
    groups = re.findall(r"[0-9]+", span)
    digits = "".join(groups)
    context = [0.0] * len(CONTEXT)
    for word in re.findall(r"[^\W\d_]+", text[max(0, start - 40):start].lower()):
        if word in _WORDS:
            context[_WORDS[word]] += 1
    compact = span.replace(" ", "")
    valid = kind == "account" and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1
    return [*(float(kind == k) for k in PROPOSALS), len(digits), len(groups), max(map(len, groups)), min(map(len, groups)),
            len(set(re.sub("[0-9A-Z]", "", span))), float(digits[0] == "0"), float("(" in span), float("-" in span),
            float("." in span), float("/" in span), float(valid), *context]


def _examples(count: int = 3000, seed: int = 42) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of invented spans: numbers in the formats of each kind, most
    of them after a word that fits, and numbers of other sorts."""
    rng = random.Random(seed)

    def digits(shape: str) -> str:
        return re.sub("#", lambda _: str(rng.randrange(10)), shape)

    def account() -> str:
        body = digits("################")
        return f"DE{98 - int(body + '131400') % 97:02d}{body}"

    right = {"local_phone": ["0## #######", "(###) ###-####", "0###/######", "###-###-####", "0# ## ## ## ##"],
             "identity": ["###-##-####", "### ## ####"], "account": [""]}
    wrong = {"local_phone": ["##.##.20##", "20##-##-##", "########", "#######", "## ### ###", "###/###", "##########", "# ### ###"],
             "identity": ["###-###-###", "20##-##-####", "## ## ###"], "account": ["AB########", "XK## #### ####"]}
    rows, labels = [], []
    while len(rows) < count:
        kind = rng.choice(list(PROPOSALS))
        good = rng.random() < 0.5
        span = (account() if kind == "account" and good else digits(rng.choice((right if good else wrong)[kind])))
        fitting = CONTEXT[{"local_phone": "phone"}.get(kind, kind)].split()
        words = fitting if good and (kind == "account" or rng.random() < 0.9) else [*CONTEXT["other"].split(), "the", "and", ""]
        # The same formats without a fitting word are no personal data.
        if not good and kind != "account" and rng.random() < 0.4:
            span = digits(rng.choice(right[kind]))
        text = f"{rng.choice(words)} {rng.choice(['', 'is ', ': '])}{span}"
        if (m := PROPOSALS[kind].search(text)) and re.search("[0-9]", m[0]):
            rows.append(candidate_features(kind, text, m.start(), m.end()))
            labels.append(int(good))
    return np.array(rows), np.array(labels)


@lru_cache(maxsize=1)
def candidate_model() -> CalibratedTrees:
    """The trees that judge candidates, the same in every process."""
    return fit_calibrated(*_examples(), rounds=30, depth=4, min_child_weight=2.0)


class Taken:
    """Stretches of a text that are taken, none of which overlap."""

    def __init__(self, spans: list[tuple[int, int, int]]):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, _, end in spans:  # by start
            if self.ends and start < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], end)
            else:
                self.starts.append(start)
                self.ends.append(end)

    def free(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end)
        return not before or self.ends[before - 1] <= start

    def take(self, start: int, end: int) -> None:
        at = bisect_left(self.starts, start)
        self.starts.insert(at, start)
        self.ends.insert(at, end)


def find_personal_data(texts: Iterable[str | None]) -> list[list[tuple[str, int, int]]]:
    """(kind, start, end) of the spans in each text, by start and then in the order of
    ``KINDS``; offsets count code points and ``end`` is exclusive. Null is empty.

    Candidates that overlap a base span or a more probable candidate are left out.
    """
    found, taken, features, places = [], [], [], []
    for i, text in enumerate(texts):
        text = text or ""
        found.append(base_spans(text))
        taken.append(Taken(found[i]))
        for kind, pattern in PROPOSALS.items():
            for m in pattern.finditer(text):
                if taken[i].free(m.start(), m.end()):
                    features.append(candidate_features(kind, text, m.start(), m.end()))
                    places.append((i, m.start(), KINDS.index(kind), m.end()))
    if features:
        scores = candidate_model().predict(np.array(features))
        for score, (i, start, rank, end) in sorted(zip(-scores, places, strict=True)):
            if -score >= THRESHOLD and taken[i].free(start, end):
                taken[i].take(start, end)
                found[i].append((start, rank, end))
    return [[(KINDS[rank], start, end) for start, rank, end in sorted(spans)] for spans in found]


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with each span replaced by its kind in brackets; of spans that overlap,
    the first names the whole stretch."""
    out, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def in_parts(batches: Iterable[pd.Series], work: Callable[[pd.Series], list]) -> Iterator[pd.Series]:
    """What ``work`` makes of each text, a few texts at a time, so that the results of a
    large batch are never held all at once."""
    for batch in batches:
        for first in range(0, len(batch), PART):
            yield pd.Series(work(batch.iloc[first:first + PART]), dtype=object)


def personal_data(text: Column) -> Column:
    """Spans of personal data, as an array of kind, start and end."""
    share_package(SparkSession.active())

    @F.pandas_udf("array<struct<kind:string, start:int, end:int>>")
    def find(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return in_parts(texts, lambda part: [[{"kind": k, "start": s, "end": e} for k, s, e in spans] for spans in find_personal_data(part)])

    return find(text)


def redacted(text: Column) -> Column:
    """The text with personal data replaced by the names of their kinds; null stays null."""
    share_package(SparkSession.active())

    @F.pandas_udf("string")
    def replace(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return in_parts(texts, lambda part: [None if t is None else redact(t, s) for t, s in
                                             zip(part, find_personal_data(part), strict=True)])

    return replace(text)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of the base kinds, a digest of their
    spans, and the spans of all kinds."""
    found = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", personal_data(F.col("text")).alias("found"))

    def joined(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda x: x["kind"] == F.lit(kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, BASE), F.sha2(joined(F.filter("found", lambda x: x["kind"].isin(*BASE))), 256)
                        .alias("base_sha256"), joined(F.col("found")).alias("spans"))

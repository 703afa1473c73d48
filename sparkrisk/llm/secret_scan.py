"""Secret scans over versioned texts with an incremental ledger.

Texts are addressed by their content: equal texts, whatever their path or version,
are one blob. A ledger on shared storage records which blob was scanned with which
version of the rules, and what was found. A scan reads the texts of the blobs that
the ledger lacks for the current rules, appends their findings, and joins the
findings of all blobs back to every path.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrisk.session import new_run_dir, share_package

#: Raise this whenever a rule below changes; earlier scans then count no longer.
RULES_VERSION = 2

ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
#: Every match of ASSIGN holds one of these in lower case, or in the fold of it.
ASSIGN_HINTS = ("passw", "secret", "token", "api")

#: kind -> (text that every match holds, pattern, least length)
PLAIN = {
    "access": ("AKIA", re.compile(r"AKIA[A-Z0-9]+"), 20),
    "hex": ("", re.compile(r"[0-9a-f]{24,}"), 24),
    "private_key": ("PRIVATE KEY", re.compile(r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"), 0),
    "web_token": ("eyJ", re.compile(r"\beyJ[\w-]{8,}\.[\w-]{8,}\.[\w-]{8,}"), 0),
    "url_login": ("://", re.compile(r"(?<=://)[^\s/:@]++:[^\s/:@]{3,}+(?=@)"), 0),
}
KINDS = ("assign", *PLAIN)

FINDINGS = "array<struct<kind:string, start:int, end:int>>"


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in ``text``, by start and then in the
    order of ``KINDS``; offsets count code points and ``end`` is exclusive."""
    found = []
    folded = text.lower()
    if any(hint in folded for hint in ASSIGN_HINTS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    for rank, (hint, pattern, least) in enumerate(PLAIN.values(), 1):
        if hint in text:
            found += [(m.start(), rank, m.end()) for m in pattern.finditer(text) if m.end() - m.start() >= least]
    return [(KINDS[rank], start, end) for start, rank, end in sorted(found)]


def _scan(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        yield pd.DataFrame({"blob": rows["blob"], "found": [
            [{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(x)] for x in rows["text"]]})


class BlobLedger:
    """Scanned blobs and their findings in the folder ``path``, which every
    executor must reach. One scan at a time may write to a ledger."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        share_package(spark)

    def scanned(self, rules: int = RULES_VERSION) -> DataFrame:
        """blob and found, for the blobs that were scanned with ``rules``. A scan
        that was repeated after a failure counts once."""
        schema = f"blob string, found {FINDINGS}, rules int"
        root = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        files = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not files.exists(root):
            return self.spark.createDataFrame([], schema).select("blob", "found")
        return self.spark.read.schema(schema).parquet(self.path).where(F.col("rules") == rules) \
            .select("blob", "found")

    def scan(self, versions: DataFrame, key: str, text: str = "text", rules: int = RULES_VERSION) -> DataFrame:
        """``key``, blob and found for every row of ``versions``, one for each path
        and version. Keys may repeat or be missing. Null texts count as empty.

        Only blobs that are new to the ledger have their text read by the rules,
        once each however many rows share them.
        """
        content = F.coalesce(F.col(text), F.lit(""))
        blobs = versions.select(F.col(key).alias("key_"), F.sha2(content, 256).alias("blob"))
        versions.select(F.sha2(content, 256).alias("blob"), content.alias("text")) \
            .join(self.scanned(rules).select("blob"), "blob", "left_anti").dropDuplicates(["blob"]) \
            .mapInPandas(_scan, f"blob string, found {FINDINGS}") \
            .withColumn("rules", F.lit(rules)).write.mode("append").parquet(self.path)
        known = self.scanned(rules).where(F.size("found") > 0)
        return blobs.join(known, "blob", "left").select(
            F.col("key_").alias(key), "blob", F.coalesce("found", F.expr(f"cast(array() as {FINDINGS})")).alias("found"))


def span_text(found: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.concat_ws(",", F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the three base kinds, a digest of their
    spans, and the spans of all kinds. Starts a ledger of its own."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = BlobLedger(spark, new_run_dir(spark, "secret-ledger")).scan(docs, "doc_id")
    base = F.filter("found", lambda x: x["kind"].isin("assign", "access", "hex"))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda x: x["kind"] == F.lit(kind))).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, ("assign", "access", "hex")), F.sha2(span_text(base), 256).alias("base_sha256"),
                        span_text(F.col("found")).alias("spans"))

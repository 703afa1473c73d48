"""Category and ordinal encoders fitted as vocabularies held in DataFrames.

A vocabulary is a long table ``(feature, nval, sval, code)``: numeric values
live in ``nval``, text in ``sval``; ``code`` is the zero-based dense rank of the
value in its column (numbers by value, text by Unicode code point, so 'Z' sorts
before 'a' and spelling variants stay separate). Ranks are computed with
range-partitioned buckets (see :mod:`.ranking`), so a vocabulary that grows
with the data is never sorted in one task.

Applying a vocabulary needs each column's value -> code lookup. The fitted
vocabulary sizes are known at fit time: a column with at most
``literal_limit`` values is held on the driver like any fitted model parameter
and applied as a map literal (no join); a larger one is joined, broadcast only
when its size is below ``broadcast_limit``, otherwise by a shuffle join.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .ranking import dense_rank_values

BROADCAST_LIMIT = 1_000_000
LITERAL_LIMIT = 20_000


def _is_text(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, T.StringType)


def to_value_long(df: DataFrame, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """(keep..., feature, nval, sval): one row per input row and column."""
    entries = []
    for c in columns:
        if _is_text(df, c):
            entries.append(f"'{c}', CAST(NULL AS DOUBLE), `{c}`")
        else:
            entries.append(f"'{c}', CAST(`{c}` AS DOUBLE), CAST(NULL AS STRING)")
    keep = keep or []
    return df.selectExpr(*[f"`{k}`" for k in keep],
                         f"stack({len(columns)}, {', '.join(entries)}) AS (feature, nval, sval)")


def fit_vocabulary(df: DataFrame, columns: list[str], with_counts: bool = False) -> DataFrame:
    """Distinct non-null values per column with their dense-rank code."""
    long = to_value_long(df, columns).where(F.col("nval").isNotNull() | F.col("sval").isNotNull())
    if with_counts:
        distinct = long.groupBy("feature", "nval", "sval").agg(F.count(F.lit(1)).alias("n_rows"))
    else:
        distinct = long.select("feature", "nval", "sval").distinct()
    ranked = dense_rank_values(distinct, "feature", ["nval", "sval"])
    return ranked.withColumn("code", F.col("code").cast("int"))


def label_encode(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column and distinct non-null text value: its sorted-position code
    and how many rows hold it."""
    vocab = fit_vocabulary(df, columns, with_counts=True)
    return vocab.select(F.col("feature").alias("column_name"), F.col("sval").alias("value"),
                        "code", F.col("n_rows").cast("long").alias("n_rows"))


class OrdinalEncoderModel:
    """Fitted per-column vocabularies; unseen values code as -1.

    A null codes as null when the fitted column held nulls, otherwise as -1.
    """

    def __init__(self, columns: list[str], vocab: DataFrame, had_null: dict[str, bool],
                 sizes: dict[str, int], text_columns: list[str],
                 broadcast_limit: int = BROADCAST_LIMIT, literal_limit: int = LITERAL_LIMIT):
        self.columns = columns
        self.vocab = vocab
        self.had_null = had_null
        self.sizes = sizes
        self.text_columns = text_columns
        self.broadcast_limit = broadcast_limit
        self.literal_limit = literal_limit
        self._literals: dict[str, tuple[list, list]] | None = None

    @classmethod
    def fit(cls, df: DataFrame, columns: list[str], broadcast_limit: int = BROADCAST_LIMIT,
            literal_limit: int = LITERAL_LIMIT) -> "OrdinalEncoderModel":
        spark = df.sparkSession
        long = to_value_long(df, columns)
        is_null = F.col("nval").isNull() & F.col("sval").isNull()
        # One aggregate: distinct non-null values and null presence per column.
        stats = {r["feature"]: (int(r["n"]), bool(r["has_null"])) for r in
                 long.groupBy("feature").agg(
                     F.countDistinct(F.when(~is_null, F.struct("nval", "sval"))).alias("n"),
                     F.max(is_null.cast("int")).alias("has_null")).collect()}
        sizes = {c: stats.get(c, (0, False))[0] for c in columns}
        had_null = {c: stats.get(c, (0, False))[1] for c in columns}
        text = [c for c in columns if _is_text(df, c)]
        small = [c for c in columns if sizes[c] <= literal_limit]
        large = [c for c in columns if sizes[c] > literal_limit]
        schema = "feature string, nval double, sval string, code int"
        parts = []
        if small:
            # Bounded vocabularies: collect the distinct values and rank them here
            # (strings sort by code point in Python and in Spark alike).
            rows = (long.where(F.col("feature").isin(small) & ~is_null)
                    .select("feature", "nval", "sval").distinct().collect())
            by_col: dict[str, list] = {}
            for r in rows:
                by_col.setdefault(r["feature"], []).append(r)
            local = []
            for c, values in by_col.items():
                key = (lambda r: r["sval"]) if c in text else (lambda r: r["nval"])
                for code, r in enumerate(sorted(values, key=key)):
                    local.append((c, r["nval"], r["sval"], code))
            parts.append(spark.createDataFrame(local, schema))
        if large:
            ranked = fit_vocabulary(df, large).select("feature", "nval", "sval", "code")
            parts.append(ranked)
        vocab = parts[0] if parts else spark.createDataFrame([], schema)
        for p in parts[1:]:
            vocab = vocab.unionByName(p)
        model = cls(columns, vocab.persist(), had_null, sizes, text, broadcast_limit,
                    literal_limit)
        if small:
            model._literals = {c: ([], []) for c in small}
            for c, nv, sv, code in sorted(local, key=lambda t: (t[0], t[3])):
                model._literals[c][0].append(sv if c in text else nv)
                model._literals[c][1].append(code)
        return model

    def literals(self) -> dict[str, tuple[list, list]]:
        """value and code lists of the columns small enough to inline."""
        if self._literals is None:
            small = [c for c in self.columns if self.sizes.get(c, 0) <= self.literal_limit]
            self._literals = {c: ([], []) for c in small}
            if small:
                rows = self.vocab.where(F.col("feature").isin(small)).collect()
                for r in sorted(rows, key=lambda r: (r["feature"], r["code"])):
                    value = r["sval"] if r["feature"] in self.text_columns else r["nval"]
                    self._literals[r["feature"]][0].append(value)
                    self._literals[r["feature"]][1].append(int(r["code"]))
        return self._literals

    def _lookup(self, col: str) -> DataFrame:
        value = "sval" if col in self.text_columns else "nval"
        table = (self.vocab.where(F.col("feature") == col)
                 .select(F.col(value).alias(f"__v_{col}"), F.col("code").alias(f"__c_{col}")))
        return F.broadcast(table) if self.sizes.get(col, 0) <= self.broadcast_limit else table

    def _null_code(self, col: str):
        return F.lit(None).cast("int") if self.had_null[col] else F.lit(-1)

    def transform(self, df: DataFrame, output_type: str = "double", prefix: str = "") -> DataFrame:
        """Replace each encoded column by its code, in place; with ``prefix`` the
        codes are added as ``<prefix><column>`` and the originals kept."""
        lits = self.literals()
        out = df
        codes = {}
        for col in self.columns:
            value = F.col(col) if col in self.text_columns else F.col(col).cast("double")
            if col in lits:
                keys, vals = lits[col]
                found = (F.try_element_at(F.map_from_arrays(F.lit(keys), F.lit(vals)), value)
                         if keys else F.lit(None).cast("int"))
            else:
                out = out.join(self._lookup(col), value == F.col(f"__v_{col}"), "left")
                found = F.col(f"__c_{col}")
            codes[col] = (F.when(F.col(col).isNull(), self._null_code(col))
                          .otherwise(F.coalesce(found, F.lit(-1))).cast(output_type))
        if prefix:
            return out.select(*df.columns, *[codes[c].alias(prefix + c) for c in self.columns])
        return out.select(*[codes[c].alias(c) if c in codes else F.col(c) for c in df.columns])

    def transform_long(self, df: DataFrame, key: str) -> DataFrame:
        """(key, feature, code): one row per input row and encoded column."""
        long = to_value_long(df, self.columns, keep=[key])
        nulls = F.create_map(*[x for c in self.columns
                               for x in (F.lit(c), F.lit(self.had_null[c]))])
        v = self.vocab.select(F.col("feature").alias("__f"), F.col("nval").alias("__n"),
                              F.col("sval").alias("__s"), "code")
        cond = ((long["feature"] == v["__f"]) & long["nval"].eqNullSafe(v["__n"])
                & long["sval"].eqNullSafe(v["__s"]))
        joined = long.join(v, cond, "left")
        is_null = F.col("nval").isNull() & F.col("sval").isNull()
        code = (F.when(is_null, F.when(nulls[F.col("feature")], F.lit(None).cast("int"))
                       .otherwise(F.lit(-1)))
                .otherwise(F.coalesce(F.col("code"), F.lit(-1))))
        return joined.select(key, "feature", code.cast("int").alias("code"))

    def save(self, path: str) -> None:
        """Write the vocabulary as Parquet and the column metadata as JSON."""
        spark = self.vocab.sparkSession
        self.vocab.write.parquet(f"{path}/vocabulary")
        meta = {"columns": self.columns, "had_null": self.had_null, "sizes": self.sizes,
                "text_columns": self.text_columns, "broadcast_limit": self.broadcast_limit,
                "literal_limit": self.literal_limit}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1) \
            .write.text(f"{path}/metadata")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "OrdinalEncoderModel":
        meta = json.loads(spark.read.text(f"{path}/metadata").first()[0])
        vocab = spark.read.parquet(f"{path}/vocabulary")
        return cls(meta["columns"], vocab.persist(), meta["had_null"], meta["sizes"],
                   meta["text_columns"], meta["broadcast_limit"],
                   meta.get("literal_limit", LITERAL_LIMIT))

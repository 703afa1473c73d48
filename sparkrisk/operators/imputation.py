"""Decision-tree imputation of a column.

:class:`TreeImputer` learns a full tree on the rows where the target is known and fills
only the gaps, so known values never change and every fill is a value observed in
training. Each distinct value of the target is a class of its own, however many there are.
Category predictors count by their sorted position, numbers by their value.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import share_package
from .local_trees import Tree, grow_value_tree

SEED = 42
#: Rows with a known target that a tree is grown on, at most (on average): a share of
#: them chosen by a hash of their values.
TRAINING_ROWS = 100_000


class TreeImputer:
    def __init__(self, target: str, predictors: list[str], categories: list[str] | None = None,
                 training_rows: int = TRAINING_ROWS, seed: int = SEED):
        self.target, self.predictors = target, predictors
        self.categories = [c for c in categories or [] if c in predictors]
        self.training_rows, self.seed = training_rows, seed
        # Fitted: the tree, the values behind its classes, and the codes of categories.
        self.tree: Tree | None = None
        self.values: list = []
        self.codes: dict[str, dict[str, int]] = {}

    def _inputs(self, df: DataFrame) -> list:
        return [F.col(c).cast("string" if c in self.categories else "double").alias(c) for c in self.predictors]

    def _numbers(self, rows: pd.DataFrame) -> np.ndarray:
        """Predictors as numbers; categories that training has not seen are -1, as are
        missing values."""
        columns = [rows[c].map(self.codes[c]) if c in self.codes else rows[c] for c in self.predictors]
        return np.column_stack([pd.to_numeric(c).fillna(-1.0).to_numpy(float) for c in columns])

    def fit(self, df: DataFrame) -> TreeImputer:
        known = df.where(F.col(self.target).isNotNull()).select(*self._inputs(df), F.col(self.target).alias("__target"))
        share = self.training_rows / max(1, known.count())
        if share < 1:
            known = known.where(F.pmod(F.xxhash64(F.lit(self.seed), *known.columns), F.lit(1_000_000)) < share * 1_000_000)
        rows = known.toPandas()
        self.codes = {c: {v: i for i, v in enumerate(sorted(rows[c].dropna().unique()))} for c in self.categories}
        self.values, y = np.unique(rows["__target"].to_numpy(), return_inverse=True)
        self.values = self.values.tolist()
        if self.values:
            x = self._numbers(rows)
            cuts = [np.unique(x[:, j]) for j in range(x.shape[1])]
            codes = np.column_stack([np.searchsorted(c, x[:, j]) for j, c in enumerate(cuts)])
            self.tree = grow_value_tree(codes, y)
            for i in np.flatnonzero(self.tree.feature >= 0):
                # Halfway to the next value, so that values between two known ones go to the nearer.
                c, at = cuts[self.tree.feature[i]], int(self.tree.threshold[i])
                self.tree.threshold[i] = (c[at] + c[at + 1]) / 2
        return self

    def transform(self, df: DataFrame) -> DataFrame:
        """Fill null targets; every other value and column is unchanged. Where training
        knew no value, gaps stay."""
        if not self.values:
            return df
        spark = df.sparkSession
        share_package(spark)
        model = spark.sparkContext.broadcast(self)

        @F.pandas_udf("string")
        def fill(gap: pd.Series, rows: pd.DataFrame) -> pd.Series:
            own, out = model.value, pd.Series(None, index=gap.index, dtype=object)
            if gap.any():
                out[gap] = [str(own.values[i]) for i in own.tree.predict(own._numbers(rows[gap]))]
            return out

        kind, gap = df.schema[self.target].dataType, F.col(self.target).isNull()
        return df.withColumn(self.target, F.when(~gap, F.col(self.target))
                             .otherwise(fill(gap, F.struct(*self._inputs(df))).cast(kind)))

    def save(self, path: str) -> None:
        state = {k: v for k, v in self.__dict__.items() if k != "tree"} | {
            "tree": self.tree and {k: v.tolist() for k, v in self.tree.__dict__.items()}}
        SparkSession.active().createDataFrame([(json.dumps(state),)], "value string").coalesce(1).write.text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TreeImputer:
        state = json.loads(spark.read.text(path).first()[0])
        out = cls(state["target"], state["predictors"])
        out.__dict__.update(state | {"tree": state["tree"] and Tree(**{k: np.array(v) for k, v in state["tree"].items()})})
        return out

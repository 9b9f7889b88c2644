"""Feature encoding: category indexes, one-hot slots and the assembled vector.

The encoding is an MLlib ``Pipeline``: one multi-column ``StringIndexer``
(most frequent value first, ties by value), an optional ``OneHotEncoder``
(the last index is the all-zero baseline) and a ``VectorAssembler`` that
lays slots out in the declared feature order, whatever order the caller
names columns in. Fitting counts values with one distributed aggregate; only
the vocabularies, which the fitted model holds anyway, reach the driver.

Two fit modes:

* ``unseen="error"`` (the plain operator): n indexed values give n - 1
  one-hot slots and an unseen value fails the transform.
* ``unseen="zeros"`` (the jobs): the indexer gives unseen values one extra
  index, which the encoder treats as invalid and drops, so every seen value
  keeps its own slot (n per column) and an unseen value encodes as all zeros.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from connwatch.schema import CATEGORICAL, FEATURES

IDX = "__idx"
NUM = "__num"
VEC = "__vec"


def _ordered(columns: list[str] | None) -> list[str]:
    wanted = set(columns or FEATURES)
    return [c for c in FEATURES if c in wanted]


def encoding_pipeline(columns: list[str] | None = None, one_hot: bool = True,
                      unseen: str = "error", output: str = "features") -> Pipeline:
    """The encoding stages for ``columns`` (default all 41), in declared slot order."""
    cols = _ordered(columns)
    cats = [c for c in cols if c in CATEGORICAL]
    stages = []
    if cats:
        stages.append(
            StringIndexer(
                inputCols=cats,
                outputCols=[c + IDX for c in cats],
                stringOrderType="frequencyDesc",
                handleInvalid="keep" if unseen == "zeros" else "error",
            )
        )
        if one_hot:
            # The encoder names slots after category values and rejects an empty
            # value as a name, so it reads plain copies of the indexes (no value
            # names) and takes each size from the fitting data: n seen values.
            copies = ", ".join(f"{c + IDX} + 0.0 AS {c + NUM}" for c in cats)
            stages.append(SQLTransformer(statement=f"SELECT *, {copies} FROM __THIS__"))
            stages.append(
                OneHotEncoder(inputCols=[c + NUM for c in cats], outputCols=[c + VEC for c in cats],
                              dropLast=True, handleInvalid="keep" if unseen == "zeros" else "error")
            )
    suffix = VEC if one_hot else IDX
    assembled = [c + suffix if c in CATEGORICAL else c for c in cols]
    stages.append(VectorAssembler(inputCols=assembled, outputCol=output, handleInvalid="error"))
    return Pipeline(stages=stages)


@dataclass
class Encoding:
    """A fitted encoding and the layout of its slots."""

    model: PipelineModel
    columns: list[str]
    one_hot: bool
    unseen: str

    @property
    def vocabularies(self) -> dict[str, list[str]]:
        cats = [c for c in self.columns if c in CATEGORICAL]
        if not cats:
            return {}
        return dict(zip(cats, self.model.stages[0].labelsArray))

    def slot_names(self) -> list[str]:
        """One name per slot: the column, or '<column>-<value>' for a one-hot slot."""
        names: list[str] = []
        vocab = self.vocabularies
        for c in self.columns:
            if c in CATEGORICAL and self.one_hot:
                values = vocab[c] if self.unseen == "zeros" else vocab[c][:-1]
                names.extend(f"{c}-{v}" for v in values)
            else:
                names.append(c)
        return names

    def slot_sources(self) -> list[tuple[int, str, str | None]]:
        """(slot, column, value) per slot; value is None for a numeric or index slot."""
        out = []
        vocab = self.vocabularies
        for c in self.columns:
            if c in CATEGORICAL and self.one_hot:
                values = vocab[c] if self.unseen == "zeros" else vocab[c][:-1]
                base = len(out)
                out.extend([(base + i, c, v) for i, v in enumerate(values)])
            else:
                out.append((len(out), c, None))
        return out

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``features`` and drop the intermediate index and one-hot columns."""
        out = self.model.transform(df)
        temp = [c for c in out.columns if c.endswith((IDX, NUM, VEC))]
        return out.drop(*temp)

    def slot_table(self, spark: SparkSession) -> DataFrame:
        """The slot names as a small DataFrame (slot, name), built from the model."""
        rows = [(i, n) for i, n in enumerate(self.slot_names())]
        return spark.createDataFrame(rows, "slot int, name string")


def fit_encoding(df: DataFrame, columns: list[str] | None = None, one_hot: bool = True,
                 unseen: str = "error") -> Encoding:
    """Fit the indexer (and encoder) on ``df``; numbers pass through unscaled."""
    cols = _ordered(columns)
    model = encoding_pipeline(cols, one_hot, unseen).fit(df)
    return Encoding(model=model, columns=cols, one_hot=one_hot, unseen=unseen)


def as_array(df: DataFrame, col: str = "features") -> DataFrame:
    """Replace a vector column by an ``array<double>`` of its slots."""
    return df.withColumn(col, vector_to_array(F.col(col)))


def string_index_table(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The indexer's vocabulary: (column_name, value, frequency, idx) per distinct value.

    Values compare exactly; null is not indexed. idx 0 is the most frequent
    value, ties broken by the value's code points. Counting is one
    distributed aggregate over the stacked columns; the ranking window sees
    only the distinct values of one column, the vocabulary the model holds.
    """
    cats = [c for c in _ordered(columns) if c in CATEGORICAL]
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cats])
        ).alias("s")
    ).select("s.*")
    counts = stacked.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("frequency")
    )
    w = F.row_number().over(
        Window.partitionBy("column_name").orderBy(F.col("frequency").desc(), F.col("value").asc())
    )
    return counts.withColumn("idx", (w - 1).cast(T.IntegerType()))

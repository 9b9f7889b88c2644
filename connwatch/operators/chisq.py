"""Pearson's chi-square test of every encoded slot against the label.

MLlib's ``ChiSquareTest`` refuses features with more than 10,000 distinct
values, and wide numeric columns exceed that as data grows, while every
distinct value must stay its own category. So the contingency counts are
built with Spark aggregates instead:

* numeric slots: the numeric columns are stacked into ``(slot, value, label)``
  and counted; the count combines map-side, so the shuffle carries one row
  per distinct cell per task;
* one-hot slots: derived from ``(column, value, label)`` counts of the
  categorical columns. A slot is 1 exactly for its value, so its cells are
  that value's count and the label total minus it.

Per slot, ``statistic = N (sum O^2 / (R C) - 1)`` over non-empty cells and
``df = (values - 1)(labels - 1)``. The p-value is the regularized upper
incomplete gamma function ``Q(df / 2, statistic / 2)``, computed on the small
per-slot table in a vectorised pandas UDF.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from connwatch.operators.features import Encoding
from connwatch.schema import CATEGORICAL


def _upper_gamma_q(a: float, x: float) -> float:
    """Regularized upper incomplete gamma Q(a, x), by series or continued fraction."""
    if x <= 0.0:
        return 1.0
    log_pref = -x + a * math.log(x) - math.lgamma(a)
    if x < a + 1.0:
        term = 1.0 / a
        total = term
        ap = a
        for _ in range(1_000_000):
            ap += 1.0
            term *= x / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        else:
            raise ArithmeticError(f"the upper tail of {2 * x} with {2 * a} degrees of freedom doesn't converge")
        return max(0.0, 1.0 - total * math.exp(log_pref))
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    d = 1.0 / b
    h = d
    for i in range(1, 1_000_000):
        an = -i * (i - a)
        b += 2.0
        d = an * d + b
        if abs(d) < tiny:
            d = tiny
        c = b + an / c
        if abs(c) < tiny:
            c = tiny
        d = 1.0 / d
        delta = d * c
        h *= delta
        if abs(delta - 1.0) <= 2.3e-16:
            break
    else:
        raise ArithmeticError(f"the upper tail of {2 * x} with {2 * a} degrees of freedom doesn't converge")
    return math.exp(log_pref) * h


def chi_square_upper_tail(statistic: float, dof: int) -> float:
    """P(X >= statistic) for X chi-square with ``dof`` degrees of freedom; 1 when dof is 0."""
    if dof <= 0 or statistic is None or np.isnan(statistic):
        return 1.0
    return _upper_gamma_q(dof / 2.0, statistic / 2.0)


@F.pandas_udf(T.DoubleType())
def _p_value(statistic: pd.Series, dof: pd.Series) -> pd.Series:
    return pd.Series(
        [chi_square_upper_tail(float(s), int(d)) for s, d in zip(statistic, dof)], dtype="float64"
    )


def _numeric_ratios(df: DataFrame, numeric: list[tuple[int, str]], label: str,
                    label_totals: DataFrame) -> DataFrame:
    """Per numeric slot: sum of O^2 / (R C) over non-empty cells, and the number of values."""
    stacked = df.select(
        F.col(label).alias("label"),
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("slot"), F.col(c).cast("double").alias("value"))
                      for s, c in numeric])
        ).alias("cell"),
    )
    cells = stacked.groupBy(
        F.col("cell.slot").alias("slot"), F.col("cell.value").alias("value"), "label"
    ).agg(F.count(F.lit(1)).alias("n"))
    per_value = cells.join(F.broadcast(label_totals), "label").groupBy("slot", "value").agg(
        F.sum("n").alias("R"), F.sum(F.col("n") * F.col("n") / F.col("C")).alias("S")
    )
    return per_value.groupBy("slot").agg(F.sum(F.col("S") / F.col("R")).alias("ratio"), F.count("*").alias("values"))


def _onehot_ratios(df: DataFrame, onehot: list[tuple[int, str, str]], label: str,
                   label_totals: DataFrame, n_total: int) -> DataFrame:
    """Per one-hot slot, from the counts of rows where the slot is 1.

    With O1 the ones per label, C the label totals, R1 = sum O1 and
    R0 = N - R1, the zero cells are C - O1, and
    sum O^2/(R C) = S / R1 + (N - 2 R1 + S) / R0 where S = sum O1^2 / C,
    so only labels with at least one 1 are needed.
    """
    spark = df.sparkSession
    cats = sorted({c for _, c, _ in onehot})
    cat_counts = (
        df.select(
            F.col(label).alias("label"),
            F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("category"))
                                for c in cats])).alias("cell"),
        )
        .groupBy(F.col("cell.column").alias("column"), F.col("cell.category").alias("category"), "label")
        .agg(F.count(F.lit(1)).alias("n1"))
    )
    slots = spark.createDataFrame(onehot, "slot int, column string, category string")
    ones = cat_counts.join(slots, ["column", "category"]).join(F.broadcast(label_totals), "label")
    per_slot = ones.groupBy("slot").agg(
        F.sum("n1").alias("R1"), F.sum(F.col("n1") * F.col("n1") / F.col("C")).alias("S")
    ).withColumn("N", F.lit(n_total))
    r0 = F.col("N") - F.col("R1")
    return per_slot.select(
        "slot",
        F.when(r0 > 0, F.col("S") / F.col("R1") + (F.col("N") - 2 * F.col("R1") + F.col("S")) / r0)
        .otherwise(F.col("S") / F.col("R1"))
        .alias("ratio"),
        F.when(r0 > 0, F.lit(2)).otherwise(F.lit(1)).cast("bigint").alias("values"),
    )


def chi_square_scores(df: DataFrame, encoding: Encoding, label: str = "label") -> DataFrame:
    """(slot, statistic, degrees_of_freedom, p_value) for every slot of ``encoding``.

    A slot that is constant over ``df`` (or never 1) scores 0 with 0 degrees of
    freedom and p-value 1.
    """
    spark = df.sparkSession
    sources = encoding.slot_sources()
    numeric = [(s, c) for s, c, v in sources if v is None and c not in CATEGORICAL]
    onehot = [(s, c, v) for s, c, v in sources if v is not None]
    # Rows per label: one small row per class, built once and reused by every part.
    per_label = df.groupBy(F.col(label).cast("double").alias("label")).agg(F.count(F.lit(1)).alias("C")).collect()
    label_totals = spark.createDataFrame([(r["label"], r["C"]) for r in per_label], "label double, C bigint")
    n_total, n_labels = sum(r["C"] for r in per_label), len(per_label)

    parts = []
    if numeric:
        parts.append(_numeric_ratios(df, numeric, label, label_totals))
    if onehot:
        parts.append(_onehot_ratios(df, onehot, label, label_totals, n_total))
    per_slot = parts[0]
    for p in parts[1:]:
        per_slot = per_slot.unionByName(p)
    all_slots = spark.createDataFrame([(s,) for s, _, _ in sources], "slot int")
    scored = (
        all_slots.join(per_slot, "slot", "left")
        .select(
            F.col("slot").cast("int").alias("slot"),
            ((F.coalesce(F.col("values"), F.lit(1)) - 1) * F.lit(n_labels - 1))
            .cast("bigint").alias("degrees_of_freedom"),
            (F.lit(float(n_total)) * (F.col("ratio") - 1)).alias("raw"),
        )
    )
    scored = scored.withColumn(
        "statistic",
        F.when(F.col("degrees_of_freedom") == 0, F.lit(0.0)).otherwise(F.greatest(F.col("raw"), F.lit(0.0))),
    )
    return scored.select(
        "slot", "statistic", "degrees_of_freedom", _p_value("statistic", "degrees_of_freedom").alias("p_value")
    )


def rank_slots(scores: DataFrame, k: int = 10) -> DataFrame:
    """The best ``k`` slots: p-value ascending, statistic descending, slot ascending; adds ``rank``.

    The window has no partition key, but it ranks the per-slot table, one row
    per slot, never data rows.
    """
    w = Window.orderBy(F.col("p_value").asc(), F.col("statistic").desc(), F.col("slot").asc())
    return scores.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def select_slots(vectors: DataFrame, kept: list[int], features: str = "features",
                 out: str = "selected") -> DataFrame:
    """Slice the kept slots, in ascending slot order, out of each feature vector."""
    arr = vector_to_array(F.col(features))
    return vectors.withColumn(out, F.array(*[arr[i] for i in sorted(kept)]))


def kept_slots(spark: SparkSession, scores: DataFrame, k: int = 10) -> list[int]:
    """The kept slot numbers; the per-slot table is small (one row per slot)."""
    return [r["slot"] for r in rank_slots(scores, k).select("slot").collect()]

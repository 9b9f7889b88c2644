"""Record-level operators on labelled connection data.

Projections, the class split the import uses, class and attack-type counts,
the attack-name lookup, the clean-row filter every model shares, and a
deterministic preview.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from connwatch.functions.scalars import filter_once, is_finite, label_class
from connwatch.schema import CATEGORICAL, FEATURES, LABEL, NUMERIC, resolve_column

UNKNOWN_ATTACK = "unknown"


def project_features(df: DataFrame, keys: list[str] | None = None, label: str = LABEL,
                     label_as: str = "label") -> DataFrame:
    """Keep the key columns, the 41 features in declared order and the label renamed."""
    keys = keys or []
    label_col = resolve_column(df.columns, label)
    return df.select(*keys, *FEATURES, F.col(label_col).alias(label_as))


def split_by_class(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Add ``class``: normal (code 0), anomaly (any other number) or reject (null or NaN)."""
    return df.withColumn("class", label_class(F.col(label)))


def class_counts(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per class among numeric labels: ``is_attack`` and ``records``.

    One partial aggregate per task then a two-row merge, so no shuffle carries
    more than a handful of rows whatever the data size.
    """
    lab = F.col(label)
    return (
        df.where(lab.isNotNull() & ~F.isnan(lab))
        .groupBy((lab != F.lit(0.0)).alias("is_attack"))
        .agg(F.count(F.lit(1)).alias("records"))
    )


def all_finite(columns: list[str]) -> "F.Column":
    """True when every column is a finite number.

    One array predicate instead of a chain of 38 conditions keeps the
    optimizer's constraint inference small when the condition is negated.
    """
    return F.forall(F.array(*[F.col(c).cast("double") for c in columns]), is_finite)


def clean_condition(label: str | None = LABEL) -> "F.Column":
    """Rows a model can use: a whole, non-negative label, present categories, finite numbers."""
    cond = all_finite(NUMERIC)
    for c in CATEGORICAL:
        cond = cond & F.col(c).isNotNull()
    if label:
        lab = F.col(label)
        cond = cond & is_finite(lab) & (lab >= 0) & (lab == F.floor(lab))
    return cond


def clean_rows(df: DataFrame, label: str | None = LABEL) -> DataFrame:
    """The rows of ``df`` that a model can use.

    As a plain filter, the condition makes a method that Java finds too long to compile.
    """
    return filter_once(df, clean_condition(label))


def no_negative_condition() -> "F.Column":
    """True when no numeric feature is negative (multinomial naive Bayes needs this).

    Filter with ``functions.scalars.filter_once``: one condition over 38
    columns is cheap to evaluate but costly for constraint inference.
    """
    return F.least(*[F.col(c) for c in NUMERIC]) >= 0


def without_negatives(df: DataFrame) -> DataFrame:
    """Rows with no negative numeric feature."""
    return filter_once(df, no_negative_condition())


def attack_lookup(df: DataFrame, dictionary: DataFrame, label: str = LABEL,
                  out: str = "attack_type") -> DataFrame:
    """Name each row's attack code; codes the dictionary lacks, null and NaN get 'unknown'.

    The dictionary is a document of a few dozen codes, so it is broadcast and
    the lookup runs map-side with no shuffle of the records. Codes compare as
    numbers, so 1 and 1.0 are one code.
    """
    d = dictionary.select(F.col(LABEL).alias("_code"), F.col("attack_type").alias("_name"))
    joined = df.join(F.broadcast(d), F.col(label) == F.col("_code"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_name"), F.lit(UNKNOWN_ATTACK))).drop("_code", "_name")


def attack_type_counts(df: DataFrame, dictionary: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per attack name. Codes are counted first, so only one row per code is looked up."""
    per_code = df.groupBy(F.col(label).alias(LABEL)).agg(F.count(F.lit(1)).alias("n"))
    named = attack_lookup(per_code, dictionary, LABEL)
    return named.groupBy("attack_type").agg(F.sum("n").cast("bigint").alias("records"))


def preview(df: DataFrame, order_by: list[str], n: int = 20) -> DataFrame:
    """The first ``n`` rows in a fixed order: a top-n sort, not a full sort of the data."""
    return df.orderBy(*order_by).limit(n)

"""Attack classifiers and published model versions.

A model version is one MLlib ``PipelineModel`` holding the encoding stages and
the classifier together, so a scorer can never pair a classifier with a
vocabulary it was not trained on. Naive Bayes predicts a label's position
among the labels it saw, so its pipeline ends with a ``SQLTransformer`` that
maps positions back to label values; the saved version therefore predicts
labels, never positions.

Publishing: a version is saved under ``<root>/versions/<version>`` and only
then announced by appending one row to the ``<root>/published`` table. A
reader picks versions from that table alone, so it never sees a half-written
model, and older versions stay readable.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from connwatch.operators.features import encoding_pipeline

# The attack forest: 20 trees, depth 5, Gini impurity, up to 700 bins per feature.
FOREST_PARAMS = dict(numTrees=20, maxDepth=5, impurity="gini", maxBins=700)
# Multinomial naive Bayes with add-one smoothing.
BAYES_PARAMS = dict(modelType="multinomial", smoothing=1.0)
# Elastic-net logistic regression, standardised, with intercept.
LOGISTIC_PARAMS = dict(maxIter=20, regParam=0.3, elasticNetParam=0.8, standardization=True,
                       fitIntercept=True, family="multinomial")

DEFAULT_SEED = 42


def classifier_stages(algorithm: str, labels: list[float] | None = None, seed: int = DEFAULT_SEED,
                      params: dict | None = None) -> list:
    """The classifier stage(s) of a pipeline, reading ``features`` and ``label``."""
    params = dict(params or {})
    if algorithm == "random_forest":
        return [RandomForestClassifier(featuresCol="features", labelCol="label", seed=seed,
                                       **{**FOREST_PARAMS, **params})]
    if algorithm == "logistic_regression":
        return [LogisticRegression(featuresCol="features", labelCol="label",
                                   **{**LOGISTIC_PARAMS, **params})]
    if algorithm == "naive_bayes":
        if not labels:
            raise ValueError("naive Bayes needs the sorted training labels")
        values = ", ".join(repr(float(v)) for v in labels)
        return [
            NaiveBayes(featuresCol="features", labelCol="label_position", predictionCol="position",
                       rawPredictionCol="bayes_raw", probabilityCol="bayes_probability",
                       **{**BAYES_PARAMS, **params}),
            SQLTransformer(
                statement=(
                    "SELECT *, element_at(array(" + values + "), CAST(position AS INT) + 1) AS prediction"
                    " FROM __THIS__"
                )
            ),
        ]
    raise ValueError(f"unknown algorithm {algorithm!r}")


def training_labels(train: DataFrame, label: str = "label") -> list[float]:
    """The distinct training labels, sorted (one value per class)."""
    return sorted(r[0] for r in train.select(label).distinct().collect())


def with_label_position(df: DataFrame, labels: list[float], label: str = "label") -> DataFrame:
    """Add the label's position among ``labels`` (what naive Bayes trains on)."""
    pos = F.array_position(F.array(*[F.lit(float(v)) for v in labels]), F.col(label)) - 1
    return df.withColumn("label_position", pos.cast("double"))


def fit_model(train: DataFrame, algorithm: str, seed: int = DEFAULT_SEED, params: dict | None = None,
              unseen: str = "zeros", one_hot: bool = True, encoding_train: DataFrame | None = None
              ) -> PipelineModel:
    """Fit encoding and classifier on raw training rows, as one pipeline.

    ``train`` holds the 41 features and ``label``. The encoding is fitted on
    ``encoding_train`` when given (the rows before balancing), else on
    ``train``.
    """
    labels = training_labels(train) if algorithm == "naive_bayes" else None
    clf = classifier_stages(algorithm, labels, seed, params)
    enc = encoding_pipeline(one_hot=one_hot, unseen=unseen).fit(
        encoding_train if encoding_train is not None else train
    )
    encoded = enc.transform(train)
    if labels is not None:
        encoded = with_label_position(encoded, labels)
    fitted_clf = Pipeline(stages=clf).fit(encoded)
    return PipelineModel(stages=list(enc.stages) + list(fitted_clf.stages))


def fit_on_vectors(train: DataFrame, algorithm: str, seed: int = DEFAULT_SEED,
                   params: dict | None = None) -> PipelineModel:
    """Fit only the classifier on already encoded rows (``features``, ``label``)."""
    labels = training_labels(train) if algorithm == "naive_bayes" else None
    data = with_label_position(train, labels) if labels is not None else train
    return Pipeline(stages=classifier_stages(algorithm, labels, seed, params)).fit(data)


def predict(model: PipelineModel, df: DataFrame, keep: list[str]) -> DataFrame:
    """Score ``df`` and keep ``keep`` plus ``prediction`` (a label value)."""
    return model.transform(df).select(*keep, F.col("prediction").cast("double").alias("prediction"))


# ---------------------------------------------------------------- versions

@dataclass
class PublishedVersion:
    version: str
    algorithm: str
    path: str


def new_version_name(algorithm: str) -> str:
    """A version name that sorts by creation time: v<UTC time>-<algorithm>-<random>."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"v{stamp}-{algorithm}-{uuid.uuid4().hex[:6]}"


def publish(spark: SparkSession, model: PipelineModel, root: str, algorithm: str,
            version: str | None = None) -> PublishedVersion:
    """Save ``model`` as a new version, then announce it in the published table."""
    version = version or new_version_name(algorithm)
    path = f"{root}/versions/{version}"
    model.write().overwrite().save(path)
    entry = spark.createDataFrame(
        [(version, algorithm, path)], "version string, algorithm string, path string"
    ).withColumn("published_at", F.current_timestamp())
    entry.coalesce(1).write.mode("append").parquet(f"{root}/published")
    return PublishedVersion(version, algorithm, path)


def published_versions(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{root}/published")
    except AnalysisException:
        return None


def latest_version(spark: SparkSession, root: str, algorithm: str | None = None) -> PublishedVersion | None:
    """The newest complete version under ``root`` (optionally of one algorithm)."""
    table = published_versions(spark, root)
    if table is None:
        return None
    if algorithm:
        table = table.where(F.col("algorithm") == algorithm)
    row = table.orderBy(F.col("version").desc()).select("version", "algorithm", "path").first()
    return PublishedVersion(row["version"], row["algorithm"], row["path"]) if row else None


def load_version(spark: SparkSession, root: str, version: str) -> PipelineModel:
    table = published_versions(spark, root)
    if table is None or table.where(F.col("version") == version).limit(1).count() == 0:
        raise ValueError(f"version {version!r} is not published under {root}")
    return PipelineModel.load(f"{root}/versions/{version}")

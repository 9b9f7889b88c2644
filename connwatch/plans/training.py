"""Training, selection and retraining jobs over the keyed tables.

Training reads the current keyed tables (resolved from their write history),
keeps imported rows (true labels, never the detector's own predictions
unless asked), drops rows a model cannot use and splits by a seeded hash of
the record id. The encoding is fitted on the training side only. The fitted
encoding and classifier are published together as one new model version,
visible to scorers only once completely written, and a metrics row is
written for the version.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from connwatch.functions.scalars import split_side
from connwatch.operators import chisq, models
from connwatch.operators.features import encoding_pipeline, fit_encoding
from connwatch.operators.keyed import resolve_latest
from connwatch.operators.metrics import eval_metrics
from connwatch.operators.parallel import spread
from connwatch.operators.records import attack_lookup, clean_rows, without_negatives
from connwatch.operators.sampling import balance_classes
from connwatch.schema import FEATURES, LABEL
from connwatch.session import new_work_dir
from connwatch.sources import Tables

SEED = 42
# The training variants: the classifier and how its training rows are balanced.
VARIANTS = {
    "random_forest": ("random_forest", None),
    "random_forest_balanced": ("random_forest", "sharded"),
    "naive_bayes": ("naive_bayes", None),
    "naive_bayes_balanced": ("naive_bayes", "sharded"),
    "logistic_regression": ("logistic_regression", None),
}
METRICS_SCHEMA = (
    "model_version string, algorithm string, train_rows bigint, test_rows bigint, "
    "accuracy double, weighted_precision double, weighted_f1 double"
)


def training_rows(store_rows: DataFrame, include_predictions: bool = False, no_negative: bool = False,
                  seed: int = SEED) -> DataFrame:
    """Current clean rows of the keyed tables, from their write history, with ``label`` and ``side``."""
    return usable_rows(resolve_latest(store_rows), include_predictions, no_negative, seed, store_rows)


def usable_rows(current: DataFrame, include_predictions: bool = False, no_negative: bool = False,
                seed: int = SEED, history: DataFrame | None = None) -> DataFrame:
    """The clean rows among ``current`` rows of the keyed tables, with ``label`` and ``side``.

    ``history`` has the stored rows that ``current`` was resolved from; they are quicker to count.
    """
    sources = ["imported", "predicted"] if include_predictions else ["imported"]
    rows = spread(clean_rows(current.where(F.col("label_source").isin(*sources))), history)
    if no_negative:
        rows = without_negatives(rows)
    return rows.select(
        "id", "label_source", *FEATURES, F.col(LABEL).cast("double").alias("label"),
        split_side(F.col("id"), seed).alias("side"),
    )


def fit_version(train: DataFrame, algorithm: str, balance: str | None = None,
                params: dict | None = None, seed: int = SEED) -> tuple[PipelineModel, int]:
    """Fit encoding (on ``train``) and classifier, optionally on class-balanced vectors.

    Returns the one-pipeline model and the number of rows the classifier saw.
    """
    enc = encoding_pipeline(one_hot=True, unseen="zeros").fit(train)
    vectors = enc.transform(train).select(F.col("id").alias("record_id"), "label", "features")
    if balance:
        vectors = balance_classes(vectors, method=balance, seed=seed).cache()
    clf = models.fit_on_vectors(vectors, algorithm, seed, params)
    fitted_rows = vectors.count()
    if balance:
        vectors.unpersist()
    return PipelineModel(stages=list(enc.stages) + list(clf.stages)), fitted_rows


def train_and_publish(spark: SparkSession, rows: DataFrame, algorithm: str, model_root: str,
                      balance: str | None = None, params: dict | None = None,
                      label: str | None = None) -> DataFrame:
    """Fit on the training side, evaluate on the test side, publish, write and return metrics."""
    rows = rows.cache()
    train = rows.where(F.col("side") == "train")
    test = rows.where(F.col("side") == "test")
    model, fitted_rows = fit_version(train, algorithm, balance, params)
    scored = models.predict(model, test, ["label"])
    m = eval_metrics(scored).first()
    name = label or (algorithm + ("_balanced" if balance else ""))
    published = models.publish(spark, model, model_root, name)
    metrics = spark.createDataFrame(
        [(published.version, name, int(fitted_rows), int(m["total"] or 0),
          m["accuracy"], m["weighted_precision"], m["weighted_f1"])],
        METRICS_SCHEMA,
    )
    metrics.coalesce(1).write.mode("append").parquet(f"{model_root}/metrics")
    rows.unpersist()
    return spark.read.parquet(f"{model_root}/metrics").where(F.col("model_version") == published.version)


def _job(spark: SparkSession, tables_dir: str, algorithm: str, balance: str | None = None,
         no_negative: bool = False, model_root: str | None = None, params: dict | None = None) -> DataFrame:
    root = model_root or new_work_dir(spark, "models")
    rows = training_rows(Tables(spark, tables_dir).record_log(), no_negative=no_negative)
    return train_and_publish(spark, rows, algorithm, root, balance, params)


def training_job(spark: SparkSession, tables_dir: str, model_root: str | None = None) -> DataFrame:
    """Train, evaluate and publish the random forest on the imported records."""
    return _job(spark, tables_dir, "random_forest", model_root=model_root)


def training_job_balanced(spark: SparkSession, tables_dir: str, model_root: str | None = None,
                          method: str = "sharded") -> DataFrame:
    """The forest trained after centroid undersampling of the normal training rows."""
    return _job(spark, tables_dir, "random_forest", balance=method, model_root=model_root)


def training_job_naive_bayes(spark: SparkSession, tables_dir: str, model_root: str | None = None) -> DataFrame:
    """Naive Bayes on the imported records without negative features."""
    return _job(spark, tables_dir, "naive_bayes", no_negative=True, model_root=model_root)


def training_job_naive_bayes_balanced(spark: SparkSession, tables_dir: str, model_root: str | None = None,
                                      method: str = "sharded") -> DataFrame:
    """Naive Bayes trained after centroid undersampling."""
    return _job(spark, tables_dir, "naive_bayes", balance=method, no_negative=True, model_root=model_root)


def training_job_logistic(spark: SparkSession, tables_dir: str, model_root: str | None = None,
                          params: dict | None = None) -> DataFrame:
    """Elastic-net logistic regression; settings can be overridden with ``params``."""
    return _job(spark, tables_dir, "logistic_regression", model_root=model_root, params=params)


def retrain_job(spark: SparkSession, tables_dir: str, include_predictions: bool = False,
                model_root: str | None = None, algorithm: str = "random_forest") -> DataFrame:
    """Train and publish a new version on the grown tables; report the training rows used.

    Older versions stay in place, so a running detector keeps reading the one
    it uses until it picks up the new one between micro-batches.
    """
    root = model_root or new_work_dir(spark, "models")
    rows = training_rows(Tables(spark, tables_dir).record_log(), include_predictions)
    train_and_publish(spark, rows, algorithm, root)
    return (
        rows.where(F.col("side") == "train")
        .groupBy("label_source", F.col("label").alias(LABEL))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each training variant finds each attack type among the same held-out records.

    All variants learn from the same rows, those without negative features, which
    naive Bayes can't take. One row per variant and label: how many test rows have
    it, were given it, and both, with precision and recall.
    """
    work, t = new_work_dir(spark, "comparison"), Tables(spark, tables_dir)
    training_rows(t.record_log(), no_negative=True).write.parquet(f"{work}/rows")
    rows = spark.read.parquet(f"{work}/rows")
    train, test = (rows.where(F.col("side") == side) for side in ("train", "test"))
    for name, (algorithm, balance) in VARIANTS.items():
        model, _ = fit_version(train, algorithm, balance)
        pairs = models.predict(model, test, ["label"]).groupBy("label", "prediction").agg(F.count("*").alias("rows"))
        pairs.withColumn("algorithm", F.lit(name)).write.mode("append").parquet(f"{work}/pairs")

    pairs = spark.read.parquet(f"{work}/pairs")
    none, hit = F.lit(0), F.when(F.col("label") == F.col("prediction"), F.col("rows")).otherwise(0)
    every = rows.select("label").distinct().select(F.explode(F.array(*map(F.lit, VARIANTS))).alias("algorithm"), "label")
    counts = pairs.select("algorithm", "label", F.col("rows").alias("actual"), none.alias("predicted"), hit.alias("correct")).union(
        pairs.select("algorithm", "prediction", none, "rows", none)).union(every.select("*", none, none, none))
    sums = counts.groupBy("algorithm", "label").agg(*(F.sum(c).alias(c) for c in ("actual", "predicted", "correct")))
    named = attack_lookup(sums, t.attack_dictionary(), "label")
    return named.select(
        "algorithm", "label", "attack_type", "actual", "predicted", "correct",
        (F.col("correct") / F.nullif("predicted", none)).alias("precision"),
        (F.col("correct") / F.nullif("actual", none)).alias("recall"))


def selection_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k best one-hot slots of the imported records by chi-square, with their names."""
    current = resolve_latest(Tables(spark, tables_dir).record_log())
    rows = clean_rows(current.where(F.col("label_source") == "imported")).withColumn(
        "label", F.col(LABEL).cast("double")
    ).cache()
    enc = fit_encoding(rows, one_hot=True, unseen="error")
    scores = chisq.chi_square_scores(rows, enc, "label")
    ranked = chisq.rank_slots(scores, k).join(enc.slot_table(spark), "slot").select(
        "rank", "slot", "name", "statistic", "degrees_of_freedom", "p_value"
    )
    # The report is k rows; it is computed now so the cached input can be released.
    report = spark.createDataFrame(ranked.collect(), ranked.schema)
    rows.unpersist()
    return report

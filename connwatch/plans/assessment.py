"""What a classifier's figures are worth: hold-out records that were in training, and settings chosen by cross-validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from connwatch.operators import models
from connwatch.operators.features import encoding_pipeline
from connwatch.operators.metrics import eval_metrics
from connwatch.plans.training import fit_version, train_and_publish, training_rows
from connwatch.schema import FEATURES, NUMERIC
from connwatch.session import new_work_dir
from connwatch.sources import Tables

FOLDS = 3
# Forest settings to choose from: trees and depth.
SETTINGS = [(20, 5), (20, 10), (50, 5), (50, 10)]


def same_features() -> Column:
    """A key that is equal for records with the same 41 features; adding 0 makes -0 a 0."""
    return F.struct(*((F.col(c) + F.lit(0.0)).alias(c) if c in NUMERIC else F.col(c) for c in FEATURES))


def _training_rows(spark: SparkSession, tables_dir: str, no_negative: bool) -> DataFrame:
    """The training job's rows, written once as several fits read them."""
    rows = new_work_dir(spark, "assessed-rows")
    training_rows(Tables(spark, tables_dir).record_log(), no_negative=no_negative).write.parquet(rows)
    return spark.read.parquet(rows)


def holdout_leakage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy on hold-out records whose exact copy was in training (``seen``), and on all others.

    The second tells how a model does on new connections. Equal records get equal
    predictions, so each is judged once and counts as often as it occurs.
    """
    rows = _training_rows(spark, tables_dir, no_negative=True)
    train = rows.where(F.col("side") == "train")
    known = train.select(same_features().alias("record")).distinct().withColumn("known", F.lit(True))
    test = rows.where(F.col("side") == "test").groupBy(same_features().alias("record"), "label").agg(F.count("*").alias("rows"))
    judged = new_work_dir(spark, "judged-rows")
    test.join(known, "record", "left").select("record.*", "label", "rows", F.coalesce("known", F.lit(False)).alias("seen")).write.parquet(judged)

    names = ["random_forest", "naive_bayes"]
    # Every group has a row, also one without records.
    counts = spark.createDataFrame([(name, seen, 0, 0) for name in names for seen in (True, False)],
                                   "algorithm string, seen boolean, test_rows bigint, correct bigint")
    for name in names:
        model, _ = fit_version(train, name)
        scored = models.predict(model, spark.read.parquet(judged), ["label", "rows", "seen"])
        right = F.when(F.col("label") == F.col("prediction"), F.col("rows")).otherwise(0)
        counts = counts.union(scored.groupBy("seen").agg(F.sum("rows").alias("rows"), F.sum(right).alias("correct")).select(
            F.lit(name), "seen", "rows", "correct"))
    sums = counts.groupBy("algorithm", "seen").agg(F.sum("test_rows").alias("test_rows"), F.sum("correct").alias("correct"))
    return sums.withColumn("accuracy", F.col("correct") / F.nullif("test_rows", F.lit(0)))


def model_tuning(spark: SparkSession, tables_dir: str, model_root: str | None = None,
                 settings: list[tuple[int, int]] | None = None) -> DataFrame:
    """Choose the forest's trees and depth by cross-validation on the training rows, then train and publish the best.

    Records with equal features share a fold, so none is judged by its own copy.
    The test rows have no part in the choice; the published version is evaluated on them.
    """
    settings = settings or SETTINGS
    rows = _training_rows(spark, tables_dir, no_negative=False)
    train = rows.where(F.col("side") == "train").withColumn("fold", F.pmod(F.xxhash64(same_features()), F.lit(FOLDS)))
    judged = new_work_dir(spark, "validated-rows")
    for fold in range(FOLDS):
        others = train.where(F.col("fold") != fold)
        encoding = encoding_pipeline(one_hot=True, unseen="zeros").fit(others)
        vectors = encoding.transform(others).select("label", "features").cache()
        held_out = encoding.transform(train.where(F.col("fold") == fold)).select("label", "features").cache()
        for trees, depth in settings:
            forest = models.fit_on_vectors(vectors, "random_forest", params={"numTrees": trees, "maxDepth": depth})
            models.predict(forest, held_out, ["label"]).withColumns({"trees": F.lit(trees), "depth": F.lit(depth)}).write.mode(
                "append").parquet(judged)
        vectors.unpersist()
        held_out.unpersist()

    predictions = spark.read.parquet(judged)
    found = []
    for trees, depth in settings:
        m = eval_metrics(predictions.where((F.col("trees") == trees) & (F.col("depth") == depth))).first()
        found.append((trees, depth, m["total"], m["accuracy"], m["weighted_f1"]))
    best = max(found, key=lambda r: (r[4], -r[0], -r[1]))
    train_and_publish(spark, rows, "random_forest", model_root or new_work_dir(spark, "models"),
                      params={"numTrees": best[0], "maxDepth": best[1]})
    return spark.createDataFrame([(*r, r is best) for r in found],
                                 "trees int, depth int, validated bigint, accuracy double, weighted_f1 double, chosen boolean")

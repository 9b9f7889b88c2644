"""Training jobs over the keyed tables: row accounting, accuracy floor, reloadable versions."""

from __future__ import annotations

from pyspark.sql import functions as F
from connwatch.operators.keyed import resolve_latest
from connwatch.plans import training
from connwatch.sources import Tables


def test_balanced_and_logistic_jobs_keep_the_test_side(spark, medium, work):
    forest = training.training_job(spark, medium, f"{work}/a").first()
    balanced = training.training_job_balanced(spark, medium, f"{work}/b").first()
    logistic = training.training_job_logistic(spark, medium, f"{work}/c").first()
    assert balanced.test_rows == forest.test_rows == logistic.test_rows
    assert logistic.train_rows == forest.train_rows
    assert balanced.train_rows <= forest.train_rows


def test_retrain_counts_sum_to_training_rows(spark, medium, work):
    counts = training.retrain_job(spark, medium, include_predictions=True, model_root=work)
    total = counts.agg(F.sum("rows")).first()[0]
    rows = training.training_rows(Tables(spark, medium).record_log(), include_predictions=True)
    assert total == rows.where("side = 'train'").count()
    assert {r.label_source for r in counts.select("label_source").distinct().collect()} <= {"imported", "predicted"}
    only_imported = training.retrain_job(spark, medium, model_root=f"{work}/imported")
    assert {r.label_source for r in only_imported.select("label_source").distinct().collect()} == {"imported"}


def test_selection_reports_the_best_slots_of_the_scores(spark, small):
    report = training.selection_job(spark, small, 5).orderBy("rank").collect()
    assert [r["rank"] for r in report] == [1, 2, 3, 4, 5]
    order = [(r.p_value, -r.statistic, r.slot) for r in report]
    assert order == sorted(order)
    assert len({r.slot for r in report}) == len({r.name for r in report}) == 5

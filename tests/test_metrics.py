"""Accuracy, micro-F1 and the confusion counts they come from."""

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator

from tabforest.operators.metrics import (
    class_error_counts,
    confusion_counts,
    grade_metrics,
    metrics_from_confusion,
)


def _scored(spark, labels, preds):
    return spark.createDataFrame([(q, float(p)) for q, p in zip(labels, preds)],
                                 "quality int, prediction double")


def test_half_right(spark):
    m = grade_metrics(_scored(spark, [5, 5, 6, 7], [5, 6, 6, 6])).first()
    assert (m["n_rows"], m["n_correct"], m["accuracy"], m["micro_f1"]) == (4, 2, 0.5, 0.5)
    assert m["fp"] == m["fn"] == 2


def test_all_wrong_is_zero_not_null(spark):
    m = grade_metrics(_scored(spark, [5, 6], [6, 5])).first()
    assert m["accuracy"] == 0.0 and m["micro_f1"] == 0.0


def test_no_rows_gives_null(spark):
    m = grade_metrics(_scored(spark, [], [])).first()
    assert m["n_rows"] == 0 and m["accuracy"] is None and m["micro_f1"] is None


def test_unlabelled_rows_are_not_counted(spark):
    df = spark.createDataFrame([(5, 5.0), (None, 5.0)], "quality int, prediction double")
    assert grade_metrics(df).first()["n_rows"] == 1


def test_grouped_with_universe(spark):
    df = spark.createDataFrame([(1, 5, 5.0), (1, 6, 5.0)], "g int, quality int, prediction double")
    universe = spark.createDataFrame([(1,), (2,)], "g int")
    rows = {r["g"]: r for r in grade_metrics(df, by=("g",), universe=universe).collect()}
    assert rows[1]["accuracy"] == 0.5 and rows[2]["n_rows"] == 0 and rows[2]["accuracy"] is None


def test_class_error_terms_sum_to_micro_terms(spark):
    labels = [3, 5, 5, 6, 7, 9, 9, 8]
    preds = [5, 5, 6, 6, 6, 6, 5, 8]
    conf = confusion_counts(_scored(spark, labels, preds))
    per = {r["class"]: r for r in class_error_counts(conf).collect()}
    total = metrics_from_confusion(conf).first()
    assert sum(r["tp"] for r in per.values()) == total["tp"] == 3
    assert sum(r["fp"] for r in per.values()) == total["fp"] == 5
    assert sum(r["fn"] for r in per.values()) == total["fn"] == 5
    assert per[9]["tp"] == 0 and per[9]["fn"] == 2 and per[9]["support"] == 2
    assert per[6]["fp"] == 3


def test_accuracy_matches_mllib_evaluator(spark):
    labels = [i % 7 for i in range(200)]
    preds = [(i * 3) % 7 if i % 4 else i % 7 for i in range(200)]
    df = _scored(spark, labels, preds)
    ours = grade_metrics(df).first()["accuracy"]
    theirs = MulticlassClassificationEvaluator(
        labelCol="quality", predictionCol="prediction", metricName="accuracy").evaluate(
        df.selectExpr("cast(quality as double) as quality", "prediction"))
    assert ours == pytest.approx(theirs, abs=1e-12)

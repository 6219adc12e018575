"""Accuracy and micro-averaged F1 of predicted grades, from one count table.

Every metric follows from the confusion counts: rows per (true grade,
predicted grade) pair.  That table is a partial aggregate (at most one row per
pair of classes per task), so the metrics cost one pass over the scored rows
and a tiny shuffle, for any number of rows and with or without grouping.

Micro-F1 sums true positives, false positives and false negatives over all
classes: ``2*TP / (2*TP + FP + FN)``.  With one label per row every wrong row
is one false positive (for the predicted class) and one false negative (for
the true class), so micro-F1 equals accuracy.  It is not MLlib's weighted F1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _correct(label: str, prediction: str) -> Column:
    return F.col(label).cast("double") == F.col(prediction)


def confusion_counts(scored: DataFrame, label: str = "quality",
                     prediction: str = "prediction", by: Sequence[str] = ()) -> DataFrame:
    """Rows per (true, predicted) pair that occurs: the label, the prediction, ``n_rows``.

    Rows without a label are not counted.
    """
    return (scored.filter(F.col(label).isNotNull())
            .groupBy(*by, label, prediction)
            .agg(F.count(F.lit(1)).alias("n_rows")))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def metrics_from_confusion(confusion: DataFrame, by: Sequence[str] = (),
                           label: str = "quality", prediction: str = "prediction",
                           universe: DataFrame | None = None) -> DataFrame:
    """``n_rows``, ``n_correct``, ``tp``, ``fp``, ``fn``, ``accuracy`` and ``micro_f1``.

    One row per group of ``by`` (one row in all when ``by`` is empty).  Metrics
    are null for a group without rows and 0.0 when nothing is right.
    ``universe`` lists groups that must appear even without rows.
    """
    totals = confusion.groupBy(*by).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(F.when(_correct(label, prediction), F.col("n_rows")).otherwise(F.lit(0)))
        .alias("n_correct"))
    if universe is not None:
        totals = universe.select(*by).join(totals, list(by), "left")
    n = F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint")
    tp = F.coalesce(F.col("n_correct"), F.lit(0)).cast("bigint")
    wrong = n - tp
    return totals.select(
        *by, n.alias("n_rows"), tp.alias("n_correct"), tp.alias("tp"),
        wrong.alias("fp"), wrong.alias("fn"),
        _ratio(tp, n).alias("accuracy"),
        _ratio(2 * tp, 2 * tp + 2 * wrong).alias("micro_f1"))


def grade_metrics(scored: DataFrame, by: Sequence[str] = (), label: str = "quality",
                  prediction: str = "prediction", universe: DataFrame | None = None) -> DataFrame:
    """Accuracy and micro-F1 of scored rows, optionally per group."""
    return metrics_from_confusion(confusion_counts(scored, label, prediction, by),
                                  by, label, prediction, universe)


def class_error_counts(confusion: DataFrame, label: str = "quality",
                       prediction: str = "prediction") -> DataFrame:
    """Per class: ``tp``, ``fp``, ``fn`` and ``support`` (= tp + fn).

    One row for each class that occurs as a true or a predicted grade.  Their
    sums are the terms of micro-F1.
    """
    right = _correct(label, prediction)
    n = F.col("n_rows")
    zero = F.lit(0).cast("bigint")
    as_true = F.struct(F.col(label).cast("int").alias("class"),
                       F.when(right, n).otherwise(zero).alias("tp"), zero.alias("fp"),
                       F.when(right, zero).otherwise(n).alias("fn"))
    as_predicted = F.struct(F.col(prediction).cast("int").alias("class"), zero.alias("tp"),
                            F.when(right, zero).otherwise(n).alias("fp"), zero.alias("fn"))
    terms = confusion.select(F.explode(F.array(as_true, as_predicted)).alias("t")).select("t.*")
    return (terms.groupBy("class")
            .agg(F.sum("tp").alias("tp"), F.sum("fp").alias("fp"), F.sum("fn").alias("fn"))
            .select("class", "tp", "fp", "fn", (F.col("tp") + F.col("fn")).alias("support")))

"""Whether the published forest can still be trusted: on new rows, new files and in later months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforest.operators.drift import distribution_distances
from tabforest.operators.forest import predicted_grades, stored_forest
from tabforest.operators.training import ForestParams, fit_forest
from tabforest.plans.grading import PUBLISHED_MODEL
from tabforest.plans.scoring import _SCORED_LANDED, typed_files
from tabforest.plans.tables import LabTables
from tabforest.plans.training import resampled, store_training_rows
from tabforest.session import checkpoint_root
from tabforest.sources.landed import select_input_files
from tabforest.spec import COLUMNS, FEATURES, LABEL


def validate_unseen_rows(spark: SparkSession, root: str, model_id: int = PUBLISHED_MODEL) -> DataFrame:
    """Accuracy on validation rows whose measurements the training files also hold, and on the others.

    A forest may have learned the former by heart, so the latter tell how it
    does on new samples.  Equal validation rows are counted before they are
    looked up, so often repeated rows do not gather in one task.
    """
    t = LabTables(spark, root)
    files = select_input_files(t.files, require=False)
    kinds = {kind: typed_files(t, files.where(F.col("kind") == kind).select("file_id"), "skip")
             for kind in ("validation", "train")}
    model = stored_forest(spark, t.models, t.nodes, model_id)
    scored = predicted_grades(model, kinds["validation"], keep=(*FEATURES, LABEL))
    rows = scored.groupBy(*FEATURES).agg(F.count("*").alias("n_rows"),
                                         F.count_if(F.col(LABEL) == F.col("prediction")).alias("n_correct"))
    known = kinds["train"].select(*FEATURES).distinct().withColumn("known", F.lit(True))
    counted = (rows.join(known, list(FEATURES), "left").groupBy(F.coalesce("known", F.lit(False)).alias("seen"))
               .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_correct").alias("n_correct")))
    both = spark.createDataFrame([(True,), (False,)], "seen boolean")
    return both.join(counted, "seen", "left").select(
        "seen", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), F.coalesce("n_correct", F.lit(0)).alias("n_correct"),
        (F.col("n_correct") / F.col("n_rows")).alias("accuracy"))


def file_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file and feature, how far its values are distributed unlike the training data."""
    t = LabTables(spark, root)
    files = select_input_files(t.files, require=False)
    training = F.col("kind").eqNullSafe("train")
    others = files.where(~training).select("file_id")
    found = distribution_distances(typed_files(t, others, "skip"),
                                   typed_files(t, files.where(training).select("file_id"), "skip"), "file_id", FEATURES)
    names = F.posexplode(F.array(*map(F.lit, FEATURES))).alias("pos", "feature")
    return (others.select("file_id", names).join(found, ["file_id", "pos"], "left")
            .select("file_id", "feature", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), "distance"))


def retrain_backtest_job(spark: SparkSession, root: str, model_id: int = PUBLISHED_MODEL,
                         params: ForestParams = ForestParams()) -> DataFrame:
    """Month by month, the published forest against one fitted on all earlier training rows.

    Months with validation rows and with training rows before them count; a
    forest is fitted for each as the training jobs do, resample included.
    """
    t = LabTables(spark, root)
    checkpoint_root(spark)
    month = F.trunc("loaded_at", "month").alias("month")
    train, valid = (store_training_rows(t.samples, dataset).select(*COLUMNS, month).checkpoint()
                    for dataset in ("train", "validation"))

    def right(model, rows: DataFrame) -> dict:
        scored = predicted_grades(model, rows, keep=("month", LABEL))
        hits = scored.groupBy("month").agg(F.avg((F.col(LABEL) == F.col("prediction")).cast("double")).alias("share"))
        return {r["month"]: r["share"] for r in hits.collect()}

    published = right(stored_forest(spark, t.models, t.nodes, model_id), valid)
    trained, scored = ({r["month"]: r["count"] for r in rows.groupBy("month").count().collect()} for rows in (train, valid))
    found = []
    for month in sorted(scored):
        n_train = sum(n for earlier, n in trained.items() if earlier < month)
        if n_train:
            rows = train.where(F.col("month") < F.lit(month)).select(*COLUMNS)
            with resampled(rows) as training:
                model = fit_forest(training, params)
            again = right(model, valid.where(F.col("month") == F.lit(month)))
            found.append((month, n_train, scored[month], published[month], again[month]))
    return spark.createDataFrame(found, "month date, n_train bigint, n_scored bigint, published_accuracy double, "
                                        "retrained_accuracy double")


# Reference SQL (DuckDB, over the tables as views of the same names).
VALIDATE_UNSEEN_ROWS_SQL = _SCORED_LANDED + """,
marked AS (
    SELECT quality = prediction AS correct, x IN (SELECT x FROM landed_rows WHERE kind = 'train') AS seen
    FROM scored WHERE kind = 'validation')
SELECT s.seen, count(m.seen) AS n_rows, count(*) FILTER (WHERE correct) AS n_correct,
       avg(CAST(correct AS INTEGER)) AS accuracy
FROM (VALUES (true), (false)) AS s(seen) LEFT JOIN marked m ON m.seen = s.seen GROUP BY s.seen"""

"""Scoring the typed sample store with saved forests, and what follows from it.

Each function takes the Spark session and the folder holding the lab's
tables, and returns a DataFrame.  Forests come from the model tables and are
loaded once per session (see :func:`tabforest.operators.forest.stored_forest`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tabforest.operators.assemble import assemble_features as pack_features
from tabforest.operators.forest import (
    ForestUnavailable,
    forest_loadability,
    forest_nodes,
    load_forest,
    predict,
    predicted_grades,
    split_importances,
    stored_forest,
    summarize_models,
    write_forest,
)
from tabforest.operators.metrics import class_error_counts as error_terms
from tabforest.operators.metrics import confusion_counts as pair_counts
from tabforest.operators.metrics import grade_metrics
from tabforest.operators.profile import column_info as completeness
from tabforest.operators.profile import describe, describe_approx
from tabforest.operators.profile import grade_distribution as grade_counts
from tabforest.operators.publish import put_in_place, staging_location
from tabforest.operators.sampling import holdout_split as split_by_hash
from tabforest.operators.sampling import oversample as enlarge
from tabforest.operators.sampling import preview as first_rows
from tabforest.operators.sampling import sample_exact as exact_sample
from tabforest.plans.ingest import _profile_sql
from tabforest.plans.tables import LabTables
from tabforest.session import checkpoint_root, work_location
from tabforest.spec import COLUMNS, FEATURES, LABEL

PUBLISHED_MODEL = 101
PREDICTION_COLUMNS = ("sample_id", "quality", "raw_prediction", "probability", "prediction")


def default_publish_location(spark: SparkSession) -> str:
    """The shared model location used when a caller names none."""
    return f"{checkpoint_root(spark)}/tabforest-published/forest"


def labelled(samples: DataFrame, dataset: str | None = None) -> DataFrame:
    """Rows with a grade, optionally of one dataset."""
    rows = samples.filter(F.col(LABEL).isNotNull())
    if dataset is not None:
        rows = rows.filter(F.col("dataset") == F.lit(dataset))
    return rows


def scored_store(spark: SparkSession, t: LabTables, model_id: int = PUBLISHED_MODEL,
                 dataset: str | None = None, keep=("dataset", LABEL)) -> DataFrame:
    """Labelled store rows with the forest's predicted grade."""
    model = stored_forest(spark, t.models, t.nodes, model_id)
    return predicted_grades(model, labelled(t.samples, dataset), keep=keep)


def predict_forest(spark: SparkSession, root: str, model_id: int = PUBLISHED_MODEL) -> DataFrame:
    """Votes, probabilities and predicted grade of every store row with all features."""
    t = LabTables(spark, root)
    model = stored_forest(spark, t.models, t.nodes, model_id)
    return predict(model, t.samples, keep=("sample_id", LABEL)).select(*PREDICTION_COLUMNS)


def accuracy(spark: SparkSession, root: str, model_id: int = PUBLISHED_MODEL,
             dataset: str | None = None) -> DataFrame:
    """Share of labelled store rows whose predicted grade is the true one."""
    t = LabTables(spark, root)
    return grade_metrics(scored_store(spark, t, model_id, dataset)) \
        .select("n_rows", "n_correct", "accuracy")


def micro_f1(spark: SparkSession, root: str, model_id: int = PUBLISHED_MODEL,
             dataset: str | None = None) -> DataFrame:
    """Summed true positives, false positives, false negatives, and micro-F1."""
    t = LabTables(spark, root)
    return grade_metrics(scored_store(spark, t, model_id, dataset)) \
        .select("tp", "fp", "fn", "micro_f1")


def confusion_counts(spark: SparkSession, root: str, model_id: int = PUBLISHED_MODEL,
                     dataset: str | None = None) -> DataFrame:
    """Rows per (true grade, predicted grade) pair that occurs."""
    t = LabTables(spark, root)
    return pair_counts(scored_store(spark, t, model_id, dataset)) \
        .select(F.col(LABEL).cast("int").alias(LABEL), "prediction", "n_rows")


def class_error_counts(spark: SparkSession, root: str, model_id: int = PUBLISHED_MODEL,
                       dataset: str | None = None) -> DataFrame:
    """Per grade: true positives, false positives, false negatives and support."""
    t = LabTables(spark, root)
    return error_terms(pair_counts(scored_store(spark, t, model_id, dataset)))


def accuracy_by_dataset(spark: SparkSession, root: str,
                        model_id: int = PUBLISHED_MODEL) -> DataFrame:
    """Accuracy and micro-F1 per dataset of the store (null dataset its own group)."""
    t = LabTables(spark, root)
    return grade_metrics(scored_store(spark, t, model_id), by=("dataset",)) \
        .select("dataset", "n_rows", "n_correct", "accuracy", "micro_f1")


def validate_on_store(spark: SparkSession, root: str,
                      model_id: int = PUBLISHED_MODEL) -> DataFrame:
    """Accuracy and micro-F1 of a forest on the store's validation rows."""
    t = LabTables(spark, root)
    return validation_metrics(stored_forest(spark, t.models, t.nodes, model_id), t.samples)


def validation_metrics(model, samples: DataFrame) -> DataFrame:
    """``n_rows``, ``n_correct``, ``accuracy``, ``micro_f1`` on validation rows."""
    scored = predicted_grades(model, labelled(samples, "validation"), keep=(LABEL,))
    return grade_metrics(scored).select("n_rows", "n_correct", "accuracy", "micro_f1")


def majority_grade(samples: DataFrame) -> int | None:
    """The most frequent grade of the training rows, ties to the smaller grade."""
    top = (labelled(samples, "train").groupBy(LABEL).agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col(LABEL).asc()).limit(1).collect())
    return top[0][LABEL] if top else None


def majority_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy on validation rows of always predicting the majority training grade."""
    t = LabTables(spark, root)
    grade = majority_grade(t.samples)
    valid = labelled(t.samples, "validation")
    right = F.col(LABEL) == F.lit(grade) if grade is not None else F.lit(False)
    agg = valid.agg(F.count(F.lit(1)).alias("n_rows"),
                    F.count(F.when(right, F.lit(1))).alias("n_correct"))
    return agg.select(F.lit(grade).cast("int").alias("majority_grade"),
                      F.col("n_rows").cast("bigint"), F.col("n_correct").cast("bigint"),
                      F.when(F.col("n_rows") > 0, F.col("n_correct") / F.col("n_rows"))
                      .alias("accuracy"))


def model_summary(spark: SparkSession, root: str) -> DataFrame:
    """Shape of every saved forest and whether it can be loaded."""
    t = LabTables(spark, root)
    return summarize_models(t.models, t.nodes).orderBy("model_id")


def feature_importances(spark: SparkSession, root: str, model_id: int = PUBLISHED_MODEL) -> DataFrame:
    """How much a stored forest relies on each feature; fails for a forest without trees."""
    t = LabTables(spark, root)
    nodes = forest_nodes(t.nodes, model_id)
    if nodes.isEmpty():
        raise ForestUnavailable(f"forest {model_id} has no trees")
    return split_importances(nodes)


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of every loadable forest on the validation rows, best one flagged."""
    t = LabTables(spark, root)
    loadable = [r["model_id"] for r in
                forest_loadability(t.models, t.nodes).filter("loadable").select("model_id")
                .orderBy("model_id").collect()]
    if not loadable:
        return spark.createDataFrame([], "model_id bigint, n_rows bigint, n_correct bigint, "
                                         "accuracy double, micro_f1 double, best boolean")
    # One pass over the rows: each forest adds its prediction, then each row gives one line per forest.
    scored = labelled(t.samples, "validation").select(*FEATURES, LABEL)
    for mid in loadable:
        scored = (predicted_grades(stored_forest(spark, t.models, t.nodes, mid), scored)
                  .withColumnRenamed("prediction", f"by_{mid}"))
    by_model = F.array(*[F.struct(F.lit(mid).cast("bigint").alias("model_id"),
                                  F.col(f"by_{mid}").alias("prediction")) for mid in loadable])
    universe = spark.createDataFrame([(mid,) for mid in loadable], "model_id bigint")
    metrics = grade_metrics(scored.select(LABEL, F.inline(by_model)), by=("model_id",), universe=universe)
    rank = F.row_number().over(Window.orderBy(F.col("accuracy").desc_nulls_last(),
                                              F.col("model_id").asc()))
    return (metrics.select("model_id", "n_rows", "n_correct", "accuracy", "micro_f1",
                           (rank == 1).alias("best"))
            .orderBy("model_id"))


def model_roundtrip(spark: SparkSession, root: str, model_id: int = PUBLISHED_MODEL) -> DataFrame:
    """Scores of a forest after writing it as a model directory and loading it back.

    The directory is written from the model tables, loaded with MLlib's
    loader, saved over itself and loaded again; the twice-loaded forest
    scores the store.
    """
    t = LabTables(spark, root)
    uri = write_forest(t.models, t.nodes, model_id, work_location(spark, "roundtrip"))
    once = load_forest(uri)
    once.write().overwrite().save(uri)
    twice = load_forest(uri)
    return predict(twice, t.samples, keep=("sample_id", LABEL)).select(*PREDICTION_COLUMNS)


def publish_forest(model, uri: str, training: dict | None = None) -> str:
    """Publish a loaded or fitted forest at ``uri``; an earlier one is kept beside it.

    ``training`` says how the forest was fitted, as far as it takes to fit it
    again; it is kept with the forest, as JSON in its folder ``training``.
    """
    spark, staged = SparkSession.getActiveSession(), staging_location(uri)
    model.write().save(staged)
    if training:
        spark.createDataFrame([Row(**training)]).coalesce(1).write.json(f"{staged}/training")
    put_in_place(spark, staged, uri)
    return uri


def published_summary(spark: SparkSession, uri: str, model_id: int | None) -> DataFrame:
    """Shape of the forest published at ``uri``, read back from storage."""
    meta = spark.read.json(f"{uri}/metadata").select("numFeatures").first()
    data = spark.read.parquet(f"{uri}/data")
    return data.agg(
        F.countDistinct("treeID").cast("int").alias("num_trees"),
        F.max(F.size("nodeData.impurityStats")).cast("int").alias("num_classes"),
        F.count(F.lit(1)).alias("total_nodes")).select(
        F.lit(uri).alias("uri"), F.lit(model_id).cast("bigint").alias("model_id"),
        "num_trees", F.lit(meta["numFeatures"]).cast("int").alias("num_features"),
        "num_classes", "total_nodes")


def publish_model(spark: SparkSession, root: str, model_id: int = PUBLISHED_MODEL,
                  target: str | None = None) -> DataFrame:
    """Publish a stored forest at ``target``, by default its own URI, and summarise what is now published there.

    A forest that cannot be loaded fails before anything is written, so the
    earlier published model stays current.
    """
    t = LabTables(spark, root)
    model = stored_forest(spark, t.models, t.nodes, model_id)
    target = target or t.models.where(F.col("model_id") == model_id).first()["uri"]
    publish_forest(model, target)
    return published_summary(spark, target, model_id)


def publish_locally(spark: SparkSession, root: str) -> DataFrame:
    """Publish the stored forest under the session's checkpoint folder."""
    return publish_model(spark, root, target=default_publish_location(spark))


def column_info(spark: SparkSession, root: str) -> DataFrame:
    """Completeness profile of the typed store."""
    return completeness(LabTables(spark, root).samples)


def describe_profile(spark: SparkSession, root: str) -> DataFrame:
    """Exact numeric profile of the store's features and grade."""
    return describe(LabTables(spark, root).samples, COLUMNS)


def describe_profile_approx(spark: SparkSession, root: str,
                            relative_error: float = 0.001) -> DataFrame:
    """Numeric profile of the store with sketched quartiles."""
    return describe_approx(LabTables(spark, root).samples, COLUMNS, relative_error)


def grade_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Rows and share of rows per grade of the store."""
    return grade_counts(LabTables(spark, root).samples)


def preview(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first rows of the store by sample id, load time, then the other columns."""
    return first_rows(LabTables(spark, root).samples, n, order=["sample_id", "loaded_at"])


def holdout_split(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Training or held-out side of every sample id, by a seeded hash."""
    return split_by_hash(LabTables(spark, root).samples, "sample_id", seed)


def sample_exact(spark: SparkSession, root: str, fraction: float = 0.4,
                 seed: int = 42) -> DataFrame:
    """An exact-size uniform sample of the store's rows."""
    return exact_sample(LabTables(spark, root).samples, fraction, seed)


def oversample(spark: SparkSession, root: str, fraction: float = 0.4,
               seed: int = 42) -> DataFrame:
    """The store's training rows plus an exact 40% sample of them."""
    train = LabTables(spark, root).samples.filter(F.col("dataset") == F.lit("train"))
    return enlarge(train, fraction, seed)


def assemble_features(spark: SparkSession, root: str, on_invalid: str = "error") -> DataFrame:
    """The store's features packed into one ordered array per row.

    With ``"error"`` a row with a null or NaN feature fails the query.
    """
    return pack_features(LabTables(spark, root).samples, on_invalid)


def assemble_features_skip(spark: SparkSession, root: str) -> DataFrame:
    """The features of every store row without a null or NaN feature, as one array."""
    return assemble_features(spark, root, "skip")


# Reference SQL (DuckDB, over the tables as views of the same names).  The
# forest is walked with a recursive query: every row starts at node 0 of each
# tree and moves left when feature <= threshold; leaves vote their class
# counts divided by their sum, summed over trees in tree order.
_FEATURE_LIST = "[" + ", ".join(FEATURES) + "]"
_PRESENT = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in FEATURES)


def forest_walk_sql(rows: str, models: str = str(PUBLISHED_MODEL)) -> str:
    """CTEs ending in ``scored``: the rows of CTE ``rows`` (with ``x``, the feature
    list, and a unique ``rid``) scored by each forest whose id is in ``models``
    (a SQL list or subquery), with ``model_id``, ``raw_prediction``,
    ``probability`` and ``prediction``."""
    return f"""
nodes AS (
    SELECT DISTINCT model_id, tree_id, node.id AS id, node.leftChild AS l,
           node.rightChild AS r, node.split.featureIndex AS f,
           node.split.leftCategoriesOrThreshold[1] AS thr, node.impurityStats AS stats
    FROM forest_nodes WHERE model_id IN ({models})),
walk AS (
    SELECT s.rid, t.model_id, t.tree_id, 0 AS id
    FROM {rows} s CROSS JOIN (SELECT DISTINCT model_id, tree_id FROM nodes) t
    UNION ALL
    SELECT w.rid, w.model_id, w.tree_id, CASE WHEN s.x[n.f + 1] <= n.thr THEN n.l ELSE n.r END
    FROM walk w
    JOIN nodes n ON n.model_id = w.model_id AND n.tree_id = w.tree_id AND n.id = w.id
    JOIN {rows} s ON s.rid = w.rid
    WHERE n.l >= 0),
leaf_votes AS (
    SELECT w.rid, w.model_id, w.tree_id, u.i, n.stats[u.i + 1] / list_sum(n.stats) AS v
    FROM walk w
    JOIN nodes n ON n.model_id = w.model_id AND n.tree_id = w.tree_id AND n.id = w.id
    CROSS JOIN range(9) AS u(i)
    WHERE n.l < 0),
summed AS (SELECT rid, model_id, i, sum(v ORDER BY tree_id) AS v
           FROM leaf_votes GROUP BY rid, model_id, i),
raw AS (SELECT rid, model_id, list(v ORDER BY i) AS raw_prediction
        FROM summed GROUP BY rid, model_id),
scored AS (
    SELECT s.*, raw.model_id, raw.raw_prediction,
           list_transform(raw.raw_prediction, lambda v: v / list_sum(raw.raw_prediction))
               AS probability,
           CAST(list_position(raw.raw_prediction, list_max(raw.raw_prediction)) - 1 AS DOUBLE)
               AS prediction
    FROM raw JOIN {rows} s ON s.rid = raw.rid)"""


# Forests whose declared trees are all present and whose children all exist.
LOADABLE_MODELS_SQL = """
SELECT m.model_id FROM forest_models m
WHERE m.num_trees = (SELECT count(DISTINCT tree_id) FROM forest_nodes n WHERE n.model_id = m.model_id)
  AND NOT EXISTS (
    SELECT 1 FROM forest_nodes c, unnest([c.node.leftChild, c.node.rightChild]) AS k(child)
    WHERE c.model_id = m.model_id AND k.child >= 0 AND NOT EXISTS (
        SELECT 1 FROM forest_nodes p
        WHERE p.model_id = c.model_id AND p.tree_id = c.tree_id AND p.node.id = k.child))"""


STORE_ROWS_SQL = f"""
store_rows AS (
    SELECT row_number() OVER () AS rid, *, {_FEATURE_LIST} AS x
    FROM graded_samples WHERE {_PRESENT})"""

PREDICT_FOREST_SQL = ("WITH RECURSIVE" + STORE_ROWS_SQL + "," + forest_walk_sql("store_rows") +
                      "\nSELECT sample_id, quality, raw_prediction, probability, prediction "
                      "FROM scored")

_LABELLED = "scored WHERE quality IS NOT NULL"


def _metrics_select(source: str, by: str = "") -> str:
    key = f"{by}, " if by else ""
    group = f" GROUP BY {by}" if by else ""
    return (f"SELECT {key}count(*) AS n_rows, "
            f"count(*) FILTER (WHERE CAST(quality AS DOUBLE) = prediction) AS n_correct, "
            f"CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE CAST(quality AS DOUBLE) = "
            f"prediction) / count(*) END AS accuracy, "
            f"CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE CAST(quality AS DOUBLE) = "
            f"prediction) / count(*) END AS micro_f1 FROM {source}{group}")


_SCORED_STORE = "WITH RECURSIVE" + STORE_ROWS_SQL + "," + forest_walk_sql("store_rows")

ACCURACY_SQL = (_SCORED_STORE + "\nSELECT n_rows, n_correct, accuracy FROM (" +
                _metrics_select(_LABELLED) + ")")

MICRO_F1_SQL = (_SCORED_STORE + "\nSELECT n_correct AS tp, n_rows - n_correct AS fp, "
                "n_rows - n_correct AS fn, micro_f1 FROM (" + _metrics_select(_LABELLED) + ")")

CONFUSION_COUNTS_SQL = (_SCORED_STORE + "\nSELECT quality, prediction, count(*) AS n_rows "
                        "FROM " + _LABELLED + " GROUP BY quality, prediction")

CLASS_ERROR_COUNTS_SQL = (_SCORED_STORE + """,
pairs AS (SELECT quality AS q, CAST(prediction AS INTEGER) AS p FROM scored WHERE quality IS NOT NULL),
terms AS (
    SELECT q AS class, CASE WHEN q = p THEN 1 ELSE 0 END AS tp, 0 AS fp,
           CASE WHEN q = p THEN 0 ELSE 1 END AS fn FROM pairs
    UNION ALL
    SELECT p AS class, 0 AS tp, CASE WHEN q = p THEN 0 ELSE 1 END AS fp, 0 AS fn FROM pairs)
SELECT class, sum(tp) AS tp, sum(fp) AS fp, sum(fn) AS fn, sum(tp) + sum(fn) AS support
FROM terms GROUP BY class""")

ACCURACY_BY_DATASET_SQL = _SCORED_STORE + "\n" + _metrics_select(_LABELLED, "dataset")

VALIDATE_ON_STORE_SQL = (_SCORED_STORE + "\n" +
                         _metrics_select(_LABELLED + " AND dataset = 'validation'"))

MAJORITY_BASELINE_SQL = """
WITH top AS (
    SELECT quality FROM graded_samples WHERE dataset = 'train' AND quality IS NOT NULL
    GROUP BY quality ORDER BY count(*) DESC, quality LIMIT 1)
SELECT (SELECT quality FROM top) AS majority_grade, count(*) AS n_rows,
       count(*) FILTER (WHERE quality = (SELECT quality FROM top)) AS n_correct,
       CASE WHEN count(*) > 0 THEN
           count(*) FILTER (WHERE quality = (SELECT quality FROM top)) / count(*) END AS accuracy
FROM graded_samples WHERE dataset = 'validation' AND quality IS NOT NULL"""

GRADE_DISTRIBUTION_SQL = """
SELECT quality, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
FROM graded_samples GROUP BY quality"""

HOLDOUT_SPLIT_SQL = """
SELECT DISTINCT sample_id, substr(md5(concat('42:', CAST(sample_id AS VARCHAR))), 1, 2) < '33'
    AS heldout
FROM graded_samples"""

PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY sample_id NULLS FIRST, loaded_at NULLS FIRST,
       dataset NULLS FIRST, """ + ", ".join(f"{c} NULLS FIRST" for c in COLUMNS) + """) AS INTEGER)
       AS position, *
FROM graded_samples
ORDER BY sample_id NULLS FIRST, loaded_at NULLS FIRST, dataset NULLS FIRST, """ + \
    ", ".join(f"{c} NULLS FIRST" for c in COLUMNS) + "\nLIMIT 20"

COLUMN_INFO_SQL = """
SELECT column_name AS "column", CAST(position AS INTEGER) AS position, data_type, non_null,
       n_rows FROM (
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, '{t}' AS data_type, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL{' AND NOT isnan(' + c + ')' if t == 'double' else ''})"
    f" AS non_null, count(*) AS n_rows FROM graded_samples"
    for i, (c, t) in enumerate(
        [("sample_id", "bigint"), ("dataset", "string")] + [(f, "double") for f in FEATURES] +
        [("quality", "int"), ("loaded_at", "timestamp")])) + "\n) ORDER BY position"

DESCRIBE_PROFILE_SQL = _profile_sql("graded_samples")

COMPARE_MODELS_SQL = ("WITH RECURSIVE" + STORE_ROWS_SQL + "," +
                      forest_walk_sql("store_rows", LOADABLE_MODELS_SQL) + ",\nmetrics AS (" +
                      _metrics_select(_LABELLED + " AND dataset = 'validation'", "model_id") +
                      ")\nSELECT *, row_number() OVER (ORDER BY accuracy DESC, model_id) = 1 "
                      "AS best FROM metrics")

# DuckDB lists count from 1, and the names of the features are in table order.
FEATURE_IMPORTANCES_SQL = f"""
WITH own AS (SELECT DISTINCT tree_id, node FROM forest_nodes WHERE model_id = {PUBLISHED_MODEL}),
credits AS (
    SELECT tree_id, node.split.featureIndex AS place, SUM(node.gain * list_sum(node.impurityStats)) AS credit
    FROM own WHERE node.leftChild >= 0 GROUP BY ALL),
shares AS (SELECT place, credit / SUM(credit) OVER (PARTITION BY tree_id) AS share FROM credits),
named AS (SELECT unnest({list(FEATURES)}) AS feature, unnest(range({len(FEATURES)})) AS place)
SELECT feature, COALESCE(SUM(share), 0) / (SELECT SUM(share) FROM shares) AS importance
FROM named LEFT JOIN shares USING (place) GROUP BY feature"""

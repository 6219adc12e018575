"""Stored random forests: writing, loading, checking and scoring them.

A forest is stored as two tables: ``models`` (one row per saved forest, with
its one-line JSON metadata) and ``nodes`` (one row per tree node, in MLlib's
node layout).  To score with one, its tables are written out as a standard
MLlib model directory (``metadata``, ``treesMetadata``, ``data``) by Spark's
own writers, and loaded with ``RandomForestClassificationModel.load``.  The
loaded model is a JVM object that Spark ships to the tasks, so scoring is a
narrow map inside generated code, with no Python per row.

A tree goes left when ``feature <= threshold`` and votes its leaf's class
counts divided by their sum; the raw prediction sums the votes, the
probability divides that by its sum, and the prediction is the index of the
largest entry, the lowest on ties.
"""

from __future__ import annotations

import json
from collections import defaultdict
from itertools import count

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tabforest.operators.assemble import feature_vectors, features_present
from tabforest.operators.publish import current_location
from tabforest.session import checkpoint_root, work_location
from tabforest.spec import FEATURES

TREE_CLASS = "org.apache.spark.ml.classification.DecisionTreeClassificationModel"
# What MLlib stores for a node without a split.
LEAF = {"gain": -1.0, "leftChild": -1, "rightChild": -1,
        "split": {"featureIndex": -1, "leftCategoriesOrThreshold": [], "numCategories": -1}}
# Loaded forests that are kept for later calls.
KEPT_FORESTS = 8


class ForestUnavailable(ValueError):
    """A saved forest cannot be loaded, for instance because its trees are missing."""


def forest_nodes(nodes: DataFrame, model_id: int) -> DataFrame:
    """The node rows of one forest, each node once even if a row was repeated."""
    return (nodes.filter(F.col("model_id") == F.lit(model_id))
            .dropDuplicates(["tree_id", "node"]))


def _flat_nodes(nodes: DataFrame) -> DataFrame:
    distinct = nodes.select("model_id", "tree_id", "node").dropDuplicates(
        ["model_id", "tree_id", "node"])
    return distinct.select("model_id", "tree_id", F.col("node.id").alias("id"),
                           F.col("node.leftChild").alias("left"),
                           F.col("node.rightChild").alias("right"),
                           F.size("node.impurityStats").alias("n_stats"))


def forest_loadability(models: DataFrame, nodes: DataFrame) -> DataFrame:
    """One row per saved forest: its shape without depth, and whether it can be loaded.

    ``num_trees`` counts the trees present in ``nodes``; ``num_classes`` is
    the length of the class counts; ``total_nodes`` counts distinct nodes.  A
    forest is loadable when all the trees its metadata names are present and
    every child a node names exists in its tree.
    """
    flat = _flat_nodes(nodes)
    per_model = flat.groupBy("model_id").agg(
        F.countDistinct("tree_id").cast("int").alias("trees_present"),
        F.max("n_stats").cast("int").alias("num_classes"),
        F.count(F.lit(1)).alias("total_nodes"))
    ids = flat.select("model_id", "tree_id", "id")
    children = (flat.select("model_id", "tree_id", F.explode(F.array("left", "right")).alias("id"))
                .filter(F.col("id") >= 0))
    dangling = (children.join(ids, ["model_id", "tree_id", "id"], "left_anti")
                .groupBy("model_id").agg(F.count(F.lit(1)).alias("n_dangling")))
    present = F.coalesce("trees_present", F.lit(0))
    return (models.select("model_id", "uri", F.col("num_trees").alias("declared_trees"),
                          "num_features")
            .join(per_model, "model_id", "left")
            .join(dangling, "model_id", "left")
            .select("model_id", "uri", present.cast("int").alias("num_trees"),
                    F.col("num_features").cast("int"), "num_classes",
                    F.coalesce("total_nodes", F.lit(0)).cast("bigint").alias("total_nodes"),
                    ((present == F.col("declared_trees")) & (F.col("declared_trees") > 0)
                     & (F.coalesce("n_dangling", F.lit(0)) == 0)).alias("loadable")))


def summarize_models(models: DataFrame, nodes: DataFrame) -> DataFrame:
    """:func:`forest_loadability` plus ``depth``, the most edges from a root to a leaf."""
    depth = (node_depths(_flat_nodes(nodes)).groupBy("model_id")
             .agg(F.max("depth").cast("int").alias("depth")))
    return (forest_loadability(models, nodes).join(depth, "model_id", "left")
            .select("model_id", "uri", "num_trees", "num_features", "num_classes",
                    "total_nodes", "depth", "loadable"))


def node_depths(flat: DataFrame) -> DataFrame:
    """Depth (edges from the root) of every node reachable from node 0.

    Walks the trees one level at a time: each level is one join of the
    current frontier with the child links, checkpointed so the next level
    starts from it.  The loop runs once per level of the deepest tree, never
    once per row.  Fails when children lead back to a node above them.
    """
    checkpoint_root(flat.sparkSession)
    edges = (flat.select("model_id", "tree_id", F.col("id").alias("parent"),
                         F.explode(F.array("left", "right")).alias("id"))
             .filter(F.col("id") >= 0)).checkpoint(eager=True)
    frontier = (flat.filter(F.col("id") == 0)
                .select("model_id", "tree_id", "id", F.lit(0).alias("depth"))
                .checkpoint(eager=True))
    levels, n_edges = [frontier], edges.count()
    for level in count(1):
        if level > n_edges + 1:
            raise ForestUnavailable("the child links of a tree form a cycle")
        frontier = (frontier.select("model_id", "tree_id", F.col("id").alias("parent"))
                    .join(edges, ["model_id", "tree_id", "parent"])
                    .select("model_id", "tree_id", "id", F.lit(level).alias("depth"))
                    .checkpoint(eager=True))
        if frontier.isEmpty():
            break
        levels.append(frontier)
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    return out


def split_importances(nodes: DataFrame, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """How much a forest relies on each feature: ``feature`` and ``importance``, which sum to 1.

    ``nodes`` has ``tree_id`` and ``node``, each node once.  A split credits its
    feature with its gain times the rows it splits; each tree's credits are
    scaled to sum to 1, and so is their sum over the trees.  Features without
    a split get 0, as all do when no tree splits.
    """
    rows = F.aggregate("node.impurityStats", F.lit(0.0), lambda total, x: total + x)
    credit = (nodes.filter(F.col("node.leftChild") >= 0)
              .groupBy("tree_id", F.col("node.split.featureIndex").alias("at"))
              .agg(F.sum(F.col("node.gain") * rows).alias("credit")))
    share = F.col("credit") / F.sum("credit").over(Window.partitionBy("tree_id"))
    total = credit.withColumn("share", share).groupBy("at").agg(F.sum("share").alias("share"))
    names = nodes.sparkSession.createDataFrame([*enumerate(features)], "at int, feature string")
    return (names.join(total, "at", "left")  # one row a feature, so the last window is small
            .select("feature", F.coalesce(F.col("share") / F.sum("share").over(Window.partitionBy()), F.lit(0.0))
                    .alias("importance")))


def require_loadable(models: DataFrame, nodes: DataFrame, model_id: int) -> Row:
    """The forest's :func:`forest_loadability`; fails when it cannot be loaded."""
    own = F.col("model_id") == F.lit(model_id)
    summary = forest_loadability(models.filter(own), nodes.filter(own)).collect()
    if not summary:
        raise ForestUnavailable(f"no saved forest has model_id {model_id}")
    info = summary[0]
    if not info["loadable"]:
        raise ForestUnavailable(
            f"forest {model_id} cannot be loaded: {info['num_trees']} trees present, "
            f"{info['total_nodes']} nodes")
    return info


def write_forest(models: DataFrame, nodes: DataFrame, model_id: int, uri: str) -> str:
    """Write one stored forest at ``uri`` as a standard MLlib model directory.

    Fails, writing nothing, when the forest cannot be loaded (missing trees or
    dangling children).  An existing directory at ``uri`` is replaced.
    """
    require_loadable(models, nodes, model_id)
    meta = models.filter(F.col("model_id") == F.lit(model_id)).select("metadata", "impurity")
    meta.select("metadata").coalesce(1).write.mode("overwrite").text(f"{uri}/metadata")
    info = meta.first()
    own = forest_nodes(nodes, model_id)
    tree_meta = F.to_json(F.struct(
        F.lit(TREE_CLASS).alias("class"),
        F.get_json_object(F.lit(info["metadata"]), "$.timestamp").cast("long").alias("timestamp"),
        F.get_json_object(F.lit(info["metadata"]), "$.sparkVersion").alias("sparkVersion"),
        F.concat(F.lit("dtc_"), F.col("treeID").cast("string")).alias("uid"),
        F.struct(F.lit(info["impurity"]).alias("impurity")).alias("paramMap"),
        F.struct().alias("defaultParamMap")))
    (own.select(F.col("tree_id").cast("int").alias("treeID")).distinct()
     .select("treeID", tree_meta.alias("metadata"), F.lit(1.0).alias("weights"))
     .write.mode("overwrite").parquet(f"{uri}/treesMetadata"))
    (own.select(F.col("tree_id").cast("int").alias("treeID"), F.col("node").alias("nodeData"))
     .write.mode("overwrite").parquet(f"{uri}/data"))
    return uri


def load_forest(uri: str) -> RandomForestClassificationModel:
    """Load a saved random forest from any Hadoop URI.

    Takes a bare forest directory, or a saved pipeline whose last stage is
    the forest (the pipeline's feature assembly is then done by
    :func:`predict` itself).  Where publishing was cut off, the earlier forest
    is loaded.
    """
    uri = current_location(SparkSession.getActiveSession(), uri)
    try:
        return RandomForestClassificationModel.load(uri)
    except Exception as forest_err:
        try:
            stages = PipelineModel.load(uri).stages
        except Exception:
            raise ForestUnavailable(
                f"cannot load the forest at {uri!r}: {forest_err}") from forest_err
        if not stages or not isinstance(stages[-1], RandomForestClassificationModel):
            raise ForestUnavailable(f"the pipeline at {uri!r} does not end in a forest")
        return stages[-1]


def shallower_forest(spark: SparkSession, uri: str, max_depth: int) -> RandomForestClassificationModel:
    """The forest saved at ``uri`` as it would be had its trees stopped growing at ``max_depth``.

    Every node keeps the class counts of its rows, so one at the last level
    becomes a leaf as it is.  As in MLlib, two leaves that predict the same are
    then one.
    """
    target = work_location(spark, "shallower-forest")
    data = spark.read.parquet(f"{uri}/data")
    trees = defaultdict(dict)
    for row in data.select("treeID", "nodeData").collect():
        trees[row["treeID"]][row["nodeData"]["id"]] = row["nodeData"].asDict()
    nodes = [(tree, node) for tree, found in trees.items() for node in _cut_tree(found, max_depth)]
    spark.createDataFrame(nodes, data.select("treeID", "nodeData").schema).write.parquet(f"{target}/data")
    spark.read.parquet(f"{uri}/treesMetadata").write.parquet(f"{target}/treesMetadata")
    metadata = json.loads(spark.read.text(f"{uri}/metadata").first()["value"])
    metadata["paramMap"]["maxDepth"] = max_depth
    spark.createDataFrame([(json.dumps(metadata),)], "value string").coalesce(1).write.text(f"{target}/metadata")
    return load_forest(target)


def _cut_tree(nodes: dict[int, dict], max_depth: int) -> list[dict]:
    """The nodes down to ``max_depth``, numbered anew from the root in the order in which MLlib stores them."""
    kept = []

    def keep(node: dict, depth: int) -> dict:
        kept.append(node := node | {"id": len(kept)})
        if node["leftChild"] >= 0 and depth < max_depth:
            left, right = (keep(nodes[node[side]], depth + 1) for side in ("leftChild", "rightChild"))
            node |= {"leftChild": left["id"], "rightChild": right["id"]}
            if left["leftChild"] >= 0 or right["leftChild"] >= 0 or left["prediction"] != right["prediction"]:
                return node
            del kept[node["id"] + 1:]
        node |= LEAF
        return node

    keep(nodes[0], 0)
    return kept


_LOADED: dict[tuple, RandomForestClassificationModel] = {}


def stored_forest(spark: SparkSession, models: DataFrame, nodes: DataFrame,
                  model_id: int = 101) -> RandomForestClassificationModel:
    """Load a forest kept in the model tables, once per session and source.

    The forest is written as a model directory under the session's
    checkpoint folder and loaded from there; later calls for a forest with the
    same rows reuse the loaded model.  The latest few are kept.
    """
    own = F.col("model_id") == F.lit(int(model_id))
    rows = [tuple(table.filter(own).agg(F.count("*"), F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)"))).first())
            for table in (models, nodes)]
    key = (spark.sparkContext.applicationId, int(model_id), *rows)
    if key not in _LOADED:
        uri = write_forest(models, nodes, model_id, work_location(spark, f"forest-{model_id}"))
        while len(_LOADED) >= KEPT_FORESTS:
            del _LOADED[next(iter(_LOADED))]
        _LOADED[key] = load_forest(uri)
    return _LOADED[key]


def predict(model: RandomForestClassificationModel, samples: DataFrame,
            features: tuple[str, ...] = FEATURES, keep: tuple[str, ...] | None = None,
            skip_missing: bool = True) -> DataFrame:
    """Score rows with a forest: per-class votes, probabilities and the winner.

    Rows with a null or NaN feature are left out (``skip_missing``); infinity
    goes right at every split.  Adds ``raw_prediction`` and ``probability``
    (arrays of one entry per class) and ``prediction`` (a double holding the
    class index) to the ``keep`` columns (default: all input columns).
    """
    rows = samples.filter(features_present(features)) if skip_missing else samples
    kept = list(rows.columns if keep is None else keep)
    scorer = (model.copy().setFeaturesCol("_features").setPredictionCol("_prediction")
              .setRawPredictionCol("_raw").setProbabilityCol("_probability"))
    scored = scorer.transform(feature_vectors(rows, features, output="_features"))
    return scored.select(*kept,
                         vector_to_array("_raw").alias("raw_prediction"),
                         vector_to_array("_probability").alias("probability"),
                         F.col("_prediction").alias("prediction"))


def predicted_grades(model: RandomForestClassificationModel, samples: DataFrame,
                     features: tuple[str, ...] = FEATURES,
                     keep: tuple[str, ...] | None = None) -> DataFrame:
    """Like :func:`predict` but adds only ``prediction``, the cheaper path for metrics."""
    rows = samples.filter(features_present(features))
    kept = list(rows.columns if keep is None else keep)
    scorer = (model.copy().setFeaturesCol("_features").setPredictionCol("_prediction")
              .setRawPredictionCol("_raw").setProbabilityCol(""))
    scored = scorer.transform(feature_vectors(rows, features, output="_features"))
    return scored.select(*kept, F.col("_prediction").alias("prediction"))

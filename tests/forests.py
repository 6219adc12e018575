"""A frozen three-stump forest whose votes are exact in binary."""

from __future__ import annotations

import json

from pyspark.sql import types as T

# (feature index, threshold, left leaf {class: count}, right leaf {class: count});
# counts sum to 8 in every leaf.
STUMPS = [
    (10, 10.95, {4: 3, 5: 5}, {6: 5, 7: 3}),
    (1, 0.6, {6: 4, 7: 4}, {4: 4, 5: 4}),
    (10, 12.45, {5: 4, 6: 4}, {7: 6, 8: 2}),
]

SPLIT = T.StructType([
    T.StructField("featureIndex", T.IntegerType()),
    T.StructField("leftCategoriesOrThreshold", T.ArrayType(T.DoubleType())),
    T.StructField("numCategories", T.IntegerType()),
])
NODE = T.StructType([
    T.StructField("id", T.IntegerType()), T.StructField("prediction", T.DoubleType()),
    T.StructField("impurity", T.DoubleType()),
    T.StructField("impurityStats", T.ArrayType(T.DoubleType())),
    T.StructField("rawCount", T.LongType()), T.StructField("gain", T.DoubleType()),
    T.StructField("leftChild", T.IntegerType()), T.StructField("rightChild", T.IntegerType()),
    T.StructField("split", SPLIT),
])
NODES = T.StructType([T.StructField("model_id", T.LongType()),
                      T.StructField("tree_id", T.IntegerType()),
                      T.StructField("node", NODE)])


def _stats(counts: dict[int, int]) -> list[float]:
    return [float(counts.get(c, 0)) for c in range(9)]


def _winner(stats: list[float]) -> float:
    return float(stats.index(max(stats)))


def stump_nodes(model_id: int = 7, stumps=STUMPS) -> list[tuple]:
    rows = []
    for tree, (feature, threshold, left, right) in enumerate(stumps):
        ls, rs = _stats(left), _stats(right)
        root = [a + b for a, b in zip(ls, rs)]
        rows.append((model_id, tree, (0, _winner(root), 0.5, root, 16, 0.1, 1, 2,
                                      (feature, [threshold], -1))))
        for nid, st in ((1, ls), (2, rs)):
            rows.append((model_id, tree, (nid, _winner(st), 0.4, st, 8, -1.0, -1, -1,
                                          (-1, [], -1))))
    return rows


def model_rows(model_id: int = 7, num_trees: int = 3) -> list[tuple]:
    meta = {"class": "org.apache.spark.ml.classification.RandomForestClassificationModel",
            "timestamp": 1767225600000, "sparkVersion": "3.4.0",
            "uid": f"RandomForestClassifier_test{model_id}",
            "paramMap": {"impurity": "gini", "numTrees": num_trees, "labelCol": "quality"},
            "defaultParamMap": {}, "numFeatures": 11, "numClasses": 9, "numTrees": num_trees}
    return [(model_id, f"file:///models/{model_id}", num_trees, 1, "gini", 11, 9, 42,
             json.dumps(meta))]


MODELS = ("model_id bigint, uri string, num_trees int, max_depth int, impurity string, "
          "num_features int, num_classes int, train_seed bigint, metadata string")


def brute_force_votes(features: list[float], stumps=STUMPS) -> list[float]:
    """Votes of the stumps, computed directly."""
    votes = [0.0] * 9
    for feature, threshold, left, right in stumps:
        leaf = _stats(left if features[feature] <= threshold else right)
        total = sum(leaf)
        votes = [v + s / total for v, s in zip(votes, leaf)]
    return votes

"""Why a forest grades samples as it does: per row, and on average over all rows.

Both read the forest's nodes.  A forest is small and is sent to the tasks,
where numpy walks its trees for a whole batch of rows at once; the rows
themselves never leave their partitions.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforest.operators.assemble import features_present
from tabforest.operators.forest import ForestUnavailable
from tabforest.spec import FEATURES

#: Contributions of a smaller size are rounding errors.
LEAST_CONTRIBUTION = 1e-9


class Tree(NamedTuple):
    """A tree's nodes by position, the root first; ``left`` is negative at leaves."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    shares: np.ndarray  # of the classes, in each node


def trees_of(nodes: DataFrame) -> list[Tree]:
    """The trees of one forest from its node rows (``tree_id`` and ``node``, each node once)."""
    rows = (nodes.select("tree_id", "node.id", "node.leftChild", "node.rightChild", "node.split.featureIndex",
                         F.get("node.split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold"), "node.impurityStats")
            .toPandas().sort_values(["tree_id", "id"]))
    if rows.empty:
        raise ForestUnavailable("the forest has no trees")
    found = []
    for _, tree in rows.groupby("tree_id"):
        ids, stats = tree["id"].to_numpy(), np.array(tree["impurityStats"].tolist(), float)
        left, right = (np.where(tree[side] >= 0, np.searchsorted(ids, tree[side]), -1) for side in ("leftChild", "rightChild"))
        found.append(Tree(tree["featureIndex"].to_numpy(), tree["threshold"].to_numpy(float), left, right,
                          stats / stats.sum(axis=1, keepdims=True)))
    return found


def contributions(trees: list[Tree], values: np.ndarray, grades: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The forest's confidence in each row's grade before any split, and what each feature adds to it.

    A step down a tree adds the change of the grade's share to the feature
    that is split on.  Base and additions sum to the grade's probability.
    """
    base, added = np.zeros(len(values)), np.zeros(values.shape)
    for tree in trees:
        base += tree.shares[0, grades]
        rows, at = np.arange(len(values)), np.zeros(len(values), int)
        while len(rows):
            inner = tree.left[at] >= 0
            rows, at = rows[inner], at[inner]
            feature = tree.feature[at]
            child = np.where(values[rows, feature] <= tree.threshold[at], tree.left[at], tree.right[at])
            added[rows, feature] += tree.shares[child, grades[rows]] - tree.shares[at, grades[rows]]
            at = child
    added /= len(trees)
    added[np.abs(added) < LEAST_CONTRIBUTION] = 0.0
    return base / len(trees), added


def explain_grades(scored: DataFrame, nodes: DataFrame, keep: Sequence[str],
                   features: Sequence[str] = FEATURES) -> DataFrame:
    """One row per scored row and feature: what its value added to the confidence in the predicted grade.

    ``scored`` has the features, without nulls or NaN, and ``prediction`` by
    the forest of ``nodes``.  Output: the ``keep`` columns, ``feature``,
    ``value``, ``prediction``, ``base`` and ``contribution`` (see
    :func:`contributions`).
    """
    trees = trees_of(nodes)

    @F.pandas_udf("base double, added array<double>")
    def explained(values: pd.Series, grades: pd.Series) -> pd.DataFrame:
        rows = np.array(values.tolist(), float).reshape(len(values), len(features))
        base, added = contributions(trees, rows, grades.to_numpy().astype(int))
        return pd.DataFrame({"base": base, "added": list(added)})

    named = F.explode(F.arrays_zip(F.array(*map(F.lit, features)).alias("feature"), F.col("_values").alias("value"),
                                   F.col("_why.added").alias("contribution"))).alias("_one")
    return (scored.withColumn("_values", F.array(*features))
            .withColumn("_why", explained("_values", "prediction"))
            .select(*keep, "prediction", "_why.base", named)
            .select(*keep, "_one.feature", "_one.value", "prediction", "base", "_one.contribution"))


def split_points(trees: list[Tree], n_features: int) -> list[np.ndarray]:
    """The different thresholds at which the forest splits each feature, in order."""
    return [np.unique(np.concatenate([tree.threshold[(tree.left >= 0) & (tree.feature == f)] for tree in trees]))
            for f in range(n_features)]


def reachable(tree: Tree, values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each leaf, in how many rows it is reached as they are, and if only one feature had another value.

    The counts are those of the rows that reach the leaf, followed by those
    that miss it because of each feature alone.
    """
    waiting = [(0, np.arange(len(values)), np.zeros(len(values), int))]
    while waiting:
        node, rows, missed = waiting.pop()
        if tree.left[node] < 0:
            yield node, np.bincount(missed, minlength=values.shape[1] + 1)
            continue
        by = tree.feature[node] + 1
        goes_left = values[rows, by - 1] <= tree.threshold[node]
        for child, goes in ((tree.left[node], goes_left), (tree.right[node], ~goes_left)):
            stays = goes | (missed == 0) | (missed == by)
            waiting.append((child, rows[stays], np.where(goes, missed, by)[stays]))


def leaf_pieces(tree: Tree, points: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each leaf, the first piece of each feature's values that leads to it and the one after the last."""
    waiting = [(0, np.zeros(len(points), int), np.array([len(p) + 1 for p in points]))]
    while waiting:
        node, low, high = waiting.pop()
        if tree.left[node] < 0:
            yield node, low, high
            continue
        feature = tree.feature[node]
        cut = np.searchsorted(points[feature], tree.threshold[node]) + 1
        below, above = high.copy(), low.copy()
        below[feature], above[feature] = min(high[feature], cut), max(low[feature], cut)
        waiting += [(tree.left[node], low, below), (tree.right[node], above, high)]


def grade_response(samples: DataFrame, nodes: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """The forest's expected grade for each piece of each feature's values, averaged over all samples.

    The thresholds at which the forest splits a feature cut its values into
    pieces.  Every sample with all features present is given a value of the
    piece and keeps its other features; ``expected_grade`` is the mean of what
    the forest then expects, null without samples.  ``low`` (exclusive) and
    ``high`` (inclusive) bound a piece, null where it is open, and ``n_rows``
    counts the samples whose own value lies in it.

    The samples are read once, whatever the number of pieces: it is enough to
    count, for each leaf, the rows that reach it or miss it by one feature.
    """
    trees = trees_of(nodes)
    points = split_points(trees, len(features))
    width = len(features) + 1
    leaf_at = np.cumsum([0, *(len(tree.left) * width for tree in trees)])
    piece_at = leaf_at[-1] + np.cumsum([0, *(len(p) + 1 for p in points)])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(piece_at[-1], np.int64)
        for batch in batches:
            values = np.column_stack([column.to_numpy(zero_copy_only=False) for column in batch.columns])
            for begin, tree in zip(leaf_at, trees, strict=False):
                for leaf, counts in reachable(tree, values):
                    total[begin + leaf * width:begin + (leaf + 1) * width] += counts
            for f, inner in enumerate(points):
                own = np.searchsorted(inner, values[:, f])
                total[piece_at[f]:piece_at[f + 1]] += np.bincount(own, minlength=len(inner) + 1)
        place = np.flatnonzero(total)
        yield pa.record_batch({"place": place, "n": total[place]})

    rows = samples.filter(features_present(tuple(features))).select(*(F.col(f).cast("double") for f in features))
    summed = rows.mapInArrow(counted, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(piece_at[-1], np.int64)
    total[summed["place"].to_numpy(int)] = summed["n"].to_numpy(int)

    expected = [np.zeros(len(p) + 1) for p in points]
    for begin, tree in zip(leaf_at, trees, strict=False):
        grade = tree.shares @ np.arange(tree.shares.shape[1])
        for leaf, low, high in leaf_pieces(tree, points):
            counts = total[begin + leaf * width:begin + (leaf + 1) * width]
            for f in range(len(features)):
                expected[f][low[f]:high[f]] += (counts[0] + counts[f + 1]) * grade[leaf]
    n_samples = int(total[piece_at[0]:piece_at[1]].sum())
    found = []
    for f, name in enumerate(features):
        bounds = [None, *points[f].tolist(), None]
        for k, grade in enumerate(expected[f].tolist()):
            found.append((name, k + 1, bounds[k], bounds[k + 1], int(total[piece_at[f] + k]),
                          grade / len(trees) / n_samples if n_samples else None))
    return samples.sparkSession.createDataFrame(
        found, "feature string, piece int, low double, high double, n_rows bigint, expected_grade double")

"""What grades rest on, against direct calculation, and the doubtful grades."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabforest.operators.explain import explain_grades, grade_response, trees_of
from tabforest.operators.forest import ForestUnavailable, forest_nodes, predict, stored_forest
from tabforest.plans.tables import LabTables
from tabforest.spec import FEATURES
from tests.forests import NODES, brute_force_votes, stump_nodes

COLUMNS = "id long, " + ", ".join(f"{f} double" for f in FEATURES)


def _stumps(spark):
    return spark.createDataFrame(stump_nodes(7), NODES)


def test_response_equals_scoring_every_changed_row(spark):
    pick = np.random.default_rng(5)
    rows = [[float(v) for v in pick.choice([0.1, 0.6, 0.7, 10.95, 11.0, 12.45, 13.0, float("inf")], 11)] for _ in range(50)]
    rows += rows[:5]
    samples = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)] + [(99, None, *rows[0][1:])], COLUMNS)
    found = grade_response(samples, _stumps(spark)).collect()
    assert [r["piece"] for r in found if r["feature"] == "alcohol"] == [1, 2, 3] and len(found) == 14
    for r in found:
        at = FEATURES.index(r["feature"])
        value = r["high"] if r["high"] is not None else 1e9
        changed = [[*row[:at], value, *row[at + 1:]] for row in rows]
        expected = np.mean([np.dot(brute_force_votes(row), range(9)) / 3 for row in changed])
        low, high = (r["low"] if r["low"] is not None else -np.inf), (r["high"] if r["high"] is not None else np.inf)
        inside = sum((low < row[at] or r["low"] is None) and row[at] <= high for row in rows)
        assert (r["n_rows"], r["expected_grade"]) == (inside, pytest.approx(expected))


def test_response_without_samples_is_null(spark):
    found = grade_response(spark.createDataFrame([], COLUMNS), _stumps(spark)).collect()
    assert len(found) == 14 and {(r["n_rows"], r["expected_grade"]) for r in found} == {(0, None)}
    with pytest.raises(ForestUnavailable, match="no trees"):
        trees_of(_stumps(spark).limit(0))


def test_contributions_sum_to_the_probability(spark, data_root):
    t = LabTables(spark, f"{data_root}/sf0.001")
    scored = predict(stored_forest(spark, t.models, t.nodes), t.samples.withColumn("id", F.monotonically_increasing_id()))
    scored = scored.withColumn("sure", F.get("probability", F.col("prediction").cast("int"))).checkpoint()
    found = explain_grades(scored, forest_nodes(t.nodes, 101), keep=("id", "sure"))
    sums = found.groupBy("id", "sure").agg((F.first("base") + F.sum("contribution")).alias("total"), F.count("*").alias("n"))
    assert sums.count() == scored.count() and sums.where("n != 11 or abs(total - sure) > 1e-7").isEmpty()

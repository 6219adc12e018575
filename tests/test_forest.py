"""Stored forests: writing, loading, checking and scoring."""

import pytest

from tabforest.operators.forest import (
    ForestUnavailable,
    forest_loadability,
    load_forest,
    predict,
    summarize_models,
    write_forest,
)
from tabforest.spec import FEATURES
from tests.forests import MODELS, NODES, brute_force_votes, model_rows, stump_nodes


@pytest.fixture()
def tables(spark):
    models = spark.createDataFrame(model_rows(7) + model_rows(8, num_trees=30), MODELS)
    # Model 8 has metadata but no trees.  Each node row of model 7 appears twice.
    nodes = spark.createDataFrame(stump_nodes(7) + stump_nodes(7), NODES)
    return models, nodes


def _samples(spark):
    # Made-up samples on both sides of every split, plus infinity, -1.0, null and NaN.
    rows = []
    for i, (alcohol, acidity) in enumerate([(9.0, 0.5), (9.0, 0.7), (11.5, 0.6), (11.5, 0.61),
                                           (13.0, 0.2), (13.0, 0.9), (10.95, 0.6),
                                           (float("inf"), 0.3), (12.45, -1.0)]):
        f = [7.0, acidity, 0.3, 2.0, 0.08, 15.0, 40.0, 0.99, 3.3, 0.6, alcohol]
        rows.append((i, 5, *f))
    rows.append((99, None, *([None] + [1.0] * 10)))
    rows.append((98, 6, *([float("nan")] + [1.0] * 10)))
    cols = ", ".join(f"{c} double" for c in FEATURES)
    return spark.createDataFrame(rows, f"sample_id bigint, quality int, {cols}")


def test_scores_equal_brute_force(spark, tables, scratch):
    models, nodes = tables
    model = load_forest(write_forest(models, nodes, 7, f"{scratch}/m7"))
    samples = _samples(spark)
    got = {r["sample_id"]: r for r in predict(model, samples).collect()}
    assert sorted(got) == list(range(9))
    for r in samples.filter("sample_id < 90").collect():
        votes = brute_force_votes([r[c] for c in FEATURES])
        out = got[r["sample_id"]]
        assert out["raw_prediction"] == votes
        assert out["probability"] == [v / 3 for v in votes]
        assert out["prediction"] == float(votes.index(max(votes)))


def test_round_trip_scores_identically(spark, tables, scratch):
    models, nodes = tables
    uri = write_forest(models, nodes, 7, f"{scratch}/m7")
    once = load_forest(uri)
    once.write().overwrite().save(uri)
    twice = load_forest(uri)
    samples = _samples(spark)
    a = sorted(map(tuple, predict(once, samples).select("sample_id", "raw_prediction").collect()))
    b = sorted(map(tuple, predict(twice, samples).select("sample_id", "raw_prediction").collect()))
    assert a == b


def test_forest_without_trees_is_refused(spark, tables, scratch):
    models, nodes = tables
    with pytest.raises(ForestUnavailable):
        write_forest(models, nodes, 8, f"{scratch}/m8")
    with pytest.raises(ForestUnavailable):
        write_forest(models, nodes, 9, f"{scratch}/m9")


def test_summary_and_loadability(spark, tables):
    models, nodes = tables
    rows = {r["model_id"]: r for r in summarize_models(models, nodes).collect()}
    assert (rows[7]["num_trees"], rows[7]["total_nodes"], rows[7]["depth"],
            rows[7]["num_classes"], rows[7]["loadable"]) == (3, 9, 1, 9, True)
    assert (rows[8]["num_trees"], rows[8]["total_nodes"], rows[8]["depth"],
            rows[8]["num_classes"], rows[8]["loadable"]) == (0, 0, None, None, False)


def test_dangling_child_is_not_loadable(spark):
    broken = [r for r in stump_nodes(7) if not (r[1] == 2 and r[2][0] == 2)]
    models = spark.createDataFrame(model_rows(7), MODELS)
    nodes = spark.createDataFrame(broken, NODES)
    assert forest_loadability(models, nodes).first()["loadable"] is False


def test_loads_a_saved_pipeline_too(spark, tables, scratch):
    from pyspark.ml import PipelineModel
    from pyspark.ml.feature import VectorAssembler

    models, nodes = tables
    forest = load_forest(write_forest(models, nodes, 7, f"{scratch}/m7"))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    PipelineModel(stages=[assembler, forest]).write().save(f"{scratch}/pipe")
    again = load_forest(f"{scratch}/pipe")
    samples = _samples(spark)
    a = sorted(map(tuple, predict(forest, samples).select("sample_id", "prediction").collect()))
    b = sorted(map(tuple, predict(again, samples).select("sample_id", "prediction").collect()))
    assert a == b
    with pytest.raises(ForestUnavailable):
        load_forest(f"{scratch}/nothing-here")

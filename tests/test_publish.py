"""A published forest is replaced whole or not at all."""

import json
import glob
import os

import pytest

from tabforest.operators import publish
from tabforest.operators.forest import load_forest, write_forest
from tabforest.plans.grading import publish_forest
from tests.forests import MODELS, NODES, model_rows, stump_nodes


@pytest.fixture()
def forest(spark, scratch):
    return load_forest(write_forest(spark.createDataFrame(model_rows(7), MODELS),
                                    spark.createDataFrame(stump_nodes(7), NODES), 7, f"{scratch}/stored"))


def test_a_failed_move_leaves_the_earlier_forest(spark, scratch, forest, monkeypatch):
    uri, real = f"{scratch}/model", publish._renamed
    publish_forest(forest, uri, {"seed": 1, "partitions": 32})
    [record] = glob.glob(f"{uri}/training/*.json")
    with open(record) as file:
        assert json.load(file) == {"seed": 1, "partitions": 32}

    def refuse(fs, source, target):
        if ".new-" in source.toString():
            raise OSError("made-up failure")
        real(fs, source, target)

    monkeypatch.setattr(publish, "_renamed", refuse)
    with pytest.raises(OSError, match="made-up"):
        publish_forest(forest, uri)
    assert os.path.exists(record) and load_forest(uri).getNumTrees == forest.getNumTrees


def test_a_run_that_died_between_the_moves(spark, scratch, forest):
    uri = f"{scratch}/model"
    publish_forest(forest, uri)
    os.rename(uri, f"{uri}.until-12")
    os.mkdir(f"{uri}.until-9")
    assert load_forest(uri).getNumTrees == forest.getNumTrees
    publish_forest(forest, uri)
    assert publish.current_location(spark, uri) == uri

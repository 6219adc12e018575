"""Streams: restarts neither drop nor repeat a file, and equal the batch result."""

import re

import pytest
from pyspark.sql import functions as F
from tabforest.operators.forest import load_forest, predict, write_forest
from tabforest.spec import FEATURES
from tabforest.streaming.samples import sample_arrivals, score_sample_stream
from tests.conftest import T0
from tests.forests import MODELS, NODES, model_rows, stump_nodes

# Made-up deliveries and lines for the stream tests.
GOOD = "7.6;0.493;0.36;1.4;0.052;7;177;0.99836;3.26;0.75;9.8;5"
HIGH = "7.6;0.493;0.36;1.4;0.052;7;177;0.99836;3.26;0.75;12.0;6"
FILES = [(1, "s3a://b/one.csv", "test", T0.replace(day=1)),
         (2, "s3a://b/two.csv", "test", T0.replace(day=2)),
         (3, "s3a://b/bad.csv", "upload", T0.replace(day=3)),
         (4, "s3a://b/skip.txt", "test", T0.replace(day=4)),
         (5, "s3a://b/empty.csv", None, T0.replace(day=5)),
         (6, "s3a://b/one.csv", "test", T0.replace(day=1))]   # arrives late
LINES = {1: ["h", GOOD, GOOD, HIGH], 2: ["h", HIGH], 3: ["h", GOOD, "1;2"],
         4: ["h", GOOD], 5: ["h"], 6: ["h", HIGH, HIGH]}


def _land(files, inbox, ids):
    files.filter(F.col("file_id").isin(*ids)).coalesce(1).write.mode("append").parquet(inbox)


def _model(spark, scratch):
    models = spark.createDataFrame(model_rows(7), MODELS)
    nodes = spark.createDataFrame(stump_nodes(7), NODES)
    return load_forest(write_forest(models, nodes, 7, f"{scratch}/model"))


def test_sample_stream_equals_batch(spark, scratch):
    model = _model(spark, scratch)
    cols = ", ".join(f"{c} double" for c in FEATURES)
    rows = [(i, 5 if i % 3 else None, *[float(i % 7)] * 10, 9.0 + (i % 6), T0.replace(hour=i % 24))
            for i in range(60)]
    samples = spark.createDataFrame(rows, f"sample_id bigint, quality int, {cols}, "
                                          "loaded_at timestamp_ntz")
    inbox, out, ckpt = f"{scratch}/inbox", f"{scratch}/out", f"{scratch}/ckpt"
    samples.filter("sample_id < 30").coalesce(1).write.mode("append").parquet(inbox)
    score_sample_stream(sample_arrivals(spark, inbox, samples.schema, 1), model, out, ckpt)
    samples.filter("sample_id >= 30").coalesce(1).write.mode("append").parquet(inbox)
    score_sample_stream(sample_arrivals(spark, inbox, samples.schema, 1), model, out, ckpt)
    streamed = sorted(map(tuple, spark.read.parquet(out).collect()))
    batch = predict(model, samples, keep=("sample_id", "quality")).select(
        "sample_id", "quality", "raw_prediction", "probability", "prediction")
    assert streamed == sorted(map(tuple, batch.collect()))
    assert len(streamed) == 60

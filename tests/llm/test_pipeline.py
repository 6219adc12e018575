"""The pipeline from documents to packed sequences, on small made-up documents."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.conftest import prose


def test_each_stage_takes_effect(spark, scratch):
    # made-up insults, a made-up benchmark item and a made-up address
    item = prose(900, 40)
    rows = [(k, prose(k, 80) + (" zorgle blarpish quimfox" if k % 4 == 0 else "")) for k in range(240)]
    rows += [(500, prose(1, 80)), (501, prose(501, 60) + " " + item), (502, prose(502, 60) + " mail jane@example.org now"), (503, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("source", F.lit("a"))
    docs.write.parquet(f"{scratch}/documents.parquet")
    docs.select("doc_id", (F.instr("text", "zorgle") > 0).cast("int").alias("toxic")).write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, kept, scratch).write.parquet(f"{scratch}/{name}")
        kept = spark.read.parquet(f"{scratch}/{name}")
        assert kept.columns == docs.columns
    clean = {k for k in range(240) if k % 4} | {502, 503}
    assert {r["doc_id"] for r in kept.collect()} == clean
    assert "<EMAIL>" in kept.where("doc_id = 502").first()["text"]

    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert {r["doc_id"] for r in pieces} == clean
    assert all(np.frombuffer(r["ids"], "<u4").size == r["length"] for r in pieces)
    assert all(np.frombuffer(r["ids"], "<u4")[-1] == 1 for r in pieces if r["start"] + r["length"] == r["doc_tokens"])

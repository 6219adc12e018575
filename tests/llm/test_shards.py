"""Shuffled shards: a round trip of all rows, even sizes, and growth by one shard."""

from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabforest.llm import queries
from tabforest.llm.shards import fisher_yates, read_shards, shard_of, write_shards
from tests.llm.conftest import prose


@pytest.mark.parametrize("bucket_bytes", [1 << 26, 2000])
def test_every_row_comes_back_once(spark, scratch, odd_docs, bucket_bytes):
    # a third of the rows repeat one row
    same = spark.range(300).select(F.lit(5).cast("long").alias("doc_id"), F.lit("same text").alias("text"))
    docs = odd_docs.unionByName(same, allowMissingColumns=True).withColumns({"shard": F.lit("own"), "place": F.lit(1)})
    docs = docs.unionByName(spark.range(100, 700).select(F.col("id").alias("doc_id"), F.lit("text").alias("text")),
                            allowMissingColumns=True)
    write_shards(docs, f"{scratch}/shards", bucket_bytes=bucket_bytes)
    found = read_shards(spark, f"{scratch}/shards")
    assert {*found.columns} == {*docs.columns, "shard_", "place_", "slot"} - {"place"}
    rows = found.collect()
    assert Counter((r["doc_id"], r["text"], r["key"], r["shard_"]) for r in rows) == Counter(
        (r["doc_id"], r["text"], r["key"], r["shard"]) for r in docs.collect())
    for shard, n in Counter(r["shard"] for r in rows).items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == [*range(n)]
    assert len({r["shard"] for r in rows if r["doc_id"] == 5}) == 1


def test_a_seed_gives_one_random_order(spark, scratch):
    docs = spark.range(0, 4000, 1, 4).select(F.col("id").alias("doc_id"), F.lit("x" * 50).alias("text"))
    orders = []
    for run, seed in enumerate([1, 1, 2]):
        write_shards(docs, f"{scratch}/{run}", shards=2, seed=seed, bucket_bytes=20_000)
        rows = read_shards(spark, f"{scratch}/{run}").orderBy("shard", "slot").collect()
        orders.append([r["doc_id"] for r in rows])
    assert orders[0] == orders[1] != orders[2]
    assert abs(np.corrcoef(np.arange(4000), orders[0])[0, 1]) < 0.1


def test_fisher_yates_draws_all_orders_alike():
    rng = np.random.default_rng(7)
    drawn = Counter(tuple(fisher_yates(np.arange(3), rng).tolist()) for _ in range(6000))
    assert len(drawn) == 6 and min(drawn.values()) > 850
    assert fisher_yates(np.zeros(0, int), rng).tolist() == []


def test_a_further_shard_takes_rows_only_into_itself(spark):
    found = spark.range(20_000).select(*(shard_of(F.col("id"), n).alias(str(n)) for n in (1, 8, 9))).collect()
    assert all(r["9"] in (8, r["8"]) and r["1"] == 0 for r in found)
    assert all(2300 < n < 2700 for n in Counter(r["8"] for r in found).values())


def test_registered_columns(spark, scratch):
    texts = [prose(k, k) for k in range(60)] + [None, "", "é"]
    spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    found = {r["doc_id"]: r for r in queries.sharded_documents(spark, scratch).collect()}
    data = [(text or "").encode() for text in texts]
    assert {k: (r["size"], r["text_crc32"]) for k, r in found.items()} == {k: (len(d) + 1, crc32(d)) for k, d in enumerate(data)}
    assert all(r["grown_shard"] in (8, r["shard"]) and r["law"] == "key" for r in found.values())

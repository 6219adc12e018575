"""From crawled documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the session, the documents
that the step before it kept, and the folder with the other tables, and
returns a DataFrame; ``run`` writes each result as Parquet under the session's
checkpoint folder before the next step reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabforest.llm.jaccard import one_of_each
from tabforest.llm.leaks import drop_leaks
from tabforest.llm.private import redact_private
from tabforest.llm.queries import packed, toxicity_model
from tabforest.llm.toxicity import drop_toxic
from tabforest.session import work_location


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that are more likely toxic than not."""
    return drop_toxic(docs, toxicity_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def without_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return redact_private(docs)


def in_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokenized documents in sequences of one length, ready for training.

    ``ids`` holds each piece's token ids as little-endian unsigned 32-bit numbers.
    """
    return packed(docs, with_ids=True)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_copies),
    ("decontamination", without_benchmark),
    ("private_data", without_private_data),
    ("packing", in_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of the documents in ``sf_dir`` after all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        kept = work_location(spark, name)
        stage(spark, docs, sf_dir).write.parquet(kept)
        docs = spark.read.parquet(kept)
    return docs

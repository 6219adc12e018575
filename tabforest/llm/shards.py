"""Documents in random order, in shards that keep their documents when more shards are added."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforest.session import DEFAULT_BROADCAST_ROWS, checkpoint_root

#: About so many bytes of texts are shuffled in memory at once.
BUCKET_BYTES = 1 << 26
_OWN = ("shard", "bucket", "place")


def shard_of(key: Column, shards: int, seed: int = 42) -> Column:
    """The shard, from 0, whose seeded hash with the key is highest.

    Only the key and the number of shards decide.  One shard more takes a key
    only where its own hash is the highest, so no key moves between the others.
    """
    draws = [F.struct(F.xxhash64(F.lit(seed), F.lit(shard), key).alias("draw"), F.lit(shard).alias("shard"))
             for shard in range(shards)]
    return F.greatest(*draws)["shard"] if shards > 1 else F.lit(0)


def write_shards(docs: DataFrame, location: str, shards: int = 8, seed: int = 42, key: str = "doc_id",
                 text_column: str = "text", bucket_bytes: int = BUCKET_BYTES) -> None:
    """Write the rows of ``docs`` as Parquet to ``location``, one folder ``shard=<n>`` for each shard.

    The first pass scatters the rows of a shard evenly over buckets of about
    ``bucket_bytes`` by seeded hashes of their positions, so that rows with
    one key or text fill no bucket.  The second pass brings each bucket into
    random order by a Fisher-Yates shuffle in memory and writes it.  ``bucket``
    and ``place`` give a row's place in its shard.  The same files, read in
    the same splits, give the same order for a seed, also when lost tasks run
    again.

    Rows with a null key share a shard.  Repeated rows, null and empty texts
    are kept.  Columns named like the three above get a closing underscore.
    """
    for name in docs.columns:
        if name in _OWN:
            free = f"{name}_"
            while free in docs.columns:
                free += "_"
            docs = docs.withColumnRenamed(name, free)
            key, text_column = (free if used == name else used for used in (key, text_column))
    total = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    buckets = total // (shards * bucket_bytes) + 1
    scattered = docs.withColumn("shard", shard_of(F.col(key), shards, seed)).withColumn(
        "place", F.xxhash64(F.lit(seed), F.monotonically_increasing_id())).withColumn(
        "bucket", F.pmod("place", F.lit(buckets)))

    def shuffled(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = pa.Table.from_batches(groups)
        rng = np.random.default_rng([seed, bucket["shard"][0].as_py(), bucket["bucket"][0].as_py()])
        # rows arrive in any order; from that of their hashes, a seed always leads to the same one
        order = fisher_yates(np.argsort(bucket["place"].to_numpy()), rng)
        at = bucket.schema.get_field_index("place")
        for low in range(0, len(order), 1000):
            rows = bucket.take(order[low:low + 1000])
            yield from rows.set_column(at, "place", pa.array(np.arange(low, low + len(rows)))).to_batches()

    (scattered.groupBy("shard", "bucket").applyInArrow(shuffled, scattered.schema)
     .sortWithinPartitions("shard", "bucket", "place").write.partitionBy("shard").parquet(location))


def fisher_yates(values: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """The values in random order: each place from the last on swaps with one up to itself."""
    shuffled = values.tolist()
    for last, chosen in zip(range(len(shuffled) - 1, 0, -1),
                            rng.integers(0, np.arange(len(shuffled), 1, -1)).tolist(), strict=True):
        shuffled[last], shuffled[chosen] = shuffled[chosen], shuffled[last]
    return np.array(shuffled, np.int64)


def read_shards(spark: SparkSession, location: str) -> DataFrame:
    """The rows that ``write_shards`` wrote, with ``slot``, their number in their shard, from 0 without gaps."""
    checkpoint_root(spark)
    rows = spark.read.parquet(location)
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (rows.groupBy("shard", "bucket").agg(F.count("*").alias("n_"))
              .select("shard", "bucket", F.coalesce(F.sum("n_").over(before), F.lit(0)).alias("first_")).checkpoint())
    # one row for each bucket; joined without moving the texts while they are few
    if firsts.count() <= DEFAULT_BROADCAST_ROWS:
        firsts = F.broadcast(firsts)
    return (rows.join(firsts, ["shard", "bucket"]).withColumn("slot", F.col("first_") + F.col("place"))
            .drop("bucket", "place", "first_"))

"""The vectors with the greatest inner products, exactly."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabforest.session import checkpoint_root, spread

# Each score is the sum of so many partial scores, over as many ranges of dimensions.
LISTS = 2
# Numbers in one broadcast block of queries, 64 MB.
QUERY_NUMBERS = 8_000_000
# Scores computed at a time.
SCORES = 4_000_000
_ENTRIES = "query_id long, vec_id long, score long"


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5,
                 id_column: str = "vec_id", vector_column: str = "vector") -> DataFrame:
    """For each query the ``k`` other vectors with the greatest inner products; ties go to smaller ids.

    Both tables hold ids and arrays of whole numbers.  Vectors are searched
    in three phases that share a uniform threshold.  Each task first lists the best
    candidates by partial scores over each half of the dimensions, and the
    k-th best full score among all these lists is a safe cutoff.  A score of
    at least the cutoff has a partial score of at least its half, so in the
    second phase the tasks collect just the entries with such a part.  In the
    third their full scores are computed and ranked.  Queries are broadcast in
    blocks of a bounded size, each searched in turn.

    Rows without an id or a vector, and vectors of another length than most,
    take no part.  A repeated query is answered once; a candidate with the
    query's own id is left out; a repeated candidate counts each time.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    """
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    rows = spread(rows.where("id is not null and vector is not null")).checkpoint()
    length = rows.agg(F.mode(F.size("vector"))).first()[0] or 0
    rows = rows.where(F.size("vector") == length)
    asked = (queries.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
             .where((F.size("vector") == length) & F.col("id").isNotNull()).groupBy("id").agg(F.min("vector").alias("vector")))
    blocks = asked.count() * length // QUERY_NUMBERS + 1
    found = [_search(rows, asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block), length, k) for block in range(blocks)]
    return reduce(DataFrame.union, found)


def _search(rows: DataFrame, asked: DataFrame, length: int, k: int) -> DataFrame:
    context = rows.sparkSession.sparkContext
    block = asked.orderBy("id").toArrow()
    ids = block["id"].to_numpy()
    matrix = np.array(block["vector"].to_pylist(), np.int64).reshape(len(ids), length)
    queries = context.broadcast((ids, matrix))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def ranked(entries: DataFrame) -> DataFrame:
        return entries.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    listed = rows.mapInArrow(_scored(queries, lambda parts: _best_of_each(parts, k)), _ENTRIES).distinct()
    reached = dict(map(tuple, ranked(listed).where(F.col("rank") == k).select("query_id", "score").collect()))
    cutoff = context.broadcast(np.array([reached.get(i, -np.inf) for i in ids.tolist()]))
    collected = rows.mapInArrow(_scored(queries, lambda parts: _sufficient(parts, cutoff.value)), _ENTRIES)
    return ranked(collected).select("query_id", "rank", "vec_id", "score").checkpoint()


def _best_of_each(parts: list[np.ndarray], k: int) -> np.ndarray:
    """Marks each query's ``k`` best candidates by each partial score, and one more for the query itself."""
    marks = np.zeros(parts[0].shape, bool)
    for part in parts:
        best = np.argpartition(-part, min(k, part.shape[1] - 1), axis=1)[:, :k + 1]
        np.put_along_axis(marks, best, True, axis=1)
    return marks


def _sufficient(parts: list[np.ndarray], cutoff: np.ndarray) -> np.ndarray:
    """Marks candidates with a part of at least the cutoff's share whose full score reaches the cutoff."""
    marks = reduce(np.logical_or, [part >= cutoff[:, None] / LISTS for part in parts])
    query, candidate = np.nonzero(marks)
    marks[query, candidate] = sum(part[query, candidate] for part in parts) >= cutoff[query]
    return marks


def _scored(queries: object, choose: Callable[[list[np.ndarray]], np.ndarray]) -> Callable:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, matrix = queries.value
        step = max(1, SCORES // max(1, len(ids)))
        for batch in batches if len(ids) else ():
            for low in range(0, len(batch), step):
                part = batch.slice(low, step)
                own = part["id"].to_numpy()
                vectors = part["vector"].flatten().to_numpy().reshape(len(own), -1)
                # sums below 2 ** 53 are exact in floating point, and much faster
                largest = float(np.abs(matrix).max(initial=0)) * float(np.abs(vectors).max(initial=0))
                kind = np.float64 if largest * matrix.shape[1] < 2 ** 53 else np.int64
                parts = [a.astype(kind) @ b.astype(kind).T for a, b in zip(
                    np.array_split(matrix, LISTS, axis=1), np.array_split(vectors, LISTS, axis=1), strict=True)]
                query, candidate = np.nonzero(choose(parts) & (ids[:, None] != own))
                total = sum(p[query, candidate] for p in parts).astype(np.int64)
                yield pa.record_batch({"query_id": ids[query], "vec_id": own[candidate], "score": total})
    return score

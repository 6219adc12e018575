"""A sample of documents that resembles a target collection."""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforest.llm.text import slices
from tabforest.session import checkpoint_root

#: Word runs of all lengths up to this are counted.
LONGEST_RUN = 3
BUCKETS = 10_000
#: What stands between words once A to Z are lower-cased: all ASCII but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The lower-cased words of all texts, and the text of each."""
    parts = pc.split_pattern_regex(pc.ascii_lower(texts), SEPARATORS)
    words, owner = pc.list_flatten(parts), pc.list_parent_indices(parts)
    filled = pc.greater(pc.binary_length(words), 0)
    return words.filter(filled).dictionary_encode(), owner.filter(filled).to_numpy().astype(np.int64)


def word_runs(texts: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket and the text of each run of 1 to ``LONGEST_RUN`` words, and the number of words of each text.

    A run's bucket is the CRC-32 of its words, joined by one space, modulo
    ``buckets``.  Each distinct run is summed once, from the sum of the run
    without its last word.
    """
    words, owner = _words(texts)
    at = words.indices.to_numpy().astype(np.int64)
    spelled = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
    following = [b" " + word for word in spelled]
    sums, run = np.fromiter(map(crc32, spelled), np.int64, len(spelled)), at
    found, owners = [(sums % buckets)[run]], [owner]
    for length in range(2, LONGEST_RUN + 1):
        # the runs of one word less, shifted against the words: a pair of indices is a longer run
        pairs = pa.array(run[:-1] * len(spelled) + at[length - 1:]).dictionary_encode()
        before, last = np.divmod(pairs.dictionary.to_numpy(), max(len(spelled), 1))
        sums = np.fromiter(map(crc32, map(following.__getitem__, last.tolist()), sums[before].tolist()),
                           np.int64, len(last))
        run = pairs.indices.to_numpy().astype(np.int64)
        within = owner[:len(run)] == owner[length - 1:]
        found.append((sums % buckets)[run[within]])
        owners.append(owner[:len(run)][within])
    return np.concatenate(found), np.concatenate(owners), np.bincount(owner, minlength=len(texts))


def count_runs(texts: DataFrame, buckets: int = BUCKETS, text_column: str = "text") -> np.ndarray:
    """How many word runs of all texts fall into each bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch):
                total += np.bincount(word_runs(part["text"], buckets)[0], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.record_batch({"bucket": held, "n": total[held]})

    found = texts.select(F.col(text_column).alias("text")).mapInArrow(counted, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much likelier each bucket is in the target than in the source, in thousandths of a natural logarithm.

    One is added to each count, so that no bucket is impossible.
    """
    size, wanted = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * size / ((s + 1) * wanted)))
                     for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Per document ``n_words``, ``n_features`` (its word runs) and ``weight``, the sum of their buckets' gains."""

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found, owner, words = word_runs(part["text"], len(gains))
                order = np.argsort(owner, kind="stable")
                sums = np.concatenate([[0], np.cumsum(gains.take(found[order]))])
                first = np.searchsorted(owner[order], np.arange(len(part) + 1))
                yield pa.record_batch({"doc_id": part["doc_id"], "n_words": words, "n_features": np.diff(first),
                                       "weight": np.diff(sums[first])})

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        weighed, f"doc_id {kind}, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, seed: int = 42, fewest_words: int = 20,
             buckets: int = BUCKETS) -> DataFrame:
    """Draw documents of ``docs`` with chances in proportion to how likely the target makes them.

    Returns every document's ``doc_id``, ``n_words``, ``n_features``,
    ``weight``, ``score`` and ``rank``.  The weight is the logarithm of the
    likelihood ratio of a document's word runs, times 1000; the score adds
    Gumbel noise drawn from the seed and the id, so the highest scores are a
    sample without replacement.  ``percent`` of the documents with
    ``fewest_words`` are drawn and ranked from 1; the others' rank is null.
    Ties go to the smaller id.

    Null and empty texts have no word runs and the weight 0.  A null id draws
    as an empty one and comes last in ties.  Repeated rows are drawn apart.
    """
    gains = bucket_gains(count_runs(docs, buckets), count_runs(target, buckets))
    identity = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(identity, 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / F.lit(4294967296.0))))
    scored = weigh_documents(docs, gains).withColumn("score", F.col("weight") + noise)
    return _with_ranks(scored, F.col("n_words") >= fewest_words, percent)


def _with_ranks(scored: DataFrame, eligible: F.Column, percent: int) -> DataFrame:
    """``rank`` for ``percent`` of the eligible rows, by score and id.

    The rows are written to the checkpoint folder, sorted over many tasks and
    written again; a rank is a row's place in its part after the parts before it.
    """
    spark = scored.sparkSession
    checkpoint_root(spark)
    # the row number only splits rows with equal ids and scores over tasks
    ordered = (scored.withColumns({"eligible_": eligible, "row_": F.monotonically_increasing_id()}).checkpoint()
               .orderBy(F.desc("eligible_"), F.desc("score"), F.asc_nulls_last("doc_id"), "row_").drop("row_")
               .withColumns({"part_": F.spark_partition_id(), "place_": F.monotonically_increasing_id()}).checkpoint())
    parts = ordered.groupBy("part_").agg(F.count("*").alias("n"), F.count_if("eligible_").alias("chosen")).collect()
    before, firsts = 0, []
    for part in sorted(parts):
        firsts.append((part["part_"], before))
        before += part["n"]
    last = percent * sum(part["chosen"] for part in parts) // 100
    firsts = F.broadcast(spark.createDataFrame(firsts, "part_ int, first_ long"))
    rank = F.col("first_") + F.col("place_").bitwiseAND((1 << 33) - 1) + 1
    return (ordered.join(firsts, "part_").withColumn("rank", F.when(rank <= last, rank))
            .drop("part_", "place_", "first_", "eligible_"))

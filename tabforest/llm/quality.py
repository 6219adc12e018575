"""Document quality from the text itself and from the site it comes from."""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforest.llm.text import UNSPACED, slices, text_bytes, words_of
from tabforest.session import checkpoint_root

_BYTE = np.arange(256)
_SYMBOL = np.isin(_BYTE, np.frombuffer(b"#$%&*+/<=>@[\\]^_`{|}~!", np.uint8))
_UPPER = (_BYTE >= 65) & (_BYTE <= 90)
_DIGIT = (_BYTE >= 48) & (_BYTE <= 57)
FEATURES = ("symbols", "upper", "digits", "repeated", "lines", "words", "word_length")
# Bounds of how many documents a prior is worth.
WEAKEST, STRONGEST = 1.0, 10_000.0


def text_features(texts: pa.Array) -> np.ndarray:
    """Shares of symbols, capitals, digits, words that repeat the one before, and line breaks; log of words; word length."""
    words = words_of(texts, UNSPACED)
    offsets = text_bytes(texts)[1]
    counts, sizes = np.diff(words.first), np.maximum(np.diff(offsets), 1)

    def share(marks: np.ndarray, first: np.ndarray, of: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(marks)])[first]) / of

    owner = words.owner()
    same = np.zeros(len(owner), bool)
    same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    some = np.maximum(counts, 1)
    found = [share(marks[words.data], offsets, sizes) for marks in (_SYMBOL, _UPPER, _DIGIT)]
    found += [share(same, words.first, some), share(words.data == 10, offsets, some),
              np.log1p(counts) / 10, share(words.end - words.start, words.first, some) / 100]
    return np.sqrt(np.stack(found, axis=1))


def rate_quality(docs: DataFrame, labelled: DataFrame, rows: int = 20_000, id_column: str = "doc_id",
                 text_column: str = "text", host_column: str = "host", path_column: str = "path",
                 label_column: str = "quality") -> DataFrame:
    """Per document the probability that it is good, given its text and its site.

    A logistic regression on features of the whole text, fitted on about
    ``rows`` labelled texts (1 good, 0 not) chosen by a hash of their ids,
    gives each document's own ``evidence``.  Sites are judged by the mean
    evidence of all their documents, level by level: a host's mean is drawn
    towards that of the corpus, and the mean of a path on it towards the
    host's.  How strongly is estimated from how much the sites differ, so a
    site with few documents stays near its prior and a large one speaks for
    itself.  ``score`` combines the evidence with the odds of the document's
    path, from which its own evidence is left out.

    Null hosts and paths are sites of their own.  Null texts are empty.
    Without labels of both kinds every document has the share of good labels
    as its evidence, or 0.5.  Returns the id, host and path, ``evidence``,
    ``host_quality``, ``path_quality``, ``score`` and ``keep`` (score of at
    least 0.5).
    """
    checkpoint_root(docs.sparkSession)
    known = labelled.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                            F.col(label_column).cast("double").alias("label")).where("label in (0, 1)")
    weights, base = _learned(known, rows)
    rated = docs.select(F.col(id_column).alias("id"), F.col(host_column).cast("string").alias("host"),
                        F.col(path_column).cast("string").alias("path"), F.col(text_column).alias("text"))
    kind = docs.schema[id_column].dataType.simpleString()

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                odds = np.clip(text_features(part["text"]) @ weights + base, -12, 12)
                yield pa.record_batch([part["id"], part["host"], part["path"], pa.array(1 / (1 + np.exp(-odds)))],
                                      ["id", "host", "path", "evidence"])

    rated = rated.mapInArrow(rate, f"id {kind}, host string, path string, evidence double").checkpoint()
    paths = _summed(rated, "host", "path").checkpoint()
    hosts = _summed(paths, "host")
    total = paths.agg(F.sum("good") / F.sum("n")).first()[0] or 0.5
    strength = _strength(hosts.withColumn("prior", F.lit(total)))
    hosts = hosts.select(F.col("host").alias("host_"), _shrunk(F.lit(total), strength).alias("host_quality"))
    paths = paths.join(hosts, F.col("host").eqNullSafe(F.col("host_")))
    strength = _strength(paths.withColumn("prior", F.col("host_quality")))
    paths = paths.select("host_", F.col("path").alias("path_"), "host_quality", "n", "good",
                         _shrunk(F.col("host_quality"), strength).alias("path_quality"))
    others = (F.col("good") - F.col("evidence") + strength * F.col("host_quality")) / (F.col("n") - 1 + strength)
    odds = _odds(F.col("evidence")) + _odds(others) - _odds(F.lit(total))
    same = F.col("host").eqNullSafe(F.col("host_")) & F.col("path").eqNullSafe(F.col("path_"))
    return (rated.join(paths, same).withColumn("score", 1 / (1 + F.exp(-odds)))
            .select(F.col("id").alias(id_column), F.col("host").alias(host_column), F.col("path").alias(path_column),
                    "evidence", "host_quality", "path_quality", "score", (F.col("score") >= 0.5).alias("keep")))


def _learned(known: DataFrame, rows: int) -> tuple[np.ndarray, float]:
    counts = dict(map(tuple, known.groupBy("label").count().collect()))
    good, bad = counts.get(1.0, 0), counts.get(0.0, 0)
    if not good or not bad:
        return np.zeros(len(FEATURES)), log((good + 0.5) / (bad + 0.5))
    chosen = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(min(1.0, rows / (good + bad)) * 1_000_000)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = pa.array(list(text_features(part["text"])), pa.list_(pa.float64()))
                yield pa.record_batch([found, part["label"]], ["features", "label"])

    measured = known.where(chosen).select("text", "label").mapInArrow(measure, "features array<double>, label double").checkpoint()
    fitted = LogisticRegression(regParam=1e-4, maxIter=50).fit(
        measured.select(array_to_vector("features").alias("features"), "label"))
    return fitted.coefficients.toArray(), float(fitted.intercept)


def _summed(rated: DataFrame, *site: str) -> DataFrame:
    """The number of documents of each site and the sum of their evidence."""
    n, good = (F.sum("n"), F.sum("good")) if "n" in rated.columns else (F.count("*"), F.sum("evidence"))
    return rated.groupBy(*site).agg(n.alias("n"), good.alias("good"))


def _strength(sites: DataFrame) -> float:
    """How many documents a site's prior is worth, by the method of moments.

    The squared distance of site means from their priors, beyond what chance
    explains, is how much sites truly differ.
    """
    mean, prior = F.col("good") / F.col("n"), F.col("prior")
    chance = F.sum(prior * (1 - prior))
    apart = F.sum(F.col("n") * (mean - prior) ** 2)
    row = sites.agg(chance.alias("chance"), apart.alias("apart"), F.sum("n").alias("n"), F.count("*").alias("sites")).first()
    if not row["sites"]:
        return WEAKEST
    # E[n (mean - prior)^2] = chance + (n - 1) * spread * prior * (1 - prior), spread = 1 / (strength + 1)
    spread = (row["apart"] - row["chance"]) / max(1e-9, row["chance"] / row["sites"] * max(1, row["n"] - row["sites"]))
    return min(STRONGEST, max(WEAKEST, 1 / spread - 1)) if spread > 0 else STRONGEST


def _shrunk(prior: Column, strength: float) -> Column:
    return (F.col("good") + strength * prior) / (F.col("n") + strength)


def _odds(p: Column) -> Column:
    p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(p / (1 - p))

"""Near-duplicate documents by the Jaccard similarity of their word shingles."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforest.llm.graph import components
from tabforest.llm.text import ALPHANUMERIC, shingles, slices, words_of
from tabforest.session import checkpoint_root

SHINGLE_WORDS = 5
# 30 bands of 5 MinHash values miss a pair of similarity 0.8 once in 150,000.
BANDS, BAND_ROWS = 30, 5
# At this similarity they miss one pair in ten.
LEAST_THRESHOLD = 0.6
HASHES = BANDS * BAND_ROWS
MULTIPLIERS = np.random.default_rng(20).integers(1, 1 << 31, HASHES).astype(np.uint32) * np.uint32(2) + np.uint32(1)
# MinHash values compared between two looks at the posterior.
COMPARED = 25
# Texts of a group, and about how many bytes of them, that meet those of another block in one task.
BLOCK, BLOCK_BYTES = 1000, 8 << 20

HAS_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    threshold: float = 0.8, tolerance: float = 1e-4) -> DataFrame:
    """One row per row of ``docs``: its id, its class, its number of links and a hash of its text.

    Two documents are linked when the sets of their five-word shingles (lower
    case, punctuation left out) have a Jaccard similarity of at least
    ``threshold``, which must not be below ``LEAST_THRESHOLD``.  ``links`` counts the other rows a document is linked
    with; ``class_id`` is the smallest id among the documents that links
    connect it with, so equal class ids mark near copies.

    Equal texts are reduced to one before anything is compared.  Texts that
    share a band of MinHash values are candidates; connected candidates meet
    in one task (large groups in blocks), where each pair's MinHash values are
    compared step by step.  A pair is dropped as soon as the posterior
    probability that it reaches the threshold is below ``tolerance``; the
    rest are checked on their whole shingle sets.

    Null texts and texts without a word have no links and are classes of
    their own.  A text of one to four words is a single shingle.  A null id
    stays null; it is ignored for class ids unless its class has no other.
    """
    if threshold < LEAST_THRESHOLD:
        raise ValueError(f"pairs of a similarity below {LEAST_THRESHOLD} are not found reliably")
    spark = docs.sparkSession
    checkpoint_root(spark)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                       F.xxhash64(text_column).alias("key"))
    worded = rows.where(F.col("text").rlike(HAS_WORD))
    texts = worded.groupBy("key").agg(F.min("id").alias("first_id"), F.count("*").alias("copies"),
                                       F.max(F.octet_length("text")).alias("bytes")).checkpoint()

    groups = components(_candidates(worded), "key", "hub").join(texts, F.col("node") == F.col("key")).drop("key")
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.least(F.count("*"), F.sum("bytes") / BLOCK_BYTES)))
    sizes = groups.groupBy("root").agg(blocks.cast("int").alias("blocks"))
    members = (groups.join(sizes, "root")
               .select("node", "first_id", "copies", "root", "blocks",
                       F.pmod(F.xxhash64("node", F.lit(1)), F.col("blocks")).cast("int").alias("block")))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    gathered = (worded.join(members, (F.col("key") == F.col("node")) & F.col("id").eqNullSafe(F.col("first_id")))
                .select("key", "copies", "root", "block", "text", other.alias("other"))
                .select("key", "copies", "block", "other", "text",
                        F.xxhash64("root", F.least("block", "other"), F.greatest("block", "other")).alias("meeting"))
                .repartition("meeting").sortWithinPartitions("meeting"))
    linked = gathered.mapInArrow(_verifier(threshold, tolerance), "key long, root long, links long").checkpoint()

    links = linked.groupBy("key").agg(F.sum("links").alias("links"))
    found = components(linked, "key", "root").select(F.col("node").alias("key"), "root").join(links, "key")
    found = texts.join(found, "key", "left")
    root = F.coalesce("root", "key")
    lowest = found.where("root is not null").groupBy("root").agg(F.min("first_id").alias("lowest"))
    classes = found.join(lowest, "root", "left").select(
        "key", F.coalesce("lowest", "first_id").alias("class_id"),
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"))
    has_word = F.coalesce(F.col("text").rlike(HAS_WORD), F.lit(False))
    return (rows.select("id", F.when(has_word, F.col("key")).alias("key"), F.col("key").alias("text_hash")).join(classes, "key", "left")
            .select(F.col("id").alias(id_column), F.coalesce("class_id", "id").alias("class_id"),
                    F.coalesce("links", F.lit(0)).alias("links"), "text_hash"))


def one_of_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options: float) -> DataFrame:
    """The rows of ``docs`` without near copies: of each class the row with the smallest id stays.

    A repeated row stays once.  Rows are told apart by id and text, as an id
    may stand for several texts.
    """
    found = near_duplicates(docs, id_column, text_column, **options).checkpoint()
    own = F.col(id_column).eqNullSafe(F.col("class_id"))
    repeated = found.groupBy(id_column, "text_hash").agg(F.count("*").alias("n"), F.bool_and(own).alias("stays"))
    marked = repeated.where("n > 1 or not stays").select(F.col(id_column).alias("id_"), F.col("text_hash").alias("hash_"), "stays")
    rows = docs.alias("rows")
    same = (F.col(f"rows.{id_column}").eqNullSafe(F.col("marked.id_"))
            & (F.xxhash64(f"rows.{text_column}") == F.col("marked.hash_")))
    once = rows.join(marked.alias("marked"), same, "left_anti")
    again = rows.join(marked.where("stays").alias("marked"), same, "left_semi")
    return once.union(again.dropDuplicates([id_column, text_column]))


def _candidates(worded: DataFrame) -> DataFrame:
    """Edges from texts to the smallest text that shares a band of MinHash values with them."""
    bands = worded.select("key", "text").mapInArrow(_bands, "band long, key long").checkpoint()
    shared = (bands.groupBy("band").agg(F.min("key").alias("hub"), F.max("key").alias("top"))
              .where("hub < top").select("band", "hub"))
    return bands.join(shared, "band").where("key != hub").select("key", "hub").distinct()


def signatures(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The MinHash values of each set of shingles; no set may be empty."""
    high = (values >> np.uint64(32)).astype(np.uint32)
    found = np.empty((len(first) - 1, HASHES), np.uint32)
    for k, multiplier in enumerate(MULTIPLIERS):
        found[:, k] = np.minimum.reduceat(high * multiplier, first[:-1])
    return found


def _shingled(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return shingles(words_of(pc.utf8_lower(texts), ALPHANUMERIC), SHINGLE_WORDS)


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    mixing = np.random.default_rng(21).integers(1, 1 << 62, BAND_ROWS).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    for batch in batches:
        for part in slices(batch):
            found = signatures(*_shingled(part["text"])).reshape(-1, BANDS, BAND_ROWS).astype(np.uint64)
            bands = (found * mixing).sum(axis=2, dtype=np.uint64)
            bands = (bands ^ (bands >> np.uint64(29))) * mixing[0] + np.arange(BANDS, dtype=np.uint64)
            keys = np.repeat(part["key"].to_numpy(), BANDS)
            yield pa.record_batch({"band": bands.view(np.int64).ravel(), "key": keys})


@cache
def fewest_matches(compared: int, threshold: float, tolerance: float) -> int:
    """The fewest of so many equal MinHash values at which a pair is still worth comparing.

    With a uniform prior, m matches of n give the similarity a Beta(m + 1,
    n - m + 1) posterior; its tail beyond the threshold is a binomial sum.
    """
    chance, found = 0.0, 0
    for m in range(compared + 1):
        # P(similarity >= threshold | m of n) = P(Binomial(n + 1, threshold) <= m)
        chance += comb(compared + 1, m) * threshold ** m * (1 - threshold) ** (compared + 1 - m)
        if chance >= tolerance:
            break
        found = m + 1
    return found


def similar_pairs(values: np.ndarray, first: np.ndarray, blocks: np.ndarray,
                  threshold: float, tolerance: float) -> list[tuple[int, int]]:
    """Pairs of sets that reach the threshold, within the only block or between the two."""
    signed = signatures(values, first)
    left = np.flatnonzero(blocks == blocks.min())
    right = np.flatnonzero(blocks == blocks.max())
    alive = np.ones((len(left), len(right)), bool)
    if blocks.min() == blocks.max():
        alive = np.triu(alive, 1)
    equal = np.zeros(alive.shape, np.int32)
    for k in range(0, HASHES, COMPARED):
        for hashes in range(k, k + COMPARED):
            equal += signed[left, hashes, None] == signed[None, right, hashes]
        alive &= equal >= fewest_matches(k + COMPARED, threshold, tolerance)
        if not alive.any():
            return []
    sets = {}
    for k in {*left[alive.any(1)], *right[alive.any(0)]}:
        sets[k] = frozenset(values[first[k]:first[k + 1]].tolist())
    found = []
    for a, b in zip(*(side[at].tolist() for side, at in zip((left, right), np.nonzero(alive), strict=True)), strict=True):
        common = len(sets[a] & sets[b])
        if common >= threshold * (len(sets[a]) + len(sets[b]) - common):
            found.append((a, b))
    return found


def _verifier(threshold: float, tolerance: float) -> Callable:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, "meeting"):
            group = group.take(np.unique(group["key"].to_numpy(), return_index=True)[1])
            if len(group) < 2:
                continue
            blocks = group["block"].to_numpy()
            if group["other"][0].as_py() != blocks[0] and blocks.min() == blocks.max():
                continue  # the other block is empty
            keys, copies = group["key"].to_numpy(), group["copies"].to_numpy()
            values, first = _shingled(group["text"])
            links, root = np.zeros(len(keys), np.int64), list(range(len(keys)))

            def top(k: int, root: list[int] = root) -> int:
                while root[k] != k:
                    root[k] = k = root[root[k]]
                return k

            for a, b in similar_pairs(values, first, blocks, threshold, tolerance):
                links[a] += copies[b]
                links[b] += copies[a]
                a, b = top(a), top(b)
                root[max(a, b)] = min(a, b)
            linked = np.flatnonzero(links)
            if len(linked):
                roots = [top(k) for k in linked.tolist()]
                yield pa.record_batch({"key": keys[linked], "root": keys[roots], "links": links[linked]})
    return verify


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """The rows of each run of equal keys as one batch."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[key].to_numpy()
        bounds = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        if held and held[-1][key][0].as_py() != keys[0]:
            yield pa.concat_batches(held)
            held = []
        for low, high in zip(bounds[:-1], bounds[1:], strict=True):
            if low:
                yield pa.concat_batches(held)
                held = []
            held.append(batch.slice(low, high - low))
    if held:
        yield pa.concat_batches(held)

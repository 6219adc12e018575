"""Benchmark items that occur in training documents."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabforest.llm.text import ALPHANUMERIC, Words, shingles, slices, windows, words_of
from tabforest.session import checkpoint_root

# BM25's usual constants.
K1, B = 1.2, 0.75
# Items are indexed in segments of at most so many words; a passage is twice as long and begins every SEGMENT words.
SEGMENT = 32
# Segments whose postings share one maximum.
BLOCK = 8
# Postings of one broadcast index, about 50 MB; a larger benchmark is searched in several.
INDEX_POSTINGS = 2_000_000
SHINGLE_WORDS = 5


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6, overlap: float = 0.8,
               id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", item_text: str = "text", answer_column: str | None = None) -> DataFrame:
    """One row for each document and benchmark item that it contains.

    Every passage of every document is a BM25 query against an inverted index
    of the benchmark.  Scores are shares of what an item's segment scores
    against itself, so one ``threshold`` serves short and long items, and all
    segments that reach it are retrieved.  Postings are kept in blocks with
    their greatest contribution: a block is scored only if the rare words
    that a passage shares with it, plus the most that common words can add,
    reach the threshold.  A retrieved item counts as leaked when at least the
    share ``overlap`` of the five-word shingles of its question, and as much
    of its answer, stand in the document.

    Without an answer of its own, an item's last sentence is taken for it; an
    item of one sentence is both.  As that division is a guess, such an item
    also counts as leaked when its whole text reaches ``overlap``.  Words are compared in lower case without
    punctuation.  Null and wordless texts leak nothing; repeated items are
    one item, repeated documents each give their rows.  Returns the document
    id, the item id, ``score``, ``question_overlap`` and ``answer_overlap``.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = docs.schema[id_column].dataType.simpleString()
    found = [texts.mapInArrow(lambda batches, index=index: index.value.search(batches),
                              f"{id_column} {kind}, {item_column} long, score double, question_overlap double, "
                              "answer_overlap double")
             for index in leak_indexes(benchmark, threshold, overlap, item_column, item_text, answer_column)]
    return reduce(DataFrame.union, found)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6, overlap: float = 0.8,
               text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that contain no item of ``benchmark``, as ``find_leaks`` finds them."""
    def clean(batches: Iterator[pa.RecordBatch], index: Broadcast) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaking = [index.value.leaking(part[text_column]) for part in slices(batch, text_column)]
            yield batch.filter(pa.array(~np.concatenate(leaking))) if leaking else batch

    for index in leak_indexes(benchmark, threshold, overlap):
        docs = docs.mapInArrow(lambda batches, index=index: clean(batches, index), docs.schema)
    return docs


def leak_indexes(benchmark: DataFrame, threshold: float = 0.6, overlap: float = 0.8, item_column: str = "item_id",
                 item_text: str = "text", answer_column: str | None = None) -> list[Broadcast]:
    """Broadcast indexes that hold the whole benchmark between them, each of a bounded size."""
    checkpoint_root(benchmark.sparkSession)
    answer = F.col(answer_column) if answer_column else F.lit(None).cast("string")
    items = (benchmark.select(F.col(item_column).cast("long").alias("item_id"), F.col(item_text).alias("text"),
                              answer.alias("answer")).distinct()
             .withColumn("item", F.xxhash64("item_id", "text", "answer")).checkpoint())
    postings = _postings(items).checkpoint()
    shards = max(1, -(-postings.count() // INDEX_POSTINGS))
    found = []
    for shard in range(shards):
        mine = F.pmod("item", F.lit(shards)) == shard
        index = LeakIndex(postings.where(mine).toPandas(), items.where(mine).toPandas(), threshold, overlap)
        found.append(benchmark.sparkSession.sparkContext.broadcast(index))
    return found


def _postings(items: DataFrame) -> DataFrame:
    """Each segment's words with the share that each gives to the segment's BM25 score against itself."""
    terms = (items.select("item", F.concat_ws("\n", "text", "answer").alias("text"))
             .mapInArrow(_segments, "item long, segment long, term long, times int, words int"))
    segments = terms.groupBy("segment").agg(F.first("words").alias("words"))
    size = segments.agg(F.count("*").alias("segments"), F.avg("words").alias("mean_words"))
    known = terms.groupBy("term").agg(F.count("*").alias("within"))
    score = F.expr(f"""ln(1 + (segments - within + 0.5) / (within + 0.5))
                       * times * {K1 + 1} / (times + {K1} * ({1 - B} + {B} * words / mean_words))""")
    every = Window.partitionBy("segment")
    return (terms.join(known, "term").join(F.broadcast(size)).withColumn("score", score)
            .select("item", "segment", "term", "within", (F.col("score") / F.sum("score").over(every)).alias("share")))


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            words = words_of(pc.utf8_lower(part["text"]), ALPHANUMERIC)
            for k, item in enumerate(part["item"].to_pylist()):
                hashes = words.hashes[words.first[k]:words.first[k + 1]]
                for n, piece in enumerate(np.array_split(hashes, -(-len(hashes) // SEGMENT)) if len(hashes) else []):
                    term, times = np.unique(piece.view(np.int64), return_counts=True)
                    segment = (item + n * 0x9E3779B97F4A7C15 + (1 << 63)) % (1 << 64) - (1 << 63)
                    yield pa.record_batch({
                        "item": np.full(len(term), item), "segment": np.full(len(term), segment), "term": term,
                        "times": times.astype(np.int32), "words": np.full(len(term), len(piece), np.int32)})


class LeakIndex:
    """An inverted index of item segments in blocks, and the shingles that verify a hit."""

    def __init__(self, postings: pd.DataFrame, items: pd.DataFrame, threshold: float, overlap: float) -> None:
        self.threshold, self.overlap = threshold, overlap
        postings = postings.sort_values(["segment", "term"])
        names, segment = np.unique(postings["segment"].to_numpy(), return_inverse=True)
        share = postings["share"].to_numpy()
        self.terms, term = np.unique(postings["term"].to_numpy().view(np.uint64), return_inverse=True)
        self.segments = len(names)
        self.first = np.searchsorted(segment, np.arange(len(names) + 1))
        self.words, self.share = term, share
        owner = dict(zip(postings["segment"], postings["item"], strict=True))
        self.item = [owner[name] for name in names.tolist()]
        self._choose_rare(segment, term, share, postings["within"].to_numpy())
        self.items = {row.item: (row.item_id, *_question_and_answer(row.text, row.answer),
                                 None if row.answer is not None else _shingled(row.text))
                      for row in items.itertuples()}

    def _choose_rare(self, segment: np.ndarray, term: np.ndarray, share: np.ndarray, within: np.ndarray) -> None:
        """Leave out the commonest words for as long as no segment can reach half the threshold by them."""
        common, rest = np.zeros(len(self.terms), bool), np.zeros(self.segments)
        order = np.lexsort((term, -within))
        for at in np.split(order, np.flatnonzero(np.diff(term[order])) + 1) if len(order) else []:
            if (rest[segment[at]] + share[at]).max() < self.threshold / 2:
                rest[segment[at]] += share[at]
                common[term[at[0]]] = True
        blocks = -(-self.segments // BLOCK)
        self.rest = np.zeros(blocks)
        np.maximum.at(self.rest, np.arange(self.segments) // BLOCK, rest)
        rare = ~common[term]
        pair, at = np.unique(term[rare] * max(blocks, 1) + segment[rare] // BLOCK, return_inverse=True)
        self.greatest = np.zeros(len(pair))
        np.maximum.at(self.greatest, at, share[rare])
        self.block = pair % max(blocks, 1)
        self.lists = np.searchsorted(pair // max(blocks, 1), np.arange(len(self.terms) + 1))

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                if found := self._leaks(part["text"]):
                    at, *columns = zip(*found, strict=True)
                    yield pa.record_batch([part["doc_id"].take(pa.array(at)), *map(pa.array, columns)],
                                          ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"]
                                          ).cast(pa.schema([part.schema.field("doc_id"), ("item_id", pa.int64()),
                                                            *((n, pa.float64()) for n in _SCORES)]))

    def leaking(self, texts: pa.Array) -> np.ndarray:
        """Marks the texts that contain an item."""
        found = np.zeros(len(texts), bool)
        found[[leak[0] for leak in self._leaks(texts)]] = True
        return found

    def _leaks(self, texts: pa.Array) -> list[tuple]:
        words = words_of(pc.utf8_lower(texts), ALPHANUMERIC)
        if not self.segments or not len(words.hashes):
            return []
        at = np.minimum(np.searchsorted(self.terms, words.hashes), len(self.terms) - 1)
        at[self.terms[at] != words.hashes] = -1
        best: dict[tuple[int, int], float] = {}
        owner = words.owner()
        for half, block in self._worth_scoring(words, at, owner):
            low, text = half[0], half[1]
            inside = np.zeros(len(self.terms) + 1, bool)
            inside[at[low:min(low + 2 * SEGMENT, words.first[text + 1])]] = True
            for segment in range(block * BLOCK, min(self.segments, (block + 1) * BLOCK)):
                mine = slice(self.first[segment], self.first[segment + 1])
                score = float(self.share[mine][inside[self.words[mine]]].sum())
                if score >= self.threshold:
                    key = text, self.item[segment]
                    best[key] = max(score, best.get(key, 0))
        found = []
        for (text, item), score in best.items():
            item_id, question, answer, whole = self.items[item]
            hashes = words.hashes[words.first[text]:words.first[text + 1]]
            shared = [_contained(part, hashes) for part in (question, answer)]
            if min(shared) >= self.overlap or whole and _contained(whole, hashes) >= self.overlap:
                found.append((text, item_id, min(score, 1.0), *shared))
        return found

    def _worth_scoring(self, words: Words, at: np.ndarray, owner: np.ndarray) -> Iterator[tuple[tuple[int, int], int]]:
        """Passages, by first word and text, and the blocks whose bound reaches the threshold."""
        counts = np.diff(words.first)
        halves = np.concatenate([[0], np.cumsum(-(-counts // SEGMENT))])
        lists = np.diff(self.lists)
        rare = np.flatnonzero((at >= 0) & (lists[at] > 0))
        half = halves[owner[rare]] + (rare - words.first[owner[rare]]) // SEGMENT
        pair = np.unique(half * len(self.terms) + at[rare])
        half, term = pair // len(self.terms), pair % len(self.terms)
        # every rare word of a half passage gives its blocks their greatest contributions
        times = lists[term]
        posting = np.repeat(self.lists[term] - np.concatenate([[0], np.cumsum(times)[:-1]]), times) + np.arange(times.sum())
        half, gives = np.repeat(half, times), self.greatest[posting]
        blocks = len(self.rest)
        text = np.searchsorted(halves, half, "right") - 1
        also = half > halves[text]  # it is the second half of the passage before, too
        key, which = np.unique(np.concatenate([half, half[also] - 1]) * blocks
                               + np.concatenate([self.block[posting], self.block[posting][also]]), return_inverse=True)
        bound = np.bincount(which, np.concatenate([gives, gives[also]]), len(key)) + self.rest[key % blocks]
        for k in key[bound >= self.threshold].tolist():
            half = k // blocks
            text = int(np.searchsorted(halves, half, "right")) - 1
            yield (int(words.first[text] + (half - halves[text]) * SEGMENT), text), k % blocks


_SCORES = ("score", "question_overlap", "answer_overlap")


def _question_and_answer(text: str | None, answer: str | None) -> list[tuple[np.ndarray, int]]:
    """The shingles of both, each with its width in words."""
    if answer is None:
        sentences = re.split(r"(?<=[.!?])\s+|\n+", (text or "").strip())
        text, answer = " ".join(sentences[:-1]) or sentences[-1], sentences[-1]
    return [_shingled(part) for part in (text or answer, answer if re.search(r"\w", answer) else text)]


def _shingled(text: str | None) -> tuple[np.ndarray, int]:
    """The shingles of a text and their width in words."""
    words = words_of(pc.utf8_lower(pa.array([text or ""])), ALPHANUMERIC)
    return shingles(words, SHINGLE_WORDS)[0], min(SHINGLE_WORDS, max(1, len(words.hashes)))


def _contained(part: tuple[np.ndarray, int], hashes: np.ndarray) -> float:
    """The share of a part's shingles that stand among a document's words."""
    return float(np.isin(part[0], windows(hashes, part[1])).mean())

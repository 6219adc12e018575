"""Which tokens of two tokenizers cover the same bytes of a text, and how often pairs of them meet.

Teaching a model with one vocabulary from a model with another needs, for each
text, the places where tokens of both end together and the tokens that overlap.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from tabforest.llm.text import slices
from tabforest.llm.tokens import byte_letters
from tabforest.session import work_location

#: At most so many pairs are sent to all executors.
FREQUENT_PAIRS = 1 << 18
# Beyond so many distinct words a task forgets their ids.
_REMEMBERED = 1 << 19
# A document of more tokens advances in several places at once.
_LANE = 1024
# B's ids have so many bits in the number of a pair, and A's as many.
_SECOND_BITS = 20
# Parts of a text that byte-level vocabularies never merge across.
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class TokenPairs:
    """Encodes words with a byte-level vocabulary (A) and a vocabulary of pieces with byte fallback (B)."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        byte_of = {letter: byte for byte, letter in enumerate(byte_letters())}
        ranks = {bytes(byte_of[c] for c in token): rank
                 for token, rank in Tokenizer.from_str(byte_level).get_vocab(with_added_tokens=False).items()}
        self.first = tiktoken.Encoding("bytes", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={})
        model = sentencepiece_model_pb2.ModelProto.FromString(pieces)
        # the space that the model puts before a text is part of the words here
        model.normalizer_spec.add_dummy_prefix = False
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        self.second_bytes = [
            bytes([int(p.piece[3:5], 16)]) if p.type == p.BYTE else p.piece.replace("▁", " ").encode()
            for p in model.pieces]
        if any("▁" in p.piece.lstrip("▁") for p in model.pieces):
            raise ValueError("tokens of the piece vocabulary reach across words")
        self.first_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.first_lengths[list(ranks.values())] = list(map(len, ranks))
        self.second_lengths = np.array(list(map(len, self.second_bytes)), np.int64)
        # each id with what follows it in a list of groups: a comma, the bar, a semicolon or nothing
        self.written = np.array([f"{i}{mark}" for i in range(max(len(self.first_lengths), len(model.pieces)))
                                 for mark in (",", "|", ";", "")], "S")
        self.written_lengths = np.char.str_len(self.written)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.rows = [Rows(np.zeros(0, np.int32), np.zeros(1, np.int64))] * 2
        self.spelled = np.zeros(0, bool)

    def encode(self, words: list[str]) -> np.ndarray:
        """The place of each word in ``rows``, its ids of both, and in ``spelled``, whether the tokens of B spell it.

        Each word begins with white space, and those of A always spell it.
        """
        if len(self.known) > _REMEMBERED:
            self._forget()
        new = sorted({word for word in words if word not in self.known}, key=_ends_open)
        if new:
            # no token of A reaches over the end of a word, unless white space follows white space
            closed = bisect_left(new, True, key=_ends_open)
            first = self.first.encode_ordinary("".join(new[:closed]))
            first.extend(chain.from_iterable(map(self.first.encode_ordinary, new[closed:])))
            encoded = self.second.encode(new, num_threads=1)
            sizes = np.fromiter(map(len, encoded), np.int64, len(new))
            first, second = np.array(first, np.int32), np.fromiter(chain.from_iterable(encoded), np.int32, sizes.sum())
            letters = [word.encode() for word in new]
            ends = np.cumsum(np.fromiter(map(len, letters), np.int64, len(new)))
            added = (Rows(first, np.concatenate([[0], np.searchsorted(np.cumsum(self.first_lengths[first]), ends) + 1])),
                     Rows(second, np.concatenate([[0], np.cumsum(sizes)])))
            spelled = np.ones(len(new), bool)
            if b"".join(map(self.second_bytes.__getitem__, second.tolist())) != b"".join(letters):
                spelled[:] = [b"".join(map(self.second_bytes.__getitem__, ids)) == own
                              for ids, own in zip(encoded, letters, strict=True)]
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.rows = [known.with_rows(more) for known, more in zip(self.rows, added, strict=True)]
            self.spelled = np.concatenate([self.spelled, spelled])
        return np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))


def _ends_open(word: str) -> bool:
    return word[-1].isspace()


class Rows(NamedTuple):
    """Rows of numbers, one after another, and where each begins and the last ends."""

    values: np.ndarray
    first: np.ndarray

    def with_rows(self, more: Rows) -> Rows:
        """These rows and then ``more``."""
        return Rows(np.concatenate([self.values, more.values]),
                    np.concatenate([self.first, more.first[1:] + self.first[-1]]))

    def take(self, chosen: np.ndarray) -> Rows:
        """The chosen rows, which may repeat."""
        begins = self.first[chosen]
        sizes = self.first[chosen + 1] - begins
        before = np.concatenate([[0], np.cumsum(sizes)])
        return Rows(self.values[np.repeat(begins - before[:-1], sizes) + np.arange(before[-1])], before)


class Tokens(NamedTuple):
    """Token ids of some texts, where each token ends in their joined bytes, and each text's first token."""

    ids: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def _strings(texts: pa.Array) -> list[str]:
    # many times faster than to_pylist
    return texts.to_numpy(zero_copy_only=False).tolist()


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of each text with the white space before them, and the index of each text's first.

    A space stands before each text.  Texts are cut before a space that
    follows anything but white space, where no token of either vocabulary
    reaches across.
    """
    parts = pc.split_pattern(texts, " ")
    first, flat = parts.offsets.to_numpy().astype(np.int64), parts.flatten()
    first -= first[0]
    coded = flat.dictionary_encode()
    open_ended = np.array([not part or part[-1].isspace() for part in _strings(coded.dictionary)], bool)
    joined = open_ended[coded.indices.to_numpy()]
    joined[first[1:][np.diff(first) > 0] - 1] = False
    if joined.any():
        begins = np.flatnonzero(np.concatenate([[True], ~joined[:-1]]))
        lists = pa.ListArray.from_arrays(pa.array(np.append(begins, len(flat)), pa.int32()), flat)
        coded = pc.binary_join(lists, " ").dictionary_encode()
        first = np.searchsorted(begins, first)
    return coded, first


def tokenize(texts: pa.Array, pairs: TokenPairs) -> tuple[Tokens, Tokens]:
    """The tokens of both vocabularies; texts that are empty or that either doesn't spell have none."""
    coded, first = _words(texts)
    words = pairs.encode([f" {word}" for word in _strings(coded.dictionary)])[coded.indices.to_numpy()]
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    left_out = pc.equal(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).copy()
    left_out[owner[~pairs.spelled[words]]] = True
    kept = ~left_out[owner]
    first = np.concatenate([[0], np.cumsum(np.bincount(owner[kept], minlength=len(texts)))])
    found = []
    for rows, lengths in zip(pairs.rows, (pairs.first_lengths, pairs.second_lengths), strict=True):
        ids, before = rows.take(words[kept])
        found.append(Tokens(ids.astype(np.int64), np.cumsum(lengths[ids]), before[first]))
    return found[0], found[1]


def _lanes(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of A and B from which to advance: each text's first, and some in long texts where both begin."""
    begins = a.first[:-1][np.diff(a.first) > 0]
    near = np.arange(_LANE, len(a.ids), _LANE)[:, None] + np.arange(64)
    near = np.minimum(near, len(a.ids) - 1)
    before = a.ends[near - 1]
    common = b.ends[np.searchsorted(b.ends, before)] == before
    begins = np.union1d(begins, near[np.arange(len(near)), common.argmax(1)][common.any(1)])
    return begins, np.searchsorted(b.ends, np.where(begins > 0, a.ends[begins - 1], 0), "right")


def align(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All overlapping tokens of A and B in order, and whether both end there.

    Every text has a pair of pointers, and one step links the tokens at all
    of them: then the token that ends first makes way for its successor, or
    both do where they end together, which cuts the text.  Texts that are
    finished leave the vectors.
    """
    at_a, at_b = _lanes(a, b)
    end = np.append(at_a[1:], len(a.ids))
    lane, steps = np.arange(len(at_a)), []
    while len(lane):
        end_a, end_b = a.ends[at_a], b.ends[at_b]
        steps.append((lane, at_a, at_b, end_a == end_b))
        at_a, at_b = at_a + (end_a <= end_b), at_b + (end_b <= end_a)
        going = at_a < end
        if not going.all():
            lane, at_a, at_b, end = lane[going], at_a[going], at_b[going], end[going]
    if not steps:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
    lanes, *found = map(np.concatenate, zip(*steps, strict=True))
    sizes = np.bincount(lanes)
    place = (np.cumsum(sizes) - sizes)[lanes] + np.repeat(np.arange(len(steps)), [len(step[0]) for step in steps])
    ordered = []
    for values in found:
        ordered.append(np.empty_like(values))
        ordered[-1][place] = values
    return ordered[0], ordered[1], ordered[2]


def _listed(a: Tokens, b: Tokens, cut_a: np.ndarray, cut_b: np.ndarray, pairs: TokenPairs) -> pa.Array:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``; ``cut_a`` and ``cut_b`` are the last tokens of the groups."""
    size_a, size_b = np.diff(cut_a, prepend=-1), np.diff(cut_b, prepend=-1)
    codes, first = np.empty(len(a.ids) + len(b.ids), np.int64), a.first + b.first
    place_a = np.arange(len(a.ids)) + np.repeat(cut_b + 1 - size_b, size_a)
    place_b = np.arange(len(b.ids)) + np.repeat(cut_a + 1, size_b)
    codes[place_a], codes[place_b] = a.ids * 4, b.ids * 4
    codes[place_a[cut_a]] += 1
    codes[place_b[cut_b]] += 2
    codes[first[1:][np.diff(first) > 0] - 1] += 1
    letters = pairs.written[codes].view(np.uint8)
    ends = np.concatenate([[0], np.cumsum(pairs.written_lengths[codes])])
    return pa.LargeStringArray.from_buffers(
        len(first) - 1, pa.py_buffer(ends[first]), pa.py_buffer(letters[letters > 0])).cast(pa.string())


def align_tokenizers(docs: DataFrame, byte_level_file: str, piece_file: str, id_column: str = "doc_id",
                     text_column: str = "text", with_groups: bool = True) -> DataFrame:
    """Per document how the tokens of two tokenizers of its text, with a space before it, lie on its bytes.

    ``byte_level_file`` (A) is a byte-level vocabulary of ``tokenizers`` and
    ``piece_file`` (B) a ``sentencepiece`` model; the names of special tokens
    inside texts are ordinary text.  ``n_a`` and ``n_b`` count the tokens,
    ``n_groups`` the groups into which the bytes where both end cut them, and
    ``n_links`` the overlapping tokens of A and B.  ``groups`` lists the ids as
    ``a1,a2|b1;a3|b2,b3`` (null unless ``with_groups``).  ``pairs`` has the
    distinct linked ids, A's shifted by 20 bits and B's in one number, and
    ``times`` how often each is linked.

    Null and empty texts, and those that the tokens of A or B don't spell,
    have no tokens.  Every row gives one row, repeated ones too; other columns
    are left out.
    """
    with open(byte_level_file, encoding="utf-8") as first, open(piece_file, "rb") as second:
        files = docs.sparkSession.sparkContext.broadcast((first.read(), second.read()))

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = TokenPairs(*files.value)
        for batch in batches:
            for part in slices(batch):
                a, b = tokenize(part["text"], pairs)
                at_a, at_b, cut = align(a, b)
                owner = np.searchsorted(a.first, at_a, "right") - 1
                n = len(part)
                distinct, times = np.unique(owner << 40 | a.ids[at_a] << _SECOND_BITS | b.ids[at_b], return_counts=True)
                offsets = pa.array(np.searchsorted(distinct >> 40, np.arange(n + 1)), pa.int32())
                distinct &= (1 << 40) - 1
                groups = _listed(a, b, at_a[cut], at_b[cut], pairs) if with_groups else pa.nulls(n, pa.string())
                yield pa.record_batch({
                    "doc_id": part["doc_id"], "n_a": np.diff(a.first), "n_b": np.diff(b.first),
                    "n_groups": np.bincount(owner[cut], minlength=n), "n_links": np.bincount(owner, minlength=n),
                    "groups": groups,
                    "pairs": pa.ListArray.from_arrays(offsets, pa.array(distinct)),
                    "times": pa.ListArray.from_arrays(offsets, pa.array(times))})

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(aligned, f"""
        doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, groups string,
        pairs array<long>, times array<long>""")


def rate_links(aligned: DataFrame) -> DataFrame:
    """The rows of ``aligned`` without their pairs, with sums over their links of how common these are.

    ``count_sum`` adds up how many of the rows hold each link's pair, and
    ``n_best`` counts the links whose pair is in more rows than any other of
    its A id, or in as many.

    The rows are written to the checkpoint folder first: leave out wide
    columns that are not needed.  Pairs in more than one
    ``FREQUENT_PAIRS``-th of all rows' pairs are fewer than
    ``FREQUENT_PAIRS``, however large the corpus: they are looked up in each
    task.  The others are joined, and none of them can fill a task.
    """
    spark = aligned.sparkSession
    held = work_location(spark, "aligned")
    # sorted numbers take little room as differences
    aligned.write.option("parquet.writer.version", "v2").option("compression", "zstd").parquet(held)
    aligned = spark.read.parquet(held)
    same_first = Window.partitionBy(F.shiftright("pair", _SECOND_BITS))
    counts = (aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n_docs"))
              .withColumn("best", F.col("n_docs") == F.max("n_docs").over(same_first)).checkpoint())
    total = counts.agg(F.coalesce(F.sum("n_docs"), F.lit(0))).first()[0]
    frequent = F.col("n_docs") > total / FREQUENT_PAIRS
    table = counts.where(frequent).orderBy("pair").toArrow()
    known = spark.sparkContext.broadcast(tuple(table[name].to_numpy() for name in ("pair", "n_docs", "best")))
    plain = [name for name in aligned.columns if name not in ("pairs", "times")]
    looked_up = aligned.withColumn("row_", F.monotonically_increasing_id()).mapInArrow(
        _look_up(known, [*plain, "row_"]), ", ".join(
            [f"{name} {aligned.schema[name].dataType.simpleString()}" for name in plain]
            + ["row_ long, best_ long, sum_ long, rare_ array<struct<pair:long,times:long>>"]))
    # rows without rare pairs get a number that no pair has, so that they spread evenly
    rare = looked_up.select("*", F.explode_outer("rare_").alias("link_")).select(
        *plain, "row_", "best_", "sum_", F.coalesce("link_.pair", -1 - F.col("row_")).alias("pair"),
        F.coalesce("link_.times", F.lit(0)).alias("times_"))
    joined = rare.join(counts.where(~frequent), "pair", "left")
    return (joined.groupBy("row_").agg(
                *(F.first(name).alias(name) for name in plain),
                (F.first("best_") + F.sum(F.when(F.col("best"), F.col("times_")).otherwise(0))).alias("n_best"),
                (F.first("sum_") + F.sum(F.col("times_") * F.coalesce("n_docs", F.lit(0)))).alias("count_sum"))
            .drop("row_"))


def _look_up(known: object, plain: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums over the links of known pairs, and the other links."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n_docs, best = known.value
        for batch in batches:
            pairs, times = (batch[name].flatten().to_numpy() for name in ("pairs", "times"))
            first = batch["pairs"].offsets.to_numpy().astype(np.int64)
            first -= first[0]
            at = np.minimum(np.searchsorted(keys, pairs), max(len(keys) - 1, 0))
            found = keys[at] == pairs if len(keys) else np.zeros(len(pairs), bool)
            sums = []
            for values in (best, n_docs):
                weighed = np.zeros(len(pairs), np.int64)
                weighed[found] = values[at[found]] * times[found]
                sums.append(np.diff(np.concatenate([[0], np.cumsum(weighed)])[first]))
            rare = pa.StructArray.from_arrays([pa.array(pairs[~found]), pa.array(times[~found])], ["pair", "times"])
            offsets = np.concatenate([[0], np.cumsum(~found)])[first]
            yield pa.record_batch([*(batch[name] for name in plain), *map(pa.array, sums),
                                   pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rare)],
                                  [*plain, "best_", "sum_", "rare_"])

    return run

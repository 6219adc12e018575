"""Token sequences of one length with next to no padding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabforest.llm.text import slices
from tabforest.llm.tokens import WordEndTokenizer
from tabforest.session import checkpoint_root

CAPACITY = 2048
# Closes each document.
END_ID = 1


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's token ids, cut into pieces of ``capacity`` and a shorter rest.

    ``start`` counts the document's ids before the piece, ``ids`` holds
    ``length`` little-endian unsigned 32-bit numbers, and ``doc_tokens`` is
    the document's total with its closing ``end_id``.  A null text is empty:
    it has the closing id only.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    names = ["doc_id", "start", "length", "ids", "doc_tokens"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordEndTokenizer(definition.value)
        for batch in batches:
            for part in slices(batch):
                rows, starts, lengths, pieces, totals = [], [], [], [], []
                for row, text in enumerate(part["text"]):
                    ids = np.append(tokenizer.encode(text.as_py()), np.uint32(end_id)).astype("<u4")
                    for start in range(0, len(ids), capacity):
                        piece = ids[start:start + capacity]
                        rows.append(row)
                        starts.append(start)
                        lengths.append(len(piece))
                        pieces.append(piece.tobytes())
                        totals.append(len(ids))
                yield pa.record_batch([part["doc_id"].take(pa.array(rows)), pa.array(starts), pa.array(lengths),
                                       pa.array(pieces, pa.binary()), pa.array(totals)], names)

    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
            .mapInArrow(cut, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long"))


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The rows of ``pieces`` with ``sequence_id`` and ``offset``, their place in sequences of ``capacity``.

    Only the number of pieces of each ``length`` (from 1 to ``capacity``) is
    gathered.  From these counts each window is filled by minimum bin slack,
    and the filling is repeated for as long as the counts last, so the plan
    stays small however many pieces there are.  Every piece then finds its
    place by its rank among the pieces of its length.  The pieces are written
    to the checkpoint folder first: leave out wide columns that are not
    needed.
    """
    spark = pieces.sparkSession
    checkpoint_root(spark)
    held = pieces.checkpoint()
    held = held.withColumn("part_", F.spark_partition_id()).withColumn("row_", F.monotonically_increasing_id())
    counts = held.groupBy("length", "part_").agg(F.count("*").alias("n_"))
    before = Window.partitionBy("length").orderBy("part_").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.withColumn("first_", F.coalesce(F.sum("n_").over(before), F.lit(0))).drop("n_")
    own = Window.partitionBy("length", "part_").orderBy("row_")
    ranked = (held.withColumn("own_", F.row_number().over(own)).join(firsts, ["length", "part_"])
              .withColumn("rank_", F.col("first_") + F.col("own_") - 1))

    lengths = {row["length"]: row["n"] for row in held.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = spark.createDataFrame(fillings(lengths, capacity), """
        length_ long, from_ long, to_ long, times_ long, sequence_ long, offset_ long""")
    place = F.col("rank_") - F.col("from_")
    return (ranked.join(F.broadcast(plan), F.expr("length = length_ and rank_ >= from_ and rank_ < to_"))
            .select(*pieces.columns, (F.col("sequence_") + F.floor(place / F.col("times_"))).alias("sequence_id"),
                    (F.col("offset_") + place % F.col("times_") * F.col("length")).alias("offset")))


def fillings(lengths: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Which pieces go where: (length, first rank, end of ranks, pieces a window, first window, offset)."""
    left = {length: count for length, count in sorted(lengths.items(), reverse=True) if count}
    used = dict.fromkeys(left, 0)
    rows, window = [], 0
    while left:
        filling = least_slack(left, capacity)
        repeats = min(left[length] // times for length, times in filling.items())
        offset = 0
        for length, times in filling.items():
            rows.append((length, used[length], used[length] + times * repeats, times, window, offset))
            used[length] += times * repeats
            left[length] -= times * repeats
            if not left[length]:
                del left[length]
            offset += times * length
        window += repeats
    return rows


def least_slack(left: dict[int, int], capacity: int) -> dict[int, int]:
    """The pieces, as counts by length, that fill one window best, the longest piece among them.

    Bit s of ``sums`` tells that some of the pieces so far add up to s.  Each
    length is added 1, 2, 4, ... pieces at a time and the steps are kept to
    trace the counts back.  A window needs no padding when it is full or its
    length is a power of two; otherwise the fullest is best.  ``left`` has
    the longest length first.
    """
    longest = next(iter(left))
    room = capacity - longest
    sums, steps, within = 1, [], (1 << room + 1) - 1
    for length, count in left.items():
        count = min(count - (length == longest), room // length)
        times = 1
        while count > 0 and not sums >> room & 1:
            times = min(times, count)
            steps.append((length, times, sums))
            sums |= sums << length * times & within
            count -= times
            times *= 2
        if sums >> room & 1:
            break
    even = [1 << k for k in range(capacity.bit_length())]
    total = next((size - longest for size in (capacity, *reversed(even))
                  if longest <= size <= capacity and sums >> size - longest & 1), sums.bit_length() - 1)
    found = {longest: 1}
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            found[length] = found.get(length, 0) + times
            total -= length * times
    return found

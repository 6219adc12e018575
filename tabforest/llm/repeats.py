"""Long passages that stand more than once in a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforest.llm.text import UNSPACED, Words, slices, windows, within_one_text, words_of

# Documents are read in groups of so many bytes, and hashes are compared in buckets for so many bytes of text.
GROUP_BYTES = 8 << 20
BUCKET_BYTES = 16 << 20
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)
_SENT = "bucket int, team int, once binary, twice binary, blocks binary"


def remove_repeats(docs: DataFrame, width: int = 35, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document without the passages of ``width`` or more words that stand elsewhere, too.

    A passage is repeated when the same words (runs of anything but white
    space, unchanged) occur at another place, in the same document or in any
    other; every occurrence is removed.  Returns the document id,
    ``n_words``, ``n_removed`` and ``kept``, the other words joined by one
    space.  A null text has no words; repeated rows repeat each other.

    Two passages of ``width`` words that are equal share a block of half that
    length which begins at a multiple of its length in one of them.  So such
    blocks are the index, every window of a block's length in every document
    probes it, and a hit is extended by comparing all passages that contain
    it, which together make up the maximal repeats.  Hashes travel in buckets,
    each distinct one once for every group of documents, so a passage that a
    third of all documents share costs no more than any other.
    """
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    teams, buckets = int(size // GROUP_BYTES) + 1, int(size // BUCKET_BYTES) + 1
    block = (width + 1) // 2
    team = F.pmod(F.xxhash64(id_column, text_column), F.lit(teams)).cast("int")
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), team.alias("team")).groupBy("team")
    kind = docs.schema[id_column].dataType.simpleString()

    probes = rows.applyInArrow(_probes(block, buckets), _SENT)
    anchors = probes.groupBy("bucket").applyInArrow(_met(True), "team int, bucket int, found binary")
    passages = rows.cogroup(anchors.groupBy("team")).applyInArrow(_passages(width, block, buckets), _SENT)
    repeats = passages.groupBy("bucket").applyInArrow(_met(False), "team int, bucket int, found binary")
    return rows.cogroup(repeats.groupBy("team")).applyInArrow(
        _kept(width), f"`{id_column}` {kind}, n_words long, n_removed long, kept string")


def _texts(rows: pa.Table) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in rows.to_batches():
        for part in slices(batch):
            yield part, words_of(part["text"], UNSPACED)


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Equal ranges of hashes, numbered in their order."""
    return (hashes >> _HALF) * np.uint64(buckets) >> _HALF


def _sent(team: int, hashes: np.ndarray, blocks: np.ndarray, buckets: int, kind: type) -> pa.Table:
    """One row for each bucket with the distinct hashes in it, those met twice, and those of blocks."""
    hashes, times = np.unique(hashes, return_counts=True)
    used = np.unique(_bucket(hashes, buckets))
    columns = []
    for part in (hashes, hashes[times > 1], np.unique(blocks)):
        cuts = np.searchsorted(_bucket(part, buckets), np.append(used, np.uint64(buckets)))
        data = part.astype(kind)
        columns.append(pa.Array.from_buffers(pa.binary(), len(used), [
            None, pa.py_buffer((cuts * data.itemsize).astype(np.int32)), pa.py_buffer(data)]))
    return pa.table([pa.array(used.astype(np.int32)), pa.array(np.full(len(used), team, np.int32)), *columns],
                    ["bucket", "team", "once", "twice", "blocks"])


def _probes(block: int, buckets: int) -> Callable[[pa.Table], pa.Table]:
    """Sends every window of a block's length, and the blocks; 32 bits tell them apart in a bucket."""
    def probe(rows: pa.Table) -> pa.Table:
        every, blocks = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
        for _, words in _texts(rows):
            inside = within_one_text(words, block)
            found = windows(words.hashes, block)
            place = np.arange(len(found)) - words.first[words.owner()[:len(found)]]
            every.append(found[inside])
            blocks.append(found[inside & (place % block == 0)])
        return _sent(rows["team"][0].as_py(), np.concatenate(every), np.concatenate(blocks), buckets, np.uint32)
    return probe


def _met(anchors: bool) -> Callable[[pa.Table], pa.Table]:
    """Answers each group with those of its hashes that occur more than once, as anchors only if they are blocks."""
    kind = np.uint32 if anchors else np.uint64

    def meet(rows: pa.Table) -> pa.Table:
        once, twice, blocks = ([np.frombuffer(x, kind) for x in rows[name].to_pylist()] for name in ("once", "twice", "blocks"))
        every = np.sort(np.concatenate(once))
        repeated = np.unique(np.concatenate([every[1:][every[1:] == every[:-1]], *twice]))
        if anchors:
            repeated = np.intersect1d(repeated, np.concatenate(blocks))
        found = [part[_among(part, repeated)].tobytes() for part in once]
        answer = pa.table([rows["team"], rows["bucket"], pa.array(found, pa.binary())], ["team", "bucket", "found"])
        return answer.filter(pa.array([bool(x) for x in found], pa.bool_()))
    return meet


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Marks the values that are in a sorted array."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _near(marks: np.ndarray, before: int, length: int) -> np.ndarray:
    """For each of ``length`` positions, whether a mark stands there or up to ``before`` positions earlier."""
    total = np.concatenate([[0], np.cumsum(marks)])
    at = np.arange(length)
    return total[np.minimum(at + 1, len(marks))] > total[np.clip(at - before, 0, len(marks))]


def _passages(width: int, block: int, buckets: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Sends the passages that contain an anchor."""
    def extend(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        known = [np.frombuffer(found, np.uint32).astype(np.uint64) | np.uint64(bucket) << _HALF
                 for bucket, found in zip(anchors["bucket"].to_pylist(), anchors["found"].to_pylist(), strict=True)]
        every = [np.zeros(0, np.uint64)]
        if known and len(rows):
            known = np.sort(np.concatenate(known))
            for _, words in _texts(rows):
                probes = windows(words.hashes, block)
                hit = _among(_bucket(probes, buckets) << _HALF | probes & _LOW, known) & within_one_text(words, block)
                found = windows(words.hashes, width)
                # an anchor may begin anywhere in a passage where it still fits
                reached = _near(hit[::-1], width - block, len(hit))[::-1][:len(found)]
                every.append(found[within_one_text(words, width) & reached])
        team = rows["team"][0].as_py() if len(rows) else 0
        return _sent(team, np.concatenate(every), np.zeros(0, np.uint64), buckets, np.uint64)
    return extend


def _kept(width: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Joins the words that no repeated passage covers."""
    def keep(rows: pa.Table, repeats: pa.Table) -> pa.Table:
        known = np.sort(np.concatenate([np.zeros(0, np.uint64), *(
            np.frombuffer(found, np.uint64) for found in repeats["found"].to_pylist())]))
        parts = []
        for part, words in _texts(rows):
            repeated = _among(windows(words.hashes, width), known) & within_one_text(words, width)
            covered = _near(repeated, width - 1, len(words.hashes)) if len(repeated) else np.zeros(len(words.hashes), bool)
            removed = np.diff(np.concatenate([[0], np.cumsum(covered)])[words.first])
            kept = []
            for k in range(len(part)):
                own = slice(words.first[k], words.first[k + 1])
                text = _joined(words, own, covered[own] if removed[k] else None)
                kept.append(text)
            parts.append(pa.table([part["doc_id"], pa.array(np.diff(words.first)), pa.array(removed), pa.array(kept, pa.string())],
                                  ["doc_id", "n_words", "n_removed", "kept"]))
        return pa.concat_tables(parts)
    return keep


def _joined(words: Words, own: slice, covered: np.ndarray | None) -> str:
    """The words of one text that are not covered, with a space between them."""
    start, end = words.start[own], words.end[own]
    if not len(start):
        return ""
    text = words.data[start[0]:end[-1]].tobytes()
    if covered is None:
        return b" ".join(text.split()).decode()
    return b" ".join(word for word, gone in zip(text.split(), covered.tolist(), strict=True) if not gone).decode()

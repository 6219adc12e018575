"""The languages that texts are written in, and in what proportions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforest.llm.text import ALPHANUMERIC, slices, text_bytes, word_spans

#: Returned for texts without a letter.
UNDETERMINED = "und"
SLOTS = 1 << 16
LETTERS = ALPHANUMERIC & ~np.isin(np.arange(256), np.frombuffer(b"0123456789", np.uint8))
ROUNDS = 6
# A word says at most so much for one language against another, so odd words don't outvote the rest.
STRONGEST = 12.0


class LanguageModel:
    """Log probabilities of three-byte grams by language."""

    def __init__(self, counts: pd.DataFrame) -> None:
        """``counts`` has columns language, slot and n."""
        self.names = sorted(counts["language"].unique())
        table = np.zeros((SLOTS, len(self.names)))
        at = {name: k for k, name in enumerate(self.names)}
        table[counts["slot"], counts["language"].map(at)] = counts["n"]
        self.gram = np.log((table + 0.5) / (table.sum(0) + 0.5 * SLOTS)).astype(np.float32)

    def proportions(self, texts: pa.Array) -> np.ndarray:
        """Each text's language proportions; zeros for languages left out, and for texts without a word.

        Every word is drawn from one language with the likelihood of its
        grams.  Expectation-maximisation estimates the proportions, first with
        all languages.  Then the most common one, two, three, ... of them are
        fitted alone, for as long as the likelihood gains more than the penalty
        of half the logarithm of the number of words for a further language.
        """
        slot, lengths, first = grams(texts)
        found = np.zeros((len(texts), len(self.names)))
        texts_at = np.flatnonzero(np.diff(first))
        if not len(texts_at) or not self.names:
            return found
        likely = np.add.reduceat(self.gram[slot], np.concatenate([[0], np.cumsum(lengths)[:-1]]), axis=0)
        likely -= likely.max(axis=1, keepdims=True)
        likely = np.exp(np.maximum(likely, -STRONGEST))
        words = np.diff(first)[texts_at]
        order = np.argsort(-_fitted(likely, words)[0], axis=1, kind="stable")
        best, share = np.full(len(words), -np.inf), np.zeros((len(words), len(self.names)))
        active = np.arange(len(words))
        for size in range(1, len(self.names) + 1):
            of_active = np.isin(np.arange(len(words)), active)
            own = likely[np.repeat(of_active, words)]
            chosen = np.take_along_axis(own, np.repeat(order[active, :size], words[active], axis=0), axis=1)
            fitted, total = _fitted(chosen, words[active])
            total = total - 0.5 * (size - 1) * np.log(words[active])
            better = total > best[active]
            active, fitted = active[better], fitted[better]
            best[active], share[active] = total[better], 0
            share[active[:, None], order[active, :size]] = fitted
            if not len(active):
                break
        found[texts_at] = share
        return found


def _fitted(likely: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Proportions by expectation-maximisation, and the log likelihood with them."""
    first = np.concatenate([[0], np.cumsum(words)[:-1]])
    share = np.full((len(words), likely.shape[1]), 1 / likely.shape[1])
    for _ in range(ROUNDS if likely.shape[1] > 1 else 0):
        weighed = likely * np.repeat(share, words, axis=0)
        weighed /= weighed.sum(axis=1, keepdims=True)
        share = np.add.reduceat(weighed, first, axis=0) / words[:, None]
    mixed = (likely * np.repeat(share, words, axis=0)).sum(axis=1)
    return share, np.add.reduceat(np.log(mixed), first) if len(words) else np.zeros(0)


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The slot of each letter with its neighbours, the grams of each word, and each text's first word."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    start, end = word_spans(data, offsets, LETTERS)
    inside = LETTERS[data]
    edged = np.full(len(data) + 2, 0x20, np.uint32)
    edged[1:-1][inside] = data[inside]
    slot = edged[:-2] * np.uint32(0x9E3779B1) ^ edged[1:-1] * np.uint32(0x85EBCA77) ^ edged[2:] * np.uint32(0xC2B2AE3D)
    return (slot >> np.uint32(16))[inside], end - start, np.searchsorted(start, offsets)


def learn_languages(known: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """A model from all texts whose language is known; other rows are left out."""
    rows = known.select(F.col(text_column).alias("text"), F.col(language_column).alias("language")).where("language is not null")
    counts = rows.mapInArrow(_counted, "language string, slot int, n long").groupBy("language", "slot").agg(F.sum("n").alias("n"))
    return LanguageModel(counts.toPandas())  # at most SLOTS rows a language


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for part in slices(batch):
            slot, lengths, first = grams(part["text"])
            ends = np.concatenate([[0], np.cumsum(lengths)])[first]
            languages = np.array(part["language"].to_pylist(), object)
            owner = np.repeat(languages, np.diff(ends))
            for name in set(languages.tolist()):
                found = np.bincount(slot[owner == name], minlength=SLOTS)
                counts[name] = counts.get(name, 0) + found
    for name, found in counts.items():
        slots = np.flatnonzero(found)
        yield pa.record_batch({"language": pa.array([name] * len(slots)), "slot": slots.astype(np.int32), "n": found[slots]})


def identify_languages(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document its main language, ``score``, that language's share, and the shares of all its languages.

    Null texts, and texts without a letter, are ``und`` with a score of 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema[id_column].dataType.simpleString()
    has_letter = F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col(id_column).alias("doc_id"), F.when(has_letter, F.col(text_column)).alias("text"))
    return rows.mapInArrow(_identified(shared), f"`{id_column}` {kind}, lang_pred string, score double, shares map<string, double>")


def _identified(shared: object) -> Callable:
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in slices(batch):
                found = model.proportions(part["text"])
                top = found.argmax(axis=1) if model.names else np.zeros(len(part), int)
                score = found.max(axis=1, initial=0.0)
                names = [model.names[k] if s else UNDETERMINED for k, s in zip(top.tolist(), score.tolist(), strict=True)]
                shares = [[(model.names[k], float(row[k])) for k in np.flatnonzero(row)] for row in found]
                yield pa.record_batch([part["doc_id"], pa.array(names, pa.string()), pa.array(np.minimum(score, 1.0)),
                                       pa.array(shares, pa.map_(pa.string(), pa.float64()))],
                                      ["doc_id", "lang_pred", "score", "shares"])
    return identify

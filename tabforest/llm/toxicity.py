"""Toxicity scores from a lexicon that tolerates misspellings and weighs context."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from math import inf, log

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforest.llm.lexicon import FEATURES, ToxicityModel, terms_of_text
from tabforest.llm.text import slices
from tabforest.session import checkpoint_root

# Toxic texts that a term of the lexicon stands in, however many are labelled: rare languages have few.
LEAST_TEXTS = 3
# Parts of the labelled texts; each is rated by a lexicon from the others before the features are weighed.
FOLDS = 4
# Few labelled texts hold misspelt terms, so these weigh at least this much whatever is learned.
MISSPELT_WEIGHT = 2.0


def learn_toxicity(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "toxic", rows: int = 20_000) -> ToxicityModel:
    """A model learned from labelled texts (1 toxic, 0 not).

    It is fitted on about ``rows`` of them, chosen by a hash of their ids;
    equal texts count once.  Words, and word beginnings shared by several
    words, that mark toxic texts make up the lexicon: all that stand in at
    least ``LEAST_TEXTS`` toxic texts and are ten times as frequent there as
    in clean ones.  Words one edit away from it that clean texts use are
    taken for ordinary words.  A logistic regression weighs the features, as
    they are found by lexicons made without the text in question: on its own
    texts a lexicon looks surer than it is on others.
    Rows with a null text or label are left out; without rows of both labels
    the model gives every text the share of toxic rows.
    """
    checkpoint_root(labelled.sparkSession)
    labelled = labelled.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                               F.col(label_column).cast("double").alias("label")).where("text is not null and label in (0, 1)")
    share = min(1.0, rows / max(1, labelled.count()))
    chosen = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < max(1, int(share * 1_000_000))
    fold = (F.pmod(F.xxhash64("text"), F.lit(FOLDS)) + 1).alias("fold")
    sample = labelled.where(chosen).select("text", "label", fold).dropDuplicates(["text"]).checkpoint()
    toxic, clean = (sample.where(F.col("label") == label) for label in (1, 0))
    n_toxic, n_clean = (_by_fold(texts.groupBy().agg(*_sums(F.lit(1))).first()) for texts in (toxic, clean))
    if not n_toxic[0] or not n_clean[0]:
        return ToxicityModel({}, base=log((n_toxic[0] + 0.5) / (n_clean[0] + 0.5)))

    candidates = {row[0]: _by_fold(row[1:]) for row in _counted(toxic, terms_of_text).where(F.col("n") >= LEAST_TEXTS).toLocalIterator()}
    in_clean = {row[0]: _by_fold(row[1:]) for row in _counted(clean, lambda text: terms_of_text(text) & candidates.keys()).collect()}
    models = []
    for out in range(FOLDS + 1):  # the first is made from all texts
        lexicon = _lexicon({term: n[out] for term, n in candidates.items()}, {term: n[out] for term, n in in_clean.items()},
                           n_toxic[out], n_clean[out])
        model = ToxicityModel(lexicon)
        misspelt = _counted(clean.where(F.col("fold") != out), lambda text, model=model: {w for w, hit in model.hits(text).items() if hit[1]})
        models.append(ToxicityModel(lexicon, frozenset(row["term"] for row in misspelt.collect())))
    rated = sample.mapInArrow(_rated(models), "features array<double>, label double").checkpoint()
    # No kind of hit may speak for a text.  The number of terms may, as many weak ones mean less than a strong one.
    bounds = DenseMatrix(1, len(FEATURES), [-inf if name == "different" else 0.0 for name in FEATURES])
    fitted = LogisticRegression(regParam=1e-4, maxIter=50, lowerBoundsOnCoefficients=bounds).fit(rated.select(array_to_vector("features").alias("features"), "label"))
    weights = dict(zip(FEATURES, map(float, fitted.coefficients), strict=True))
    weights["misspelt"] = max(weights["misspelt"], MISSPELT_WEIGHT)
    return ToxicityModel(models[0].lexicon, models[0].ordinary, tuple(weights.values()), float(fitted.intercept))


def _sums(n: Column) -> list[Column]:
    """The sum over all texts, and over those of each fold."""
    return [F.sum(n).alias("n"), *(F.sum(F.when(F.col("fold") == k, n)).alias(f"n{k}") for k in range(1, FOLDS + 1))]


def _by_fold(sums: Sequence[int | None]) -> list[int]:
    """Of such sums, that over all texts, and those over the texts outside each fold."""
    return [(sums[0] or 0) - (n or 0) for n in (0, *sums[1:])]


def _lexicon(in_toxic: dict[str, int], in_clean: dict[str, int], n_toxic: int, n_clean: int) -> dict[str, float]:
    """The terms that mark toxic texts, with the logarithm of their odds, from the number of texts they stand in."""
    odds = {term: log((n + 0.5) / (n_toxic + 1)) - log((in_clean.get(term, 0) + 0.5) / (n_clean + 1))
            for term, n in in_toxic.items() if n >= LEAST_TEXTS}
    telling = sorted((t for t in odds if odds[t] > log(10)),
                     key=lambda t: (-round(in_toxic[t] * odds[t], 6), t.endswith("*"), -len(t), t))
    return {term: odds[term] for term in _apart(telling)}


def _apart(telling: list[str]) -> list[str]:
    """The terms, without beginnings that overlap an earlier term.

    Whole words stay beside a beginning that covers them, as only they are
    matched when misspelt.
    """
    taken: set[str] = set()
    beginnings: set[str] = set()
    found = []
    for term in telling:
        bare = term.rstrip("*")
        if bare in beginnings or any(bare[:n] in taken for n in range(1, len(bare) + 1)):
            if not term.endswith("*"):
                found.append(term)
            continue
        taken.add(bare)
        beginnings.update(bare[:n] for n in range(1, len(bare) + 1))
        found.append(term)
    return found


def _counted(texts: DataFrame, terms_of: Callable[[str], set[str]]) -> DataFrame:
    """In how many texts each term occurs: in all, and in each fold."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in batches:
            for text, fold in zip(batch["text"], batch["fold"].to_pylist(), strict=True):
                counts.update((term, fold) for term in terms_of(text.as_py()))
        terms, folds = zip(*counts, strict=True) if counts else ((), ())
        yield pa.record_batch({"term": pa.array(terms, pa.string()), "fold": pa.array(folds, pa.int64()),
                               "n": pa.array(counts.values(), pa.int64())})
    return texts.select("text", "fold").mapInArrow(count, "term string, fold long, n long").groupBy("term").agg(*_sums(F.col("n")))


def _rated(models: list[ToxicityModel]) -> Callable:
    """Features of each text by the model that was made without its fold."""
    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [models[fold].features(text.as_py()) for text, fold in zip(batch["text"], batch["fold"].to_pylist(), strict=True)]
            yield pa.record_batch({"features": pa.array(found, pa.list_(pa.float64())), "label": batch["label"]})
    return rate


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` with ``score``, from 0 to 1, in place of the text.

    Whole texts are read.  Null texts and texts without a hit get the
    model's score of an empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rest = [c for c in docs.columns if c not in (text_column, "score")]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, text_column)):
            found = pa.array([shared.value.score(text.as_py()) for text in part[text_column]], pa.float64())
            yield pa.record_batch([*(part[c] for c in rest), found], [*rest, "score"])

    types = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in rest), "score double"])
    return docs.mapInArrow(score, types)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose score is not above the threshold.

    So a model learned without any label, which scores every text 0.5, drops none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in slices(batch, text_column):
                stays = [shared.value.score(text.as_py()) <= threshold for text in part[text_column]]
                yield batch.slice(at, len(part)).filter(pa.array(stays, pa.bool_()))
                at += len(part)

    return docs.mapInArrow(keep, docs.schema)

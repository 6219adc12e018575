"""Packing the measurements of a sample into one ordered feature vector."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforest.operators.coerce import fail_when
from tabforest.spec import FEATURES


def features_present(features: tuple[str, ...] = FEATURES) -> Column:
    """True when no feature is null or NaN; infinity and -1.0 are values."""
    ok = F.lit(True)
    for name in features:
        ok = ok & F.col(name).isNotNull() & ~F.isnan(F.col(name))
    return ok


def features_finite(features: tuple[str, ...] = FEATURES) -> Column:
    """True when every feature is a finite number (what training accepts)."""
    ok = F.lit(True)
    for name in features:
        c = F.col(name)
        ok = ok & c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    return ok


def assemble_features(samples: DataFrame, on_invalid: str = "error",
                      features: tuple[str, ...] = FEATURES,
                      keep: tuple[str, ...] = ("sample_id",), label: str = "quality") -> DataFrame:
    """The features of each row as one array of doubles, in schema order, unscaled.

    Rows with a null or NaN feature fail the query (``"error"``) or are left
    out (``"skip"``).  Output: the ``keep`` columns, ``features`` and the label.
    """
    ok = features_present(features)
    if on_invalid == "error":
        checked = fail_when(samples, ~ok, F.lit("a sample has a null or NaN feature"))
    elif on_invalid == "skip":
        checked = samples.filter(ok)
    else:
        raise ValueError(f"unknown on_invalid {on_invalid!r}")
    packed = F.array(*[F.col(n).cast("double") for n in features]).alias("features")
    return checked.select(*keep, packed, label)


def feature_vectors(df: DataFrame, features: tuple[str, ...] = FEATURES,
                    output: str = "features") -> DataFrame:
    """Add an MLlib vector column of the features (dense or sparse, same values)."""
    assembler = VectorAssembler(inputCols=list(features), outputCol=output,
                                handleInvalid="error")
    return assembler.transform(df)

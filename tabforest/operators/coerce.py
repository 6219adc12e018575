"""Binding fields to columns and typing them, with a policy for bad lines.

A data line is valid when it has exactly twelve fields, the first eleven are
numbers (see :mod:`tabforest.functions.cells`) and the twelfth is a whole
grade in range.  Invalid lines either fail the job (``on_invalid="error"``,
the default) or are left out (``"skip"``) and kept apart as a quarantine with
their reason.

The failing policy is part of the plan itself: a filter raises on the first
invalid line, so even a ``count()`` or a one-column read checks every cell.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforest.functions.cells import finite, number_fields, whole_in_range
from tabforest.spec import DEFAULT_SPEC, TableSpec

ON_INVALID = ("error", "skip")

# Quarantine reasons, in the order they are checked.
FIELD_COUNT = "field_count"
BAD_FEATURE = "bad_feature"
BAD_LABEL = "bad_label"


def _check_policy(on_invalid: str) -> None:
    if on_invalid not in ON_INVALID:
        raise ValueError(f"on_invalid must be one of {ON_INVALID}, not {on_invalid!r}")


def _field(i: int, fields: str = "fields") -> Column:
    return F.try_element_at(F.col(fields), F.lit(i + 1))


def _text(delimited: DataFrame, spec: TableSpec) -> Column:
    return F.col("text") if "text" in delimited.columns else F.array_join("fields", spec.delimiter)


def fail_when(df: DataFrame, bad: Column, message: Column) -> DataFrame:
    """Keep every row, but fail the query on the first row where ``bad`` holds.

    When the rows are data lines that still carry ``_first_line`` (a mark that
    only the dropped first lines have), the check also requires it to be null.
    That ties it to the join which dropped the
    first lines, so the optimizer cannot move it below the join, where it
    would see header lines.
    """
    if "_first_line" in df.columns:
        bad = F.col("_first_line").isNull() & bad
    return df.filter(F.when(bad, F.raise_error(message)).otherwise(F.lit(True)))


def _line_ref(prefix: str) -> Column:
    return F.concat(F.lit(prefix), F.lit(" in file "), F.col("file_id").cast("string"),
                    F.lit(" at line "), F.col("line_no").cast("string"))


def bind_columns(delimited: DataFrame, on_invalid: str = "error",
                 spec: TableSpec = DEFAULT_SPEC) -> DataFrame:
    """Name the fields of each line by position with the fixed column names.

    ``delimited`` has ``file_id``, ``line_no``, ``n_fields`` and ``fields``.
    Lines with another field count fail the job (``"error"``) or are left out
    (``"skip"``).  Output: ``file_id``, ``line_no`` and one string column per
    name, unchanged.
    """
    _check_policy(on_invalid)
    wrong = F.col("n_fields") != spec.n_fields
    if on_invalid == "error":
        checked = fail_when(delimited, wrong, F.concat(
            _line_ref("wrong field count"), F.lit(": "), F.col("n_fields").cast("string"),
            F.lit(f" fields, expected {spec.n_fields}")))
    else:
        checked = delimited.filter(~wrong)
    return checked.select("file_id", "line_no",
                          *[_field(i).alias(name) for i, name in enumerate(spec.columns)])


def classify_lines(delimited: DataFrame, spec: TableSpec = DEFAULT_SPEC) -> DataFrame:
    """Parse every line and name why it is invalid.

    Adds the typed columns and ``reason``: null for a valid line, else
    ``field_count``, ``bad_feature`` or ``bad_label``, checked in that order.
    The typed values are meaningful only where ``reason`` is null.  All other
    input columns are kept.

    The cells are parsed inside a generator (``inline`` of a one-element
    array), whose output a filter cannot be pushed below.  So every line is
    split and matched exactly once, and filters on ``reason`` (skipping or
    failing on bad lines) test the parsed values instead of re-parsing the
    text for each reference.
    """
    base = delimited.columns
    numbers = delimited.select(*base, number_fields(_text(delimited, spec), spec.delimiter).alias("_numbers"))
    cells = F.struct(
        F.size("_numbers").alias("_n_cells"),
        *[_field(i, "_numbers").try_cast("double").alias(name) for i, name in enumerate((*spec.features, "_grade"))])
    parsed = numbers.select(*base, F.inline(F.array(cells)))
    counted = F.col("_n_cells") == spec.n_fields
    features_ok = F.lit(True)
    for name in spec.features:
        features_ok = features_ok & F.coalesce(finite(F.col(name)), F.lit(False))
    grade = F.col("_grade")
    whole = F.coalesce(whole_in_range(grade, spec.min_label, spec.max_label), F.lit(False))
    reason = (F.when(~counted, F.lit(FIELD_COUNT))
              .when(~features_ok, F.lit(BAD_FEATURE))
              .when(~whole, F.lit(BAD_LABEL)))
    return parsed.select(*base, *spec.features,
                         F.when(whole, grade.cast("int")).alias(spec.label),
                         reason.alias("reason"))


def coerce_numeric(delimited: DataFrame, on_invalid: str = "error",
                   spec: TableSpec = DEFAULT_SPEC, keep: tuple[str, ...] = ()) -> DataFrame:
    """Type every data line as eleven doubles and an integer grade.

    With ``"error"`` the first invalid line fails the query; with ``"skip"``
    invalid lines are left out.  Output: ``file_id``, ``line_no``, the
    ``keep`` columns of the input, the features as double and the grade as int;
    duplicate lines stay separate rows.
    """
    _check_policy(on_invalid)
    classified = classify_lines(delimited, spec)
    bad = F.col("reason").isNotNull()
    if on_invalid == "error":
        checked = fail_when(classified, bad, F.concat(
            _line_ref("invalid data line"), F.lit(": "), F.col("reason")))
    else:
        checked = classified.filter(~bad)
    return checked.select("file_id", "line_no", *keep, *spec.columns)


def quarantine_lines(delimited: DataFrame, spec: TableSpec = DEFAULT_SPEC,
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """The lines that cannot be typed: ``file_id``, ``line_no``, ``text``, ``reason``.

    Together with the rows of :func:`coerce_numeric` under ``"skip"`` they
    partition the data lines.  ``text`` is the line without its trailing CR.
    """
    classified = classify_lines(delimited, spec)
    return (classified.filter(F.col("reason").isNotNull())
            .select("file_id", "line_no", _text(delimited, spec).alias("text"), *keep, "reason"))

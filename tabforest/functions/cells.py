"""Parsing of delimited text cells into numbers.

Every function returns a Column expression, so the work stays inside Spark's
generated code: no Python runs per row.

A cell is a number when, after trimming spaces and tabs at both ends, it is an
ASCII decimal: optional sign, digits with at most one point, optional exponent
with ``e`` or ``E``; and its value is finite.  Anything else (``NaN``, ``inf``,
``1,5``, ``0x1A``, full-width digits, an empty cell) is invalid.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions; \A and \z anchor at the true ends of the text, where
# $ would also match before a final line terminator.  NUMBER_PATTERN is a valid
# number cell, surrounding spaces and tabs allowed; its group 1 is the number.
NUMBER_PATTERN = r"\A[ \t]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]*\z"
_EDGE_BLANKS = r"\A[ \t]+|[ \t]+\z"
# The characters of number cells, as part of a character class.
_NUMBER_CHARS = r"0-9.eE+\- \t"
_INF = float("inf")


def strip_one_cr(text: Column) -> Column:
    """Remove one carriage return at the end of a line, as CRLF files leave."""
    return F.when(F.endswith(text, F.lit("\r")), F.substring(text, F.lit(1), F.length(text) - 1)).otherwise(text)


def split_fields(text: Column, delimiter: str = ";") -> Column:
    """Split a line at every delimiter, keeping empty and trailing fields."""
    return F.split(text, re.escape(delimiter), -1)


def trim_blanks(cell: Column) -> Column:
    """Trim spaces and tabs, and nothing else, from both ends of a cell."""
    return F.regexp_replace(cell, _EDGE_BLANKS, "")


def finite(value: Column) -> Column:
    """True for a double that is neither NaN nor infinite (null for null)."""
    return F.abs(value) < F.lit(_INF)


def number_value(cell: Column) -> Column:
    """The cell's number as a double (infinite when it overflows), or null.

    One pattern match per cell: the match yields the number text, or the
    empty string, which casts to null.
    """
    return F.regexp_extract(cell, NUMBER_PATTERN, 1).try_cast("double")


def number_fields(text: Column, delimiter: str = ";") -> Column:
    """Split a line into cells that cast to a double exactly where they are numbers.

    A cast also takes ``NaN``, ``1d`` or ``0x1p3``.  So every character that no
    number holds is first replaced by an underscore, which no cast takes.  That
    is one search of the line instead of a pattern match for each of its cells.
    """
    return split_fields(F.regexp_replace(text, f"[^{_NUMBER_CHARS}{re.escape(delimiter)}]", "_"), delimiter)


def parse_number(cell: Column) -> Column:
    """The cell as a finite double, or null when it is not a valid number."""
    value = number_value(cell)
    return F.when(finite(value), value)


def whole_in_range(value: Column, min_label: int = 0, max_label: int = 99) -> Column:
    """True for a whole number within the label range (null for null)."""
    return (value == F.floor(value)) & (value >= min_label) & (value <= max_label)


def parse_label(cell: Column, min_label: int = 0, max_label: int = 99) -> Column:
    """The cell as an integer grade, or null unless it is a whole number in range.

    ``5.0`` and ``7e0`` are grades 5 and 7; ``5.5``, ``-1`` and ``100`` are not.
    """
    value = number_value(cell)
    return F.when(whole_in_range(value, min_label, max_label), value.cast("int"))

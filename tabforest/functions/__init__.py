"""Column expressions that parse and check delimited text, all JVM-side."""

from tabforest.functions.cells import (
    NUMBER_PATTERN,
    finite,
    number_value,
    parse_label,
    parse_number,
    split_fields,
    strip_one_cr,
    trim_blanks,
    whole_in_range,
)

__all__ = [
    "NUMBER_PATTERN",
    "finite",
    "number_value",
    "parse_label",
    "parse_number",
    "split_fields",
    "strip_one_cr",
    "trim_blanks",
    "whole_in_range",
]

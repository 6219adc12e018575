"""Parsing cells into numbers and grades."""

import math

import pytest
from pyspark.sql import functions as F

from tabforest.functions import parse_label, parse_number


def _parse(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "cell string")
    return [r[0] for r in df.select(fn(F.col("cell"))).collect()]


@pytest.mark.parametrize("cell,expected", [
    ("7.6", 7.6), ("0", 0.0), ("11", 11.0), ("1e3", 1000.0), ("1E3", 1000.0),
    (" 7 ", 7.0), ("\t7\t", 7.0), ("+5", 5.0), ("-0.5", -0.5), (".5", 0.5), ("5.", 5.0),
    ("2.5e-1", 0.25),
])
def test_valid_numbers(spark, cell, expected):
    assert _parse(spark, parse_number, [cell]) == [expected]


@pytest.mark.parametrize("cell", [
    "abc", "1,5", "", " ", "NaN", "nan", "inf", "-inf", "Infinity", "n/a", "0x1A", "1.2.3",
    "-", "—", "\uff17", "1e999", "1d", "7 7", "e5", ".", None,
])
def test_invalid_numbers(spark, cell):
    assert _parse(spark, parse_number, [cell]) == [None]


@pytest.mark.parametrize("cell,expected", [
    ("5", 5), ("5.0", 5), ("7e0", 7), (" 6 ", 6), ("0", 0), ("99", 99), ("50e-1", 5),
    ("5.5", None), ("-1", None), ("100", None), ("six", None), ("", None), ("NaN", None),
])
def test_labels(spark, cell, expected):
    assert _parse(spark, parse_label, [cell]) == [expected]


def test_numbers_are_exact_doubles(spark):
    values = ["0.9978", "0.99836", "3.26", "177"]
    assert _parse(spark, parse_number, values) == [float(v) for v in values]
    assert all(not math.isnan(v) for v in _parse(spark, parse_number, values))

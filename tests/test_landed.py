"""Landed files: first lines, carriage returns, selection and latest deliveries."""

import pytest
from pyspark.sql import functions as F

from tabforest.sources.landed import (
    NoInputFiles,
    UnknownObject,
    data_lines,
    latest_delivery,
    read_delimited,
    read_object_uri,
    select_input_files,
)
from tests.conftest import T0, make_files, make_lines

ROW = "7.6;0.493;0.36;1.4;0.052;7;177;0.99836;3.26;0.75;9.8;6"
# An irregularly quoted header, shaped like the lab's files.
ODD_HEADER = '"""fixed acidity"""";""""volatile acidity"""";""""citric acid"""""'


def _rows(df):
    return sorted((r["file_id"], r["line_no"], r["n_fields"], tuple(r["fields"]))
                  for r in df.collect())


def test_first_lines_are_dropped_without_moving_the_text(spark):
    lines = make_lines(spark, {1: ["h", "a", "b"], 2: ["h"], 3: ["h", "c"]})
    found = data_lines(lines)
    assert sorted(row["text"] for row in found.collect()) == ["a", "b", "c"]
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_first_line_dropped_whatever_it_holds(spark):
    lines = make_lines(spark, {
        1: [ODD_HEADER + "\r", ROW + "\r", ROW + "\r"],   # CRLF file with odd header
        2: ["plain;header", ROW],                        # LF file
        3: [ROW, ROW.replace("9.8", "10")],              # no header: first row lost
        4: ["only;a;header"],                            # header only
    })
    got = _rows(read_delimited(lines))
    fields = tuple(ROW.split(";"))
    assert got == [(1, 2, 12, fields), (1, 3, 12, fields), (2, 2, 12, fields),
                   (3, 2, 12, tuple(ROW.replace("9.8", "10").split(";")))]


def test_one_cr_removed_and_empty_lines_ignored(spark):
    lines = make_lines(spark, {1: ["h", "a;b\r\r", "\r", "", ";;", " x ;"]})
    got = _rows(read_delimited(lines))
    assert got == [(1, 2, 2, ("a", "b\r")), (1, 5, 3, ("", "", "")), (1, 6, 2, (" x ", ""))]


def test_first_line_is_smallest_line_no_with_gaps(spark):
    df = spark.createDataFrame([(7, 5, "header"), (7, 9, "a;b"), (7, 12, "c")],
                               "file_id bigint, line_no int, text string")
    assert [(r["line_no"], list(r["fields"])) for r in read_delimited(df).collect()] == \
        [(9, ["a", "b"]), (12, ["c"])]


def test_repeated_lines_are_separate_rows(spark):
    lines = make_lines(spark, {1: ["h", ROW, ROW, ROW]})
    assert read_delimited(lines).count() == 3


FILES = [
    (1, "s3a://bucket/a.csv", "train", T0.replace(day=1)),
    (2, "hdfs:///land/b.CSV", "train", T0.replace(day=2)),
    (3, "file:///srv/c.txt", "test", T0.replace(day=3)),
    (4, "file:///srv/Batch 1 (copy).csv", None, T0.replace(day=4)),
    (5, "s3a://bucket/a.csv", "train", T0.replace(day=5)),
    (6, "file:///srv/d.csv.bak", "upload", T0.replace(day=6)),
    (7, "s3a://bucket/tie.csv", "test", T0.replace(day=7)),
    (8, "s3a://bucket/tie.csv", "test", T0.replace(day=7)),
]


def test_select_input_files_case_sensitive(spark):
    files = make_files(spark, FILES)
    ids = sorted(r["file_id"] for r in select_input_files(files).collect())
    assert ids == [1, 4, 5, 7, 8]
    assert sorted(r["file_id"] for r in select_input_files(files, "train").collect()) == [1, 5]
    with pytest.raises(NoInputFiles):
        select_input_files(files, "validation")
    with pytest.raises(NoInputFiles):
        select_input_files(files.filter(F.col("file_id").isin(2, 3, 6)))


def test_latest_delivery(spark):
    files = make_files(spark, FILES)
    assert latest_delivery(files, "s3a://bucket/a.csv").first()["file_id"] == 5
    assert latest_delivery(files, "s3a://bucket/tie.csv").first()["file_id"] == 8
    assert latest_delivery(files, "file:///srv/Batch 1 (copy).csv").first()["file_id"] == 4
    with pytest.raises(UnknownObject):
        latest_delivery(files, "S3A://bucket/a.csv")


def test_read_object_uri_reads_latest_content(spark):
    files = make_files(spark, FILES)
    lines = make_lines(spark, {1: ["h", "old;row"], 5: ["h", "new;row", "x"]})
    got = [(r["file_id"], r["line_no"]) for r in
           read_object_uri(files, lines, "s3a://bucket/a.csv").orderBy("line_no").collect()]
    assert got == [(5, 2), (5, 3)]

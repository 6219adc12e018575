"""Landed delimited files, held as a file list and a table of their lines.

A lab delivers ``;``-delimited text files.  They are kept as two tables:

* ``files``: one row per delivery (``file_id``, ``path``, ``kind``,
  ``arrived_at``); a path may be delivered more than once.
* ``lines``: every line of every file (``file_id``, ``line_no``, ``text``);
  a file is its lines in ``line_no`` order.

The first line of each file is dropped whatever it holds, as the header is
never trusted to name or type anything.  Dropping it needs only the smallest
``line_no`` per file: a partial aggregate joined back to the lines by file and
line number, which spreads the lines of one huge file over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforest.functions.cells import split_fields, strip_one_cr
from tabforest.session import DEFAULT_BROADCAST_ROWS, checkpoint_root, spread
from tabforest.spec import DEFAULT_SPEC, TableSpec

CSV_SUFFIX = ".csv"

#: Of so many chosen files each id is looked for in the scan of the lines.
LISTED_FILES = 1000


class NoInputFiles(ValueError):
    """No landed file qualifies for a job."""


class UnknownObject(ValueError):
    """A named path or URI was never delivered."""


def csv_named(path: F.Column, suffix: str = CSV_SUFFIX) -> F.Column:
    """True for names ending in the suffix exactly; case matters."""
    return path.endswith(suffix)


def select_input_files(files: DataFrame, kind: str | None = None,
                       suffix: str = CSV_SUFFIX, require: bool = True) -> DataFrame:
    """The deliveries a job may read: names ending in ``.csv`` exactly.

    ``kind``, when given, keeps only files of that kind; a null kind never
    matches.  Each delivery of a re-delivered path is its own row.  With
    ``require`` the call fails when no file qualifies, instead of giving an
    empty table.
    """
    chosen = files.filter(csv_named(F.col("path"), suffix))
    if kind is not None:
        chosen = chosen.filter(F.col("kind") == F.lit(kind))
    chosen = chosen.select("file_id", "path", "kind", "arrived_at")
    if require and chosen.limit(1).count() == 0:
        what = f"kind {kind!r} and " if kind is not None else ""
        raise NoInputFiles(f"no landed file with {what}a name ending in {suffix!r}")
    return chosen


def latest_delivery(files: DataFrame, path: str) -> DataFrame:
    """The one delivery of ``path`` that holds its current content.

    The path is compared exactly (case, spaces and scheme matter).  A
    re-delivery replaces earlier content: the latest ``arrived_at`` wins, ties
    to the larger ``file_id``.  Fails when the path was never delivered.
    """
    row = (files.filter(F.col("path") == F.lit(path))
           .orderBy(F.col("arrived_at").desc(), F.col("file_id").desc())
           .select("file_id", "path", "kind", "arrived_at")
           .limit(1))
    if row.count() == 0:
        raise UnknownObject(f"no delivered object has the path {path!r}")
    return row


def lines_near(lines: DataFrame, files: DataFrame, listed: int = LISTED_FILES) -> DataFrame:
    """The lines among which those of ``files`` are, found by a filter that the scan of the lines can use.

    The ids of a few files go into the scan, which then skips the stored lines
    of all others; of more than ``listed`` files, only the smallest and largest id do.
    """
    n, least, greatest = files.agg(F.count("*"), F.min("file_id"), F.max("file_id")).first()
    if n > listed:
        return lines.filter(F.col("file_id").between(least, greatest))
    return lines.filter(F.col("file_id").isin([row["file_id"] for row in files.select("file_id").distinct().collect()]))


def chosen_lines(lines: DataFrame, files: DataFrame, listed: int = LISTED_FILES) -> DataFrame:
    """Every line of the files, first lines included, with the other columns of ``files``.

    Lines are spread over the cluster only after those of other files are left
    out; see :func:`lines_near` for ``listed``.
    """
    near = lines_near(lines, files, listed)
    if files.count() > DEFAULT_BROADCAST_ROWS:
        return near.join(files, "file_id")
    return spread(near.join(F.broadcast(files), "file_id"), source=near)


def data_lines(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """The data lines of landed files.

    Drops the first line of each file, removes one trailing CR from the rest
    and ignores lines that are then empty.  ``files``, when given, restricts
    the lines to those files and carries their other columns along.  Output:
    ``file_id``, ``line_no``, ``text``, the carried columns and
    ``_first_line``, which is null as only first lines have a mark there; checks
    that must see only data lines refer to it (see :func:`tabforest.operators.coerce.fail_when`).
    """
    if files is not None:
        # One row per chosen file at most, so the file count bounds the first lines too.
        return after_first_lines(chosen_lines(lines, files), [c for c in files.columns if c != "file_id"],
                                 files.count() <= DEFAULT_BROADCAST_ROWS)
    return after_first_lines(spread(lines))


def after_first_lines(lines: DataFrame, carried: Sequence[str] = (), few_files: bool | None = None) -> DataFrame:
    """The :func:`data_lines` of all files in ``lines``, with the ``carried`` columns.

    ``few_files`` tells whether one row for each file can be sent to every task; by default they are counted.
    """
    first = (lines.groupBy("file_id").agg(F.min("line_no").alias("line_no"))
             .withColumn("_first_line", F.lit(True)))
    if few_files is None:
        # One short row for each file: counted, so that the text is moved only when they are very many.
        checkpoint_root(lines.sparkSession)
        first = first.checkpoint()
        few_files = first.count() <= DEFAULT_BROADCAST_ROWS
    return (lines.join(F.broadcast(first) if few_files else first, ["file_id", "line_no"], "left")
            .filter(F.col("_first_line").isNull())
            .select("file_id", "line_no", strip_one_cr(F.col("text")).alias("text"),
                    *carried, "_first_line")
            .filter(F.col("text") != F.lit("")))


def with_fields(data: DataFrame, spec: TableSpec = DEFAULT_SPEC) -> DataFrame:
    """Add ``fields`` (the text split at every delimiter) and ``n_fields``."""
    fields = split_fields(F.col("text"), spec.delimiter)
    return (data.withColumn("fields", fields)
            .withColumn("n_fields", F.size("fields").cast("int")))


def read_delimited(lines: DataFrame, files: DataFrame | None = None,
                   spec: TableSpec = DEFAULT_SPEC) -> DataFrame:
    """Every data line as its text fields, unchanged.

    One row per data line (duplicates kept): ``file_id``, ``line_no``,
    ``n_fields`` and ``fields``; no trimming, no unquoting, empty fields kept.
    """
    return (with_fields(data_lines(lines, files), spec)
            .select("file_id", "line_no", "n_fields", "fields", "_first_line"))


def read_object_uri(files: DataFrame, lines: DataFrame, uri: str,
                    spec: TableSpec = DEFAULT_SPEC) -> DataFrame:
    """One named object, as its latest delivery holds it, split into fields.

    ``s3a://``, ``hdfs:///`` and ``file:///`` objects are all read alike.
    Fails for a URI that was never delivered.
    """
    return read_delimited(lines, latest_delivery(files, uri).select("file_id"), spec)

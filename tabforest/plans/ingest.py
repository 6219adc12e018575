"""Reading, checking and typing the landed delimited files.

Each function takes the Spark session and the folder holding the lab's
tables.  The lines of all files are processed together; one first line is
dropped per file, and the per-file bookkeeping is a small aggregate joined
back to the lines, so a file holding a large share of all lines is split
over many tasks like any other.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforest.operators.coerce import bind_columns as bind_fields
from tabforest.operators.coerce import classify_lines, coerce_numeric, quarantine_lines
from tabforest.operators.profile import describe
from tabforest.operators.publish import put_in_place, staging_location
from tabforest.plans.tables import LabTables
from tabforest.session import checkpoint_root, work_location
from tabforest.sources.landed import data_lines, with_fields
from tabforest.sources.landed import select_input_files as choose_files
from tabforest.sources.landed import read_delimited as split_lines
from tabforest.sources.landed import read_object_uri as read_object
from tabforest.spec import COLUMNS, DEFAULT_SPEC, TableSpec

TYPED_COLUMNS = ("file_id", "line_no", "kind", "arrived_at") + COLUMNS


def delimited(lines: DataFrame, files: DataFrame | None = None,
              spec: TableSpec = DEFAULT_SPEC) -> DataFrame:
    """Data lines with their text, ``fields`` and ``n_fields`` (and file columns)."""
    return with_fields(data_lines(lines, files), spec)


def read_delimited(spark: SparkSession, root: str) -> DataFrame:
    """Every data line of every landed file as its unchanged text fields."""
    return split_lines(LabTables(spark, root).lines).drop("_first_line")


def read_object_uri(spark: SparkSession, root: str, uri: str | None = None) -> DataFrame:
    """One object as its latest delivery holds it; defaults to the first delivered path."""
    t = LabTables(spark, root)
    if uri is None:
        uri = t.files.orderBy("file_id").select("path").first()["path"]
    return read_object(t.files, t.lines, uri).drop("_first_line")


def select_input_files(spark: SparkSession, root: str, kind: str | None = None) -> DataFrame:
    """The deliveries a job may read: names ending in '.csv' exactly."""
    return choose_files(LabTables(spark, root).files, kind)


def bind_columns(spark: SparkSession, root: str, on_invalid: str = "error") -> DataFrame:
    """The fields of every data line named by position.

    With ``"error"`` a line with another field count fails the query.
    """
    return bind_fields(split_lines(LabTables(spark, root).lines), on_invalid) \
        .drop("_first_line")


def bind_columns_skip(spark: SparkSession, root: str) -> DataFrame:
    """The fields of every twelve-field data line named by position; others left out."""
    return bind_columns(spark, root, "skip")


def coerce_numeric_skip(spark: SparkSession, root: str) -> DataFrame:
    """Every valid data line typed; invalid lines left out."""
    return coerce_numeric(delimited(LabTables(spark, root).lines), "skip")


def coerce_numeric_strict(spark: SparkSession, root: str,
                          files: Iterable[int] | None = None) -> DataFrame:
    """The data lines of the chosen files typed; any invalid line fails the query."""
    t = LabTables(spark, root)
    chosen = None
    if files is not None:
        ids = spark.createDataFrame([(int(f),) for f in files], "file_id bigint")
        chosen = t.files.join(ids, "file_id").select("file_id")
    return coerce_numeric(delimited(t.lines, chosen), "error")


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every data line that cannot be typed, with its text and the reason."""
    return quarantine_lines(delimited(LabTables(spark, root).lines))


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per file and reason: how many data lines were quarantined, and the first one.

    The feedback a delivering lab needs to fix its files: one row per
    ``(file_id, reason)`` that occurs, from a partial aggregate of the
    quarantine, so no file's bad lines are gathered in one place.
    """
    bad = quarantine_lines(delimited(LabTables(spark, root).lines))
    return (bad.groupBy("file_id", "reason")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.min("line_no").alias("first_line_no")))


def typed_landed(t: LabTables, on_invalid: str = "skip", kind: str | None = None,
                 spec: TableSpec = DEFAULT_SPEC, require: bool = False) -> DataFrame:
    """Typed data lines of the '.csv' files, with each file's kind and arrival."""
    files = select_input_files_df(t.files, kind, require)
    return coerce_numeric(delimited(t.lines, files, spec), on_invalid, spec,
                          keep=("kind", "arrived_at"))


def select_input_files_df(files: DataFrame, kind: str | None, require: bool) -> DataFrame:
    return choose_files(files, kind, require=require)


def write_typed_tables(t: LabTables, typed_uri: str, quarantine_uri: str) -> tuple[str, str]:
    """Write the typed rows and the quarantined lines of all '.csv' files as Parquet.

    Every line is parsed once.  Both tables are complete before either takes
    the place of an earlier one at its location, so a run that was stopped is
    simply run again, and each file is then once in both.
    """
    checkpoint_root(t.spark)
    files = select_input_files_df(t.files, None, require=False)
    bad = F.col("reason").isNotNull()
    classified = classify_lines(delimited(t.lines, files)).select(
        *TYPED_COLUMNS, "reason", F.when(bad, F.col("text")).alias("text")).checkpoint()
    tables = {typed_uri: classified.filter(~bad).select(*TYPED_COLUMNS),
              quarantine_uri: classified.filter(bad).select("file_id", "line_no", "text", "reason")}
    staged = {uri: staging_location(uri) for uri in tables}
    for uri, table in tables.items():
        table.write.parquet(staged[uri])
    for uri, written in staged.items():
        put_in_place(t.spark, written, uri)
    return typed_uri, quarantine_uri


def load_typed_samples(spark: SparkSession, root: str, typed_uri: str | None = None,
                       quarantine_uri: str | None = None) -> DataFrame:
    """Type all landed '.csv' files into a Parquet sample table plus a quarantine.

    Returns the typed table as read back from storage.
    """
    t = LabTables(spark, root)
    base = work_location(spark, "typed")
    typed_uri = typed_uri or f"{base}/samples"
    quarantine_uri = quarantine_uri or f"{base}/quarantine"
    write_typed_tables(t, typed_uri, quarantine_uri)
    return spark.read.parquet(typed_uri)


def describe_landed_rows(spark: SparkSession, root: str, kind: str = "train") -> DataFrame:
    """Exact numeric profile of the typed rows of landed '.csv' files of one kind."""
    t = LabTables(spark, root)
    return describe(typed_landed(t, "skip", kind), COLUMNS)


# Reference SQL (DuckDB, over the tables as views of the same names) stating
# what the landed-file queries return.  Cell i of a line is a number when the
# whole cell, spaces and tabs around it allowed, matches NUMBER_TEXT.
NUMBER_TEXT = r"^[ \t]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t]*$"


def _cell_sql(i: int) -> str:
    return f"TRY_CAST(regexp_extract(fields[{i}], '{NUMBER_TEXT}', 1) AS DOUBLE)"


DATA_LINES_SQL = """
first_lines AS (SELECT file_id, min(line_no) AS first_line FROM file_lines GROUP BY file_id),
data_lines AS (
    SELECT l.file_id, l.line_no, regexp_replace(l.text, '\\r$', '') AS text
    FROM file_lines l JOIN first_lines f ON l.file_id = f.file_id AND l.line_no > f.first_line),
delimited AS (
    SELECT file_id, line_no, text, string_split(text, ';') AS fields,
           CAST(len(string_split(text, ';')) AS INTEGER) AS n_fields
    FROM data_lines WHERE text <> '')"""

CLASSIFIED_LINES_SQL = DATA_LINES_SQL + """,
parsed AS (
    SELECT file_id, line_no, text, fields, n_fields,
""" + ",\n".join(f"           {_cell_sql(i + 1)} AS {c}" for i, c in enumerate(COLUMNS[:-1])) + f""",
           {_cell_sql(len(COLUMNS))} AS grade
    FROM delimited),
classified AS (
    SELECT *,
           CASE WHEN n_fields <> {len(COLUMNS)} THEN 'field_count'
                WHEN NOT (""" + " AND ".join(f"coalesce(isfinite({c}), false)" for c in COLUMNS[:-1]) + """) THEN 'bad_feature'
                WHEN NOT coalesce(grade = floor(grade) AND grade BETWEEN 0 AND 99, false) THEN 'bad_label'
           END AS reason,
           CAST(grade AS INTEGER) AS quality
    FROM parsed)"""

TYPED_SELECT = "file_id, line_no, " + ", ".join(COLUMNS)

READ_DELIMITED_SQL = ("WITH" + DATA_LINES_SQL +
                      "\nSELECT file_id, line_no, n_fields, fields FROM delimited")

READ_OBJECT_URI_SQL = ("WITH" + DATA_LINES_SQL + """,
target AS (SELECT path FROM lab_files ORDER BY file_id LIMIT 1),
latest AS (SELECT f.file_id FROM lab_files f JOIN target t ON f.path = t.path
           ORDER BY f.arrived_at DESC, f.file_id DESC LIMIT 1)
SELECT file_id, line_no, n_fields, fields FROM delimited WHERE file_id IN (SELECT file_id FROM latest)""")

SELECT_INPUT_FILES_SQL = """
SELECT file_id, path, kind, arrived_at FROM lab_files WHERE ends_with(path, '.csv')"""

BIND_COLUMNS_SQL = ("WITH" + DATA_LINES_SQL + "\nSELECT file_id, line_no, " +
                    ", ".join(f"fields[{i + 1}] AS {c}" for i, c in enumerate(COLUMNS)) +
                    f"\nFROM delimited WHERE n_fields = {len(COLUMNS)}")

COERCE_NUMERIC_SKIP_SQL = ("WITH" + CLASSIFIED_LINES_SQL +
                           f"\nSELECT {TYPED_SELECT} FROM classified WHERE reason IS NULL")

QUARANTINE_BAD_LINES_SQL = ("WITH" + CLASSIFIED_LINES_SQL +
                            "\nSELECT file_id, line_no, text, reason FROM classified "
                            "WHERE reason IS NOT NULL")

LOAD_TYPED_SAMPLES_SQL = ("WITH" + CLASSIFIED_LINES_SQL +
                          "\nSELECT c.file_id, c.line_no, f.kind, f.arrived_at, " +
                          ", ".join(f"c.{col}" for col in COLUMNS) +
                          "\nFROM classified c JOIN lab_files f ON c.file_id = f.file_id"
                          "\nWHERE c.reason IS NULL AND ends_with(f.path, '.csv')")

# Deliveries of one path are versions of a file; the latest is current.
CURRENT_SAMPLES_SQL = f"""
SELECT path, s.* FROM ({LOAD_TYPED_SAMPLES_SQL}) s JOIN (
    SELECT file_id, path FROM lab_files
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY arrived_at DESC, file_id DESC) = 1) USING (file_id)"""


def _profile_sql(source: str) -> str:
    """Exact profile of the typed columns of ``source``, one row per column."""
    parts = []
    for i, c in enumerate(COLUMNS):
        v = f"CAST({c} AS DOUBLE)"
        parts.append(
            f"SELECT {i} AS pos, '{c}' AS \"column\", count(v) AS \"count\", avg(v) AS mean, "
            f"stddev_samp(v) AS std, min(v) AS min, quantile_cont(v, 0.25) AS q25, "
            f"quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max "
            f"FROM (SELECT {v} AS v FROM {source}) WHERE v IS NOT NULL AND NOT isnan(v)")
    return ("SELECT \"column\", \"count\", mean, std, min, q25, q50, q75, max FROM (\n" +
            "\nUNION ALL\n".join(parts) + "\n) ORDER BY pos")


DESCRIBE_LANDED_ROWS_SQL = ("WITH" + CLASSIFIED_LINES_SQL + """,
chosen AS (
    SELECT c.* FROM classified c JOIN lab_files f ON c.file_id = f.file_id
    WHERE c.reason IS NULL AND f.kind = 'train' AND ends_with(f.path, '.csv'))
""" + _profile_sql("chosen"))

QUARANTINE_SUMMARY_SQL = ("WITH" + CLASSIFIED_LINES_SQL +
                          "\nSELECT file_id, reason, count(*) AS n_lines, "
                          "min(line_no) AS first_line_no FROM classified "
                          "WHERE reason IS NOT NULL GROUP BY file_id, reason")

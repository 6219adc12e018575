"""Putting complete models and reports where their users look for them.

Output is first written beside its target.  Only when it is complete does it
take the target's place, by renaming; what stood there before is kept beside
it under a dated name.  So readers open the target itself, a failed write or
move leaves the earlier output current, and nothing is deleted.  A run that dies
between the two moves leaves nothing at the target; ``current_location`` then
names the earlier output.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

_KEPT = ".until-"


def staging_location(uri: str) -> str:
    """An unused location beside ``uri`` for output that is not complete yet."""
    return f"{uri.rstrip('/')}.new-{uuid.uuid4().hex[:12]}"


def put_in_place(spark: SparkSession, staged: str, uri: str) -> str | None:
    """Move complete output from ``staged`` to ``uri``; returns where earlier output went.

    If that fails, the earlier output is moved back.
    """
    fs, target = _located(spark, uri)
    _, source = _located(spark, staged)
    earlier = None
    if fs.exists(target):
        earlier = f"{uri.rstrip('/')}{_KEPT}{time.time_ns()}"
        _renamed(fs, target, _located(spark, earlier)[1])
    try:
        _renamed(fs, source, target)
    except Exception:
        if earlier:
            _renamed(fs, _located(spark, earlier)[1], target)
        raise
    return earlier


def current_location(spark: SparkSession, uri: str) -> str:
    """Where the current output of ``uri`` is: there, or where it was kept when a run died while replacing it."""
    fs, target = _located(spark, uri)
    if fs.exists(target) or not fs.exists(target.getParent()):
        return uri
    begin = f"{target.getName()}{_KEPT}"
    kept = [status.getPath() for status in fs.listStatus(target.getParent()) if status.getPath().getName().startswith(begin)]
    return max(kept, key=lambda path: int(path.getName()[len(begin):])).toString() if kept else uri


def names_in(spark: SparkSession, uri: str) -> list[str]:
    """The names of the files and folders in a folder; none if it does not exist."""
    fs, folder = _located(spark, uri)
    return [status.getPath().getName() for status in fs.listStatus(folder)] if fs.exists(folder) else []


def _located(spark: SparkSession, uri: str) -> tuple:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(uri.rstrip("/"))
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def _renamed(fs, source, target) -> None:
    if not fs.rename(source, target):
        raise OSError(f"cannot move {source} to {target}")

"""The lab's tables, read from one folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


@dataclass
class LabTables:
    """Lazy readers for the tables under ``root`` (``<root>/<name>.parquet``)."""

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    @cached_property
    def files(self) -> DataFrame:
        """Deliveries: ``file_id``, ``path``, ``kind``, ``arrived_at``."""
        return self.table("lab_files")

    @cached_property
    def lines(self) -> DataFrame:
        """Every line of every delivery: ``file_id``, ``line_no``, ``text``."""
        return self.table("file_lines")

    @cached_property
    def samples(self) -> DataFrame:
        """The typed store of graded samples."""
        return self.table("graded_samples")

    @cached_property
    def models(self) -> DataFrame:
        """Saved forests, one row each, with their JSON metadata."""
        return self.table("forest_models")

    @cached_property
    def nodes(self) -> DataFrame:
        """The nodes of the saved forests."""
        return self.table("forest_nodes")

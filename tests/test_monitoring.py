"""The jobs that tell whether the published forest can still be trusted."""

import numpy as np
import pytest

from tabforest.operators.drift import distribution_distances
from tabforest.plans import monitoring
from tests.oracle_check import duckdb_rows, same_rows


def test_distances_equal_all_gaps(spark):
    pick = np.random.default_rng(3)
    groups = {1: pick.integers(0, 30, 400), 2: pick.normal(10, 5, 700), 3: np.array([100.0]), None: np.array([-0.0, -5.0])}
    known = np.concatenate([pick.normal(12, 4, 900), pick.integers(0, 30, 300)])
    rows = spark.createDataFrame([(g, float(v)) for g, values in groups.items() for v in values], "team long, a double")
    reference = spark.createDataFrame([(float(v),) for v in known], "a double")
    found = {r["team"]: r for r in distribution_distances(rows, reference, "team", ["a"]).collect()}
    assert {*found} == {*groups}
    for group, values in groups.items():
        every = np.concatenate([values, known])
        gaps = [abs((values <= x).mean() - (known <= x).mean()) for x in every]
        assert found[group]["n_rows"] == len(values) and found[group]["distance"] == pytest.approx(max(gaps))
    assert {r["distance"] for r in distribution_distances(rows, reference.limit(0), "team", ["a"]).collect()} == {None}


def test_unseen_rows_equal_their_sql(spark, data_root):
    folder = f"{data_root}/sf0.001"
    ok, why = same_rows(monitoring.validate_unseen_rows(spark, folder).collect(),
                        duckdb_rows(folder, monitoring.VALIDATE_UNSEEN_ROWS_SQL))
    assert ok, why


def test_every_other_file_has_a_row_per_feature(spark, data_root):
    found = monitoring.file_drift(spark, f"{data_root}/sf0.001").toPandas()
    files = spark.read.parquet(f"{data_root}/sf0.001/lab_files.parquet").where("path like '%.csv' and not kind <=> 'train'")
    assert len(found) == 11 * files.count() and found["distance"].dropna().between(0, 1).all()
    assert ((found["n_rows"] == 0) == found["distance"].isna()).all()

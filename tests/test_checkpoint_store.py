"""Checkpoint folders: written whole, marked complete, replaced on rewrite."""

import os
import tempfile
from datetime import datetime

import pytest

from digitspark.operators.checkpoints import file_reconciliation
from digitspark.plans.scoring import checkpoint_learning_curve
from digitspark.sources.csv_parts import read_csv_strict


def params(spark, run_id, epoch, scale):
    rows = [(run_id, epoch, 1, o, i, scale * (o + i)) for o in range(3) for i in range(-1, 4)]
    rows.append((run_id, epoch, 2, 0, -1, float("nan")))
    rows.append((run_id, epoch, 2, 0, 0, float("-inf")))
    return spark.createDataFrame(rows, "run_id BIGINT, epoch INT, layer INT, out_idx INT, in_idx INT, value DOUBLE")


def test_learning_curve_in_waves(spark, sf0001):
    """Scoring checkpoints a few at a time gives the same curve as all at once."""
    whole = sorted(checkpoint_learning_curve(spark, sf0001).collect())
    assert whole == sorted(checkpoint_learning_curve(spark, sf0001, wave_params=1).collect())


def test_long_epoch_numbers_stay_whole(spark):
    key = "run_id BIGINT, epoch INT, rank INT"
    written = datetime(2026, 3, 1)
    rows = [(1, 1, 12345, 0, "m-12345.params", written), (2, 1, 7, 0, "m-0007.params", written)]
    files = spark.createDataFrame(rows, f"file_id BIGINT, {key}, path STRING, written_at TIMESTAMP").selectExpr("*", "true AS committed", "1L AS n_params")
    params = spark.createDataFrame([(1, 7, 0)], key)
    options = spark.createDataFrame([(1, "m")], "run_id BIGINT, model_prefix STRING")
    assert all(r["path_ok"] for r in file_reconciliation(params, files, options).collect())


def test_strict_csv_fails_whatever_is_read(spark, tmp_path):
    (tmp_path / "part-0.csv").write_text("a,1\nb\n")
    rows = read_csv_strict(spark, str(tmp_path), "name STRING, m INT")
    for query in (rows.select("name"), rows.groupBy().sum("m")):
        with pytest.raises(Exception, match="MALFORMED|FAILFAST|Malformed"):
            query.collect()

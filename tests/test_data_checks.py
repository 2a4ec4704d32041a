"""Checks of training data and uploads on small made-up rows, against hand-worked results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetlife import config
from fleetlife.operators import data_checks
from fleetlife.sources import stores


def _telemetry(spark, lives):
    """Made-up engines: s_2 rises with every cycle, s_1 is constant, s_3 is missing."""
    rows = [("FD001", split, unit, cycle) for split, unit, life in lives for cycle in range(1, life + 1)]
    df = spark.createDataFrame(rows, "dataset string, split string, unit_id long, time_cycles int")
    values = {c: F.lit(1.0) for c in config.VALUE_COLUMNS} | {"s_2": F.col("time_cycles").cast("double"), "s_3": F.lit(None).cast("double"), "setting_1": F.lit(-2.5)}
    return df.withColumns(values)


def test_sensor_signals(spark):
    got = {r.sensor: r for r in data_checks.sensor_signals(_telemetry(spark, [("train", 1, 5)])).collect()}
    assert len(got) == 21 and {r.condition for r in got.values()} == {-3}
    assert (got["s_2"].n_values, got["s_2"].distinct_values, got["s_2"].min_value, got["s_2"].max_value) == (5, 5, 1.0, 5.0)
    assert got["s_2"].rul_correlation == pytest.approx(-1.0)
    assert got["s_1"].rul_correlation is None and got["s_1"].dropped and not got["s_2"].dropped
    assert (got["s_3"].n_values, got["s_3"].distinct_values, got["s_3"].min_value, got["s_3"].rul_correlation) == (0, 0, None, None)


def test_window_labels(spark):
    # Units of 31, 30 and 29 rows give 2, 1 and 0 windows; the last of the three windows validates.
    got = sorted(tuple(r) for r in data_checks.window_labels(_telemetry(spark, [("train", 1, 31), ("train", 2, 30), ("train", 3, 29), ("test", 1, 40)])).collect())
    assert got == [("FD001", 0, 2, 1, pytest.approx(2 / 3)), ("FD001", 1, 1, 0, pytest.approx(1 / 3))]


def test_readings_out_of_range(spark):
    rows = _telemetry(spark, [("test", 1, 4)]).withColumn("file_name", F.lit("a.csv"))
    requests = spark.createDataFrame([(1, "a.csv", "FD001"), (2, "a.csv", "FD002")], "request_id long, file_name string, model_dataset string")
    bounds = spark.createDataFrame([("FD001", "s_2", 2.0, 3.0), ("FD001", "s_4", 0.0, 0.5), ("FD002", "s_2", 1.0, 4.0)], "dataset string, feature string, data_min double, data_max double")
    got = sorted(tuple(r) for r in data_checks.readings_out_of_range(rows, requests, bounds).collect())
    assert got == [(1, "a.csv", "FD001", 4, 4, 1.0, ["s_2", "s_4"]), (2, "a.csv", "FD002", 4, 0, 0.0, [])]


def test_reports_get_a_folder_per_run(spark, tmp_path):
    rows = [("a", 0, 10, 9.5, "CRITICAL"), ("a", 1, 60, None, None), ("b", 0, 70, 71.0, "NORMAL")]
    df = spark.createDataFrame(rows, "run_id string, sample_index long, actual_rul int, predicted_rul double, status string")
    headers = dict(zip(["sample_index", "actual_rul", "predicted_rul", "status"], config.LABELS_HEADERS))
    stores.write_report(df, str(tmp_path / "labels"), headers, per="run_id")
    assert sorted(p.name for p in (tmp_path / "labels").glob("run_id=*")) == ["run_id=a", "run_id=b"]
    read = stores.read_labels_report(spark, str(tmp_path / "labels" / "run_id=a"))
    assert sorted(tuple(r) for r in read.collect()) == [(0, 10, 9.5, "CRITICAL"), (1, 60, None, None)]
    assert stores.read_labels_report(spark, str(tmp_path / "labels")).count() == 3

"""Telemetry jobs against DuckDB restatements over the landing tables."""

from __future__ import annotations

import pytest

from fleetlife.operators import features_sql as sql
from fleetlife.plans import jobs
from tests.compare import assert_same

UNIT = ["dataset", "split", "unit_id"]
ROW = UNIT + ["time_cycles"]

CASES = [
    ("ingest_engine_cycles", jobs.ingest_engine_cycles, sql.CURATED_TELEMETRY_SQL, ROW),
    ("unit_lifetimes", jobs.unit_lifetimes_job, sql.UNIT_LIFETIMES_SQL, UNIT),
    ("add_rul_labels", jobs.add_rul_labels, sql.RUL_LABELS_SQL, ROW),
    ("rolling_sensor_features", jobs.rolling_sensor_features, sql.ROLLING_FEATURES_SQL, ROW),
    ("fit_minmax_scaler", jobs.fit_minmax_scaler, sql.MINMAX_SCALER_SQL, ["dataset", "feature"]),
    ("prepare_features", jobs.prepare_features_job, sql.PREPARED_FEATURES_SQL, ROW),
    ("training_windows", jobs.training_windows_job, sql.TRAINING_WINDOWS_SQL, ["dataset", "unit_id", "end_cycle"]),
    ("last_windows", jobs.last_windows_job, sql.LAST_WINDOWS_SQL, ["dataset", "unit_id"]),
    ("validation_split", jobs.validation_split_job, sql.VALIDATION_SPLIT_SQL, ["dataset", "unit_id", "end_cycle"]),
    ("predict_rul_reference_model", jobs.predict_rul_reference_model, sql.REFERENCE_PREDICTIONS_SQL, ["dataset", "split", "unit_id", "end_cycle"]),
    ("score_test_units", jobs.score_test_units, sql.SCORED_TEST_UNITS_SQL, ["dataset", "sample_index"]),
    ("parse_rul_truth", jobs.parse_rul_truth, sql.TRUTH_SQL, ["dataset", "sample_index"]),
    ("unit_history", jobs.unit_history, sql.UNIT_HISTORY_SQL, ["position"]),
    ("telemetry_quality_report", jobs.telemetry_quality_report, sql.TELEMETRY_QUALITY_SQL, ["dataset", "split"]),
    ("drop_null_columns", jobs.drop_null_columns, sql.NULL_COLUMNS_SQL, ["dataset", "split", "column"]),
]


@pytest.mark.parametrize("name,job,statement,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, mid_dir, name, job, statement, keys):
    assert_same(job(spark, mid_dir), mid_dir, statement, keys, tol=1e-6)


@pytest.mark.parametrize("name,job,statement,keys", CASES[:6], ids=[c[0] for c in CASES[:6]])
def test_matches_duckdb_on_odd_rows(spark, name, job, statement, keys):
    from tests.conftest import data_dir

    odd = data_dir("odd")
    assert_same(job(spark, odd), odd, statement, keys, tol=1e-6)

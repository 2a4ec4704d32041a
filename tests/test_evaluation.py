"""Evaluation reports against DuckDB restatements, plus hand-worked edge cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetlife.operators import evaluation
from fleetlife.operators import evaluation_sql as sql
from fleetlife.plans import jobs
from tests.compare import assert_same

CASES = [
    ("regression_metrics", jobs.regression_metrics, sql.REGRESSION_METRICS_SQL, ["run_id"]),
    ("bias_analysis", jobs.bias_analysis, sql.BIAS_ANALYSIS_SQL, ["run_id"]),
    ("prediction_labels", jobs.prediction_labels, sql.PREDICTION_LABELS_SQL, ["run_id", "sample_index"]),
    ("status_distribution", jobs.status_distribution, sql.STATUS_DISTRIBUTION_SQL, ["run_id", "status"]),
    ("residual_histogram", jobs.residual_histogram, sql.RESIDUAL_HISTOGRAM_SQL, ["run_id", "bin"]),
    ("prediction_histogram", jobs.prediction_histogram, sql.PREDICTION_HISTOGRAM_SQL, ["run_id", "bin"]),
    ("residual_density", jobs.residual_density, sql.RESIDUAL_DENSITY_SQL, ["run_id", "point"]),
    ("status_box_stats", jobs.status_box_stats, sql.STATUS_BOX_STATS_SQL, ["run_id", "status"]),
    ("parity_series", jobs.parity_series, sql.PARITY_SERIES_SQL, ["run_id", "sample_index"]),
    ("residual_trend", jobs.residual_trend, sql.RESIDUAL_TREND_SQL, ["run_id", "position"]),
    ("evaluate_run", jobs.evaluate_run, sql.EVALUATE_RUN_SQL, ["run_id"]),
    ("run_leaderboard", jobs.run_leaderboard, sql.RUN_LEADERBOARD_SQL, ["run_id"]),
    ("units_in_status", jobs.units_in_status, sql.UNITS_IN_STATUS_SQL, ["sample_index"]),
]


@pytest.mark.parametrize("name,job,statement,keys", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, mid_dir, name, job, statement, keys):
    assert_same(job(spark, mid_dir), mid_dir, statement, keys)


@pytest.mark.parametrize("name,job,statement,keys", CASES[:6], ids=[c[0] for c in CASES[:6]])
def test_matches_duckdb_on_odd_rows(spark, name, job, statement, keys):
    from tests.conftest import data_dir

    odd = data_dir("odd")
    assert_same(job(spark, odd), odd, statement, keys)


def _pred(spark, rows):
    # Made-up predictions for hand-worked cases: (sample_index, actual, predicted).
    data = [("r", "FD001", i, a, p) for i, a, p in rows]
    return spark.createDataFrame(data, "run_id string, dataset string, sample_index long, actual_rul int, predicted_rul double")


def test_metrics_r2_is_not_squared_correlation(spark):
    m = evaluation.regression_metrics(_pred(spark, [(0, 1, 11.0), (1, 2, 12.0), (2, 3, 13.0)])).first()
    assert m.rmse == pytest.approx(10) and m.mae == pytest.approx(10) and m.r2 == pytest.approx(-149)


def test_bias_ties_and_strict_strength(spark):
    zero = evaluation.bias_analysis(_pred(spark, [(0, 5, 5.0), (1, 7, 7.0)])).first()
    assert (zero.bias_type, zero.bias_strength) == ("Overestimation", "High")
    spread = evaluation.bias_analysis(_pred(spark, [(0, 0, 1.0), (1, 3, 0.0)])).first()
    assert spread.mean_residual == pytest.approx(1) and spread.std_residual == pytest.approx(2)
    assert (spread.bias_type, spread.bias_strength) == ("Underestimation", "High")


def test_status_thresholds_and_rounding(spark):
    rows = [(0, 1, 20.0), (1, 1, 20.004), (2, 1, 50.0), (3, 1, 50.004), (4, 1, None), (5, 1, 0.125), (6, 1, 1.015)]
    got = {r.sample_index: r for r in evaluation.prediction_labels(_pred(spark, rows)).collect()}
    assert [got[i].status for i in range(5)] == ["CRITICAL", "WARNING", "WARNING", "NORMAL", None]
    assert got[1].predicted_rul_2dp == pytest.approx(20.0)
    assert got[5].predicted_rul_2dp == pytest.approx(0.12) and got[6].predicted_rul_2dp == pytest.approx(1.01)


def test_histogram_last_bin_holds_maximum(spark):
    h = evaluation.histogram(_pred(spark, [(0, 0, 0.0), (1, 0, 5.0), (2, 0, 10.0)]), "predicted_rul", 2).orderBy("bin").collect()
    assert [r["count"] for r in h] == [1, 2]


def test_box_quartiles_interpolate(spark):
    b = evaluation.status_box_stats(_pred(spark, [(i, 0, float(v)) for i, v in enumerate([1, 2, 3, 4])])).first()
    assert (b.q1, b.median, b.q3) == (pytest.approx(1.75), pytest.approx(2.5), pytest.approx(3.25))


def test_copies_count_once(spark):
    p = _pred(spark, [(0, 10, 12.0), (0, 10, 12.0), (1, 20, 18.0)])
    assert evaluation.regression_metrics(p).first().n == 2


def test_approx_quantiles_rank_error(spark, mid_dir):
    pred = jobs.predictions(spark, mid_dir)
    approx = evaluation.approx_residual_quantiles(pred).collect()
    res = {}
    for r in evaluation.scored(pred).select("run_id", "residual").collect():
        res.setdefault(r.run_id, []).append(r.residual)
    for row in approx:
        values = sorted(res[row.run_id])
        n = len(values)
        assert row.n == n
        lo = sum(v < row.value for v in values)
        hi = sum(v <= row.value for v in values)
        target = row.p * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1

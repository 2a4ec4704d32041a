"""Physical plans: feature and report jobs stay on the JVM and never funnel rows into one partition."""

from __future__ import annotations

import pytest

from fleetlife.plans import jobs

JVM_ONLY = [
    jobs.ingest_engine_cycles,
    jobs.telemetry_quality_report,
    jobs.rolling_sensor_features,
    jobs.prepare_features_job,
    jobs.training_windows_job,
    jobs.last_windows_job,
    jobs.validation_split_job,
    jobs.predict_rul_reference_model,
    jobs.score_test_units,
    jobs.parse_rul_truth,
    jobs.validate_uploads,
    jobs.evaluate_run,
    jobs.residual_density,
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_and_no_single_partition(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "SinglePartition" not in plan


def test_rolling_windows_are_partitioned_by_unit_keys(spark, small_dir):
    plan = _plan(jobs.rolling_sensor_features(spark, small_dir))
    specs = [line.split("windowspecdefinition(", 1)[1] for line in plan.splitlines() if "windowspecdefinition(" in line]
    assert specs
    assert all(spec.startswith("dataset") for spec in specs)


def test_offsets_join_does_not_broadcast_telemetry(spark, small_dir):
    plan = _plan(jobs.rolling_sensor_features(spark, small_dir))
    assert "SortMergeJoin" in plan


@pytest.mark.parametrize("job", [jobs.rolling_sensor_features, jobs.last_windows_job], ids=["rolling", "last_windows"])
def test_landing_telemetry_is_read_before_the_plan_only(spark, small_dir, job):
    """The curated rows are written once; the plan itself reads that copy, not the deliveries."""
    files = job(spark, small_dir).inputFiles()
    assert files and all("engine_cycles" not in f for f in files)

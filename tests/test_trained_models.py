"""Linear models from additive sums, stored models and replayed failures."""

from __future__ import annotations

import numpy as np
import pytest

from fleetlife import config
from fleetlife.plans import jobs
from fleetlife.sources.stores import ModelStore

N = len(config.FEATURES)


def made_up_windows(spark, datasets=("A", "B"), rows=240):
    """Windows of two rows whose label follows the newer row; some values are missing."""
    rng, out = np.random.default_rng(3), []
    for d, dataset in enumerate(datasets):
        for i in range(rows):
            w = rng.uniform(0, 1, (2, N))
            label = int(60 + 40 * w[1, d] - 30 * w[1, 5])
            window = [[None if v > 0.995 else float(v) for v in row] for row in w]
            out.append((dataset, i % 4, i, window, label))
    return spark.createDataFrame(out, "dataset string, fold int, unit_id long, window array<array<double>>, rul int").repartition(5)


def test_uploads_are_scored_by_the_model_of_their_request(spark, small_dir):
    store = jobs.trained_models(spark, small_dir, "linear")
    scored = jobs.score_fleet_trained_model(spark, small_dir, "linear", store).collect()
    reference = {(r.request_id, r.unit_id): (r.file_name, r.model_dataset) for r in jobs.score_fleet(spark, small_dir).collect()}
    assert {(r.request_id, r.unit_id): (r.file_name, r.model_dataset) for r in scored} == reference
    by_file = {}
    for r in scored:
        assert r.predicted_rul >= 0 and r.status == ("CRITICAL" if r.predicted_rul <= 20 else "WARNING" if r.predicted_rul <= 50 else "NORMAL")
        assert by_file.setdefault((r.file_name, r.model_dataset, r.unit_id), r.predicted_rul) == r.predicted_rul

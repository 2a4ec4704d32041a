"""The scaler-only and tail-only feature paths equal the full feature preparation."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetlife import config
from fleetlife.operators.features import fit_scaler, prepare_features, tail_features
from fleetlife.plans import jobs


def _rows(df, cols):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.select(*cols).collect())


def test_scaler_alone_equals_full_preparation(spark, small_dir):
    tele = jobs.telemetry(spark, small_dir)
    cols = ["dataset", "feature", "feature_index", "data_min", "data_max"]
    assert _rows(fit_scaler(tele), cols) == _rows(prepare_features(tele)[1], cols)


def test_test_tails_equal_full_preparation(spark, small_dir):
    tele = jobs.telemetry(spark, small_dir)
    full, scaler = prepare_features(tele)
    tail = config.WINDOW_LENGTH
    want = full.where((F.col("split") == "test") & (F.col("pos") > F.col("n_rows") - tail))
    cols = list(config.ROW_KEYS) + list(config.FEATURES) + ["pos", "n_rows"]
    got = tail_features(tele, scaler, tail=tail)
    assert _rows(got, cols) == _rows(want, cols)
    assert got.where(F.col("rul").isNotNull()).count() == 0


def test_long_engine_with_tiny_chunks_equals_default(spark, small_dir):
    from fleetlife.operators.features import add_rolling
    from fleetlife.operators.sequence import with_positions

    tele = jobs.telemetry(spark, small_dir).where((F.col("dataset") == "FD004") & (F.col("split") == "train"))
    base = tele.select(*config.ROW_KEYS, *config.KEPT_SENSORS)
    cols = list(config.ROW_KEYS) + list(config.rolling_columns())
    tiny = add_rolling(with_positions(base, bucket_cycles=16), chunk_rows=32)
    default = add_rolling(with_positions(base))
    assert tiny.where(F.col("pos") > 64).count() > 0
    assert _rows(tiny, cols) == _rows(default, cols)


def test_scaled_train_values_lie_in_unit_interval(spark, small_dir):
    feats, _ = prepare_features(jobs.telemetry(spark, small_dir))
    train = feats.where(F.col("split") == "train")
    bounds = train.agg(*[F.min(f).alias(f"lo_{i}") for i, f in enumerate(config.FEATURES)], *[F.max(f).alias(f"hi_{i}") for i, f in enumerate(config.FEATURES)]).first()
    for i in range(len(config.FEATURES)):
        assert bounds[f"lo_{i}"] >= -1e-12 and bounds[f"hi_{i}"] <= 1 + 1e-12


def test_last_window_of_a_long_unit_equals_its_last_training_window(spark, small_dir):
    from fleetlife.operators.windows import last_windows, training_windows

    feats, _ = prepare_features(jobs.telemetry(spark, small_dir))
    last = {(r.dataset, r.unit_id): (r.end_cycle, r.window) for r in last_windows(feats, split="train").collect()}
    ends = {k: v[0] for k, v in last.items()}
    train = training_windows(feats).collect()
    matched = 0
    for r in train:
        key = (r.dataset, r.unit_id)
        if ends.get(key) == r.end_cycle:
            assert r.window == last[key][1]
            matched += 1
    assert matched == len(last)


def test_approx_units_within_five_percent(spark, mid_dir):
    from fleetlife.operators.profiles import approx_units_per_dataset
    from fleetlife.sources import tables

    deliveries = tables.load(spark, mid_dir, tables.ENGINE_CYCLES)
    exact = {(r.dataset, r.split): (r.rows, r.units) for r in deliveries.groupBy("dataset", "split").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("unit_id").alias("units")).collect()}
    for r in approx_units_per_dataset(deliveries).collect():
        rows, units = exact[(r.dataset, r.split)]
        assert r.rows == rows and abs(r.approx_units - units) <= 0.05 * units

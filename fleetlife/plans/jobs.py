"""Jobs over a folder of landing tables, one per report or table the team runs.

Each job takes a SparkSession and the folder holding the landing tables, reads
what it needs, runs the operators and returns a DataFrame with the documented
columns. Jobs that also write (curated tables, exports, stores) put their
files in a fresh folder under the shared folder of the session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife import config
from fleetlife.models.reference import predict_reference
from fleetlife.operators import data_checks, evaluation, profiles
from fleetlife.operators.features import add_rul, fit_minmax, fit_scaler, prepare_features, rolling_features, tail_features, unit_lifetimes
from fleetlife.operators.sequence import CHUNK, with_cycle_chunks
from fleetlife.operators.windows import attach_truth, last_windows, training_windows, truth_alignment, validation_split, window_ends
from fleetlife.plans import scoring
from fleetlife.session import new_work_dir
from fleetlife.sources import stores, tables, text, uploads
from fleetlife.sources.telemetry import append_batch, curate, read_curated

TYPED_DATASETS = config.MODEL_DATASETS


# ---------------------------------------------------------------- inputs


def telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated telemetry of the typed datasets: one row per unit cycle."""
    return curate(tables.load(spark, tables_dir, tables.ENGINE_CYCLES))


def model_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated columns that features are made of, written once for jobs that read them several times."""
    used = telemetry(spark, tables_dir).select(*config.ROW_KEYS, *config.SETTINGS, *config.KEPT_SENSORS)
    return stores.write_and_read(used, new_work_dir(spark, "model_telemetry"))


def chunked_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated telemetry that `prepare_features` takes without another shuffle, for jobs that read it once."""
    return curate(tables.load(spark, tables_dir, tables.ENGINE_CYCLES), by_chunk=True)


def text_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Telemetry of the archived text datasets, parsed from their lines."""
    rows, _ = text.parse_cycle_text(tables.load(spark, tables_dir, tables.CYCLE_TEXT_LINES))
    return rows.drop("file_name", "line_no")


def truth(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, _ = text.parse_rul_truth(tables.load(spark, tables_dir, tables.RUL_TRUTH_LINES))
    return t


def predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, tables.RUL_PREDICTIONS)


def upload_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, tables.UPLOAD_LINES)


def upload_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, tables.UPLOAD_REQUESTS)


def _features(spark, tables_dir, split=None, **kw):
    tele = chunked_telemetry(spark, tables_dir)
    return prepare_features(tele if split is None else tele.where(F.col("split") == split), **kw)


def _scaler(spark, tables_dir):
    return fit_scaler(chunked_telemetry(spark, tables_dir))


# ---------------------------------------------------------------- ingestion and parsing


def ingest_engine_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append all deliveries to a new curated table and return that table."""
    path = new_work_dir(spark, "curated_telemetry")
    append_batch(tables.load(spark, tables_dir, tables.ENGINE_CYCLES), path)
    return read_curated(spark, path)


def telemetry_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.telemetry_quality_report(tables.load(spark, tables_dir, tables.ENGINE_CYCLES))


def parse_cycle_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the archived cycle text; write parsed rows per dataset and split and the quarantine."""
    rows, quarantine = text.parse_cycle_text(tables.load(spark, tables_dir, tables.CYCLE_TEXT_LINES))
    out = new_work_dir(spark, "parsed_cycle_text")
    rows.write.mode("overwrite").partitionBy("dataset", "split").parquet(f"{out}/telemetry")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/telemetry").select(*config.ROW_KEYS, *config.VALUE_COLUMNS, "file_name", "line_no")


def convert_cycle_text_to_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    from fleetlife.sources.convert import cycle_text_to_csv

    rows, _ = text.parse_cycle_text(tables.load(spark, tables_dir, tables.CYCLE_TEXT_LINES))
    return cycle_text_to_csv(spark, rows, new_work_dir(spark, "cycle_text_csv"))


def parse_rul_truth(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, quarantine = text.parse_rul_truth(tables.load(spark, tables_dir, tables.RUL_TRUTH_LINES))
    quarantine.write.mode("overwrite").parquet(f"{new_work_dir(spark, 'truth_quarantine')}")
    return t


def convert_truth_to_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    from fleetlife.sources.convert import truth_to_csv

    return truth_to_csv(spark, tables.load(spark, tables_dir, tables.RUL_TRUTH_LINES), new_work_dir(spark, "truth_csv"))


def load_upload_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.load_upload_csv(upload_lines(spark, tables_dir))


def validate_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.validate_uploads(upload_lines(spark, tables_dir))


def upload_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.upload_preview(upload_lines(spark, tables_dir))


def resolve_upload_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.resolve_upload_requests(upload_requests(spark, tables_dir), upload_lines(spark, tables_dir))


# ---------------------------------------------------------------- profiles


def unit_lifetimes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unit_lifetimes(telemetry(spark, tables_dir))


def fleet_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    cols = list(config.ROW_KEYS)
    both = telemetry(spark, tables_dir).select(*cols).unionByName(text_telemetry(spark, tables_dir).select(*cols))
    return profiles.fleet_summary(both, tables.load(spark, tables_dir, tables.FLEET_DATASETS))


def drop_null_columns(spark: SparkSession, tables_dir: str, how: str = "any") -> DataFrame:
    return profiles.drop_null_columns(tables.load(spark, tables_dir, tables.ENGINE_CYCLES), how)


def approx_units_per_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.approx_units_per_dataset(tables.load(spark, tables_dir, tables.ENGINE_CYCLES))


def unit_history(spark: SparkSession, tables_dir: str, dataset: str = "FD004", split: str = "train", unit_id: int = 1) -> DataFrame:
    """One unit's history; by default the long test-bench engine (FD004, train, 1)."""
    return profiles.unit_history(telemetry(spark, tables_dir), dataset, split, unit_id)


def sensor_signal_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which sensors are constant and which follow wear, per dataset and operating condition."""
    cols = [*config.ROW_KEYS, *config.VALUE_COLUMNS]
    both = telemetry(spark, tables_dir).select(*cols).unionByName(text_telemetry(spark, tables_dir).select(*cols))
    return data_checks.sensor_signals(both.where(F.col("split") == "train"))


def window_label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many training windows carry each remaining life, to check the balance the models see."""
    return data_checks.window_labels(telemetry(spark, tables_dir))


def upload_range_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which requested uploads hold readings that the requested dataset's model never saw in training."""
    resolution, rows = scoring.upload_inputs(upload_lines(spark, tables_dir), upload_requests(spark, tables_dir))
    bounds = fit_minmax(telemetry(spark, tables_dir), data_checks.READINGS)
    return data_checks.readings_out_of_range(rows, resolution.where(F.col("outcome") == "ok"), bounds)


def sensor_health_trend(spark: SparkSession, tables_dir: str, rows: int = config.WINDOW_LENGTH) -> DataFrame:
    """How each kept sensor of each unit moved over its last rows, to show which one drives a low predicted life."""
    tele = model_telemetry(spark, tables_dir)
    scaler = stores.write_and_read(fit_scaler(tele), new_work_dir(spark, "trend_scaler"))
    tails = [tail_features(tele, scaler, tail=rows, split=split) for split in ("train", "test")]
    return profiles.sensor_trends(tails[0].unionByName(tails[1]))


# ---------------------------------------------------------------- features and windows


def add_rul_labels(spark: SparkSession, tables_dir: str, cap: int = config.RUL_CAP) -> DataFrame:
    train = telemetry(spark, tables_dir).where(F.col("split") == "train").select(*config.ROW_KEYS)
    return add_rul(train, cap=cap).select(*config.ROW_KEYS, "rul")


def rolling_sensor_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = model_telemetry(spark, tables_dir).select(*config.ROW_KEYS, *config.KEPT_SENSORS)
    return rolling_features(base).select(*config.ROW_KEYS, *config.rolling_columns())


def fit_minmax_scaler(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scaler(spark, tables_dir)


def prepare_features_job(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> DataFrame:
    """Scaled features of every row; also written as train and test feature tables."""
    feats, _ = _features(spark, tables_dir, materialize=False)
    out = feats.select(*config.ROW_KEYS, "rul", *config.FEATURES)
    path = new_work_dir(spark, "features")
    stores.write_features(out, path, fmt)
    return spark.read.parquet(path).select(*config.ROW_KEYS, "rul", *config.FEATURES) if fmt == "parquet" else out


def training_windows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    feats, _ = _features(spark, tables_dir, split="train", materialize=False, context=config.WINDOW_LENGTH - 1)
    return training_windows(feats).select("dataset", "unit_id", "end_cycle", "window", "rul")


def last_windows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tele = model_telemetry(spark, tables_dir)
    feats = tail_features(tele, fit_scaler(tele), tail=config.WINDOW_LENGTH)
    return last_windows(feats).select("dataset", "unit_id", "end_cycle", "n_real", "window")


def _all_test_units(spark, tables_dir):
    typed = telemetry(spark, tables_dir).where(F.col("split") == "test").select("dataset", "unit_id")
    archived = text_telemetry(spark, tables_dir).where(F.col("split") == "test").select("dataset", "unit_id")
    return typed.unionByName(archived).distinct()


def attach_truth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truth paired to test units; misaligned datasets are written to a report."""
    units, t = _all_test_units(spark, tables_dir), truth(spark, tables_dir)
    truth_alignment(units, t).where("test_units != truth_lines").write.mode("overwrite").parquet(new_work_dir(spark, "truth_mismatch"))
    return attach_truth(units, t)


def truth_alignment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return truth_alignment(_all_test_units(spark, tables_dir), truth(spark, tables_dir))


def validation_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    feats, _ = _features(spark, tables_dir)
    return validation_split(window_ends(feats))


def _scoring_windows(spark, tables_dir):
    """Train windows (labelled) and last test windows (labelled with capped truth)."""
    feats, scaler = _features(spark, tables_dir)
    train = training_windows(feats)
    test = last_windows(feats)
    paired = attach_truth(test.select("dataset", "unit_id"), truth(spark, tables_dir))
    test = test.join(paired.select("dataset", "unit_id", F.col("actual_rul").alias("rul")), ["dataset", "unit_id"])
    cols = ["dataset", "split", "unit_id", "end_cycle", "window", "rul"]
    return train.select(*cols), test.select(*cols), scaler


def window_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write train and test windows per dataset and split, and read them back."""
    train, test, _ = _scoring_windows(spark, tables_dir)
    path = new_work_dir(spark, "windows")
    stores.write_windows(train, test, path)
    return stores.read_windows(spark, path)


def predict_rul_reference_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    feats, _ = _features(spark, tables_dir)
    windows = training_windows(feats).select("dataset", "split", "unit_id", "end_cycle", "window").unionByName(
        last_windows(feats).select("dataset", "split", "unit_id", "end_cycle", "window")
    )
    return predict_reference(windows).select("dataset", "split", "unit_id", "end_cycle", "predicted_rul")


def score_test_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each typed test unit's last window and label it; the labels report is exported."""
    tele = model_telemetry(spark, tables_dir)
    feats = tail_features(tele, fit_scaler(tele), tail=config.WINDOW_LENGTH)
    path = new_work_dir(spark, "scored_test_units")
    out = stores.write_and_read(scoring.score_units(feats, truth(spark, tables_dir)), f"{path}/scored")
    headers = dict(zip(["sample_index", "actual_rul", "predicted_rul", "status"], config.LABELS_HEADERS))
    stores.write_report(out, f"{path}/labels_report", headers, per="dataset")
    return out


def score_test_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As `score_test_units`, for the archived text datasets with their own bounds."""
    tele = text_telemetry(spark, tables_dir)
    feats = tail_features(tele, fit_scaler(tele), tail=config.WINDOW_LENGTH)
    return scoring.score_units(feats, truth(spark, tables_dir))


def transform_upload_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    scaler = _scaler(spark, tables_dir)
    feats = scoring.upload_features(upload_lines(spark, tables_dir), upload_requests(spark, tables_dir), scaler)
    return feats.select("request_id", "model_dataset", "unit_id", "time_cycles", *config.FEATURES)


def score_fleet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each runnable request; error records and the fleet status table are written."""
    scaler = _scaler(spark, tables_dir)
    scored, errors = scoring.score_fleet(upload_lines(spark, tables_dir), upload_requests(spark, tables_dir), scaler)
    path = new_work_dir(spark, "fleet_status")
    scored = stores.write_and_read(scored, f"{path}/scored")
    errors.write.mode("overwrite").parquet(f"{path}/errors")
    stores.write_report(scored, f"{path}/status", dict(zip(["unit_id", "predicted_rul", "status"], config.FLEET_STATUS_HEADERS)), per="request_id")
    return scored


def upload_fleet_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    scaler = _scaler(spark, tables_dir)
    scored, _ = scoring.score_fleet(upload_lines(spark, tables_dir), upload_requests(spark, tables_dir), scaler)
    return scoring.upload_fleet_summary(stores.write_and_read(scored, new_work_dir(spark, "scored_uploads")))


# ---------------------------------------------------------------- evaluation of stored runs


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = evaluation.regression_metrics(predictions(spark, tables_dir))
    stores.write_report(out, new_work_dir(spark, "metrics_report"), dict(zip(["dataset", "rmse", "mae", "r2"], config.METRICS_HEADERS)), per="run_id")
    return out


def bias_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = evaluation.bias_analysis(predictions(spark, tables_dir))
    cols = ["mean_residual", "std_residual", "bias_type", "bias_strength"]
    stores.write_report(out, new_work_dir(spark, "bias_report"), dict(zip(cols, config.BIAS_HEADERS)), per="run_id")
    return out


def prediction_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.prediction_labels(predictions(spark, tables_dir))


def status_distribution(spark: SparkSession, tables_dir: str, limit: int | None = None) -> DataFrame:
    return evaluation.status_distribution(predictions(spark, tables_dir), limit)


def residual_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.residual_histogram(predictions(spark, tables_dir))


def prediction_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.prediction_histogram(predictions(spark, tables_dir))


def residual_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.residual_density(predictions(spark, tables_dir))


def status_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.status_box_stats(predictions(spark, tables_dir))


def parity_series(spark: SparkSession, tables_dir: str, limit: int | None = None) -> DataFrame:
    return evaluation.parity_series(predictions(spark, tables_dir), limit)


def residual_trend(spark: SparkSession, tables_dir: str, n: int = 100, offset: int = 0) -> DataFrame:
    return evaluation.residual_trend(predictions(spark, tables_dir), n, offset)


def evaluate_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-run summary. Metrics, labels and bias reports get a folder per run."""
    from fleetlife.plans.model_reports import summarize_runs

    return summarize_runs(predictions(spark, tables_dir), new_work_dir(spark, "run_reports"))


def run_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.run_leaderboard(evaluation.regression_metrics(predictions(spark, tables_dir)))


def units_in_status(spark: SparkSession, tables_dir: str, run_id: str | None = None, status: str = "CRITICAL") -> DataFrame:
    """Samples of one run in one status; by default the first run by name, CRITICAL."""
    pred = predictions(spark, tables_dir)
    if run_id is None:
        run_id = pred.agg(F.min("run_id")).first()[0]
    return evaluation.units_in_status(pred, run_id, status)


def approx_residual_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.approx_residual_quantiles(predictions(spark, tables_dir))


# ---------------------------------------------------------------- streams


def ingest_engine_cycles_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the delivered readings into a new curated table and return it."""
    from fleetlife.streaming.ingest import ingest_stream

    work = new_work_dir(spark, "curated_telemetry_stream")
    return ingest_stream(spark, tables.stream_path(spark, tables_dir, tables.ENGINE_CYCLES), f"{work}/table", f"{work}/checkpoint")


def fleet_status_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream all delivered readings and return the status of every running engine."""
    from fleetlife.streaming.fleet_status import stream_fleet_status

    source = tables.stream_path(spark, tables_dir, tables.ENGINE_CYCLES)
    return stream_fleet_status(spark, source, _scaler(spark, tables_dir), new_work_dir(spark, "fleet_status"))


def score_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the upload lines through the arrival scorer with the typed datasets' scalers."""
    from fleetlife.streaming.arrivals import score_arrivals as run

    scaler = _scaler(spark, tables_dir)
    work = new_work_dir(spark, "arrivals")
    return run(spark, tables.stream_path(spark, tables_dir, tables.UPLOAD_LINES), scaler, f"{work}/out", f"{work}/checkpoint")


# ---------------------------------------------------------------- models


def fit_linear_rul_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit a linear model per dataset, with the parameters that suit held-out windows best."""
    from fleetlife.plans.linear_models import fit_linear_models

    return fit_linear_models(chunked_telemetry(spark, tables_dir), truth(spark, tables_dir))[0]


def select_model_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each parameter setting of the linear model does on held-out windows, and on test units if it is chosen."""
    from fleetlife.plans.linear_models import fit_linear_models

    results, candidates, _ = fit_linear_models(chunked_telemetry(spark, tables_dir), truth(spark, tables_dir))
    tested = candidates.join(F.broadcast(results.select("dataset", "test_rmse")), "dataset", "left")
    return tested.select(
        "dataset", "candidate", F.lit("linear").alias("model_kind"), "n_validation", "val_rmse", "baseline_rmse", "chosen", F.when(F.col("chosen"), F.col("test_rmse")).alias("test_rmse")
    )


def backtest_failure_warnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long before each failure a model that never saw the engine would have warned."""
    from fleetlife.plans.linear_models import backtest_warnings

    return backtest_warnings(chunked_telemetry(spark, tables_dir))


def fit_gbt_rul_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    from fleetlife.plans.training import fit_tree_models

    return fit_tree_models(spark, chunked_telemetry(spark, tables_dir), truth(spark, tables_dir))[0]


def run_all_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalogue dataset end to end: typed ones from the curated telemetry, archived ones from text."""
    from fleetlife.plans import model_reports

    cols = [*config.ROW_KEYS, *config.VALUE_COLUMNS, CHUNK]
    archived = with_cycle_chunks(text_telemetry(spark, tables_dir)).repartition(*config.UNIT_KEYS, CHUNK)
    both = chunked_telemetry(spark, tables_dir).select(*cols).unionByName(archived.select(*cols))
    catalogue = tables.load(spark, tables_dir, tables.FLEET_DATASETS)
    # The catalogue is a handful of rows, one per dataset.
    datasets = [r.dataset for r in catalogue.select("dataset").orderBy("dataset").collect()]
    return model_reports.run_all_datasets(both, truth(spark, tables_dir), datasets, new_work_dir(spark, "all_datasets"))


def model_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save every typed dataset's linear model with its scaler and feature order, and read the scaler back.

    Loading a dataset without a stored model raises `MissingModelError`.
    """
    store = trained_models(spark, tables_dir, "linear")
    for dataset in TYPED_DATASETS:
        store.load(dataset)
    return store.scaler(TYPED_DATASETS)


def trained_models(spark: SparkSession, tables_dir: str, kind: str) -> stores.ModelStore:
    """Train and store the models of one kind (linear, gbt or lstm) for all typed datasets."""
    from fleetlife.plans import linear_models, training

    inputs = chunked_telemetry(spark, tables_dir), truth(spark, tables_dir)
    if kind == "linear":
        return linear_models.fit_linear_models(*inputs)[2]
    if kind == "gbt":
        return training.fit_tree_models(spark, *inputs)[1]
    if kind == "lstm":
        return training.fit_lstm_models(spark, *inputs)[2]
    raise ValueError(f"unknown kind of model {kind!r}")


def score_fleet_trained_model(spark: SparkSession, tables_dir: str, model_kind: str = "lstm", store: stores.ModelStore | None = None) -> DataFrame:
    """Score each runnable upload request with the stored model of its dataset; models are trained first unless a store is given.

    Error records and the fleet status table are written as by `score_fleet`. A
    requested dataset without a model raises `MissingModelError`.
    """
    from fleetlife.models.stored import predict_stored

    store = store or trained_models(spark, tables_dir, model_kind)
    lines, requests = upload_lines(spark, tables_dir), upload_requests(spark, tables_dir)
    inputs = scoring.upload_inputs(lines, requests)
    # At most one row per known dataset.
    wanted = [r.model_dataset for r in inputs[0].where("outcome = 'ok'").select("model_dataset").distinct().collect()]
    predict = lambda windows: predict_stored(windows, store, wanted, dataset="model_dataset")
    scored, errors = scoring.score_fleet(lines, requests, store.scaler(), predict, inputs=inputs)
    path = new_work_dir(spark, "trained_fleet_status")
    scored = scored.withColumn("model_kind", F.lit(model_kind))
    scored = stores.write_and_read(scored.select("request_id", "file_name", "model_dataset", "unit_id", "model_kind", "predicted_rul", "predicted_rul_2dp", "status"), f"{path}/scored")
    errors.write.mode("overwrite").parquet(f"{path}/errors")
    stores.write_report(scored, f"{path}/status", dict(zip(["unit_id", "predicted_rul", "status"], config.FLEET_STATUS_HEADERS)), per="request_id")
    return scored


# Epoch limit of network training; early stopping (15 epochs without a lower
# validation loss) usually ends it sooner.
NETWORK_MAX_EPOCHS = 100


def _lstm_config(max_epochs: int):
    from fleetlife.models.lstm_spark import TrainConfig

    return TrainConfig(max_epochs=max_epochs)


def fit_lstm_rul_model(spark: SparkSession, tables_dir: str, max_epochs: int = NETWORK_MAX_EPOCHS) -> DataFrame:
    from fleetlife.plans.training import fit_lstm_models

    results, *_ = fit_lstm_models(spark, chunked_telemetry(spark, tables_dir), truth(spark, tables_dir), cfg=_lstm_config(max_epochs))
    return results.select("dataset", "n_train", "n_validation", "baseline_rmse", "val_rmse", "test_rmse", "n_parameters", "epochs_run")


def evaluate_trained_models(spark: SparkSession, tables_dir: str, max_epochs: int = NETWORK_MAX_EPOCHS) -> DataFrame:
    """Train a linear model, boosted trees and a network per dataset, and rank them with the stored runs."""
    from fleetlife.plans import model_reports

    return model_reports.evaluate_trained_models(
        chunked_telemetry(spark, tables_dir), truth(spark, tables_dir), predictions(spark, tables_dir), new_work_dir(spark, "trained_models"), network=_lstm_config(max_epochs)
    )


def training_history(spark: SparkSession, tables_dir: str, max_epochs: int = NETWORK_MAX_EPOCHS) -> DataFrame:
    from fleetlife.plans.training import fit_lstm_models

    _, history, *_ = fit_lstm_models(spark, chunked_telemetry(spark, tables_dir), truth(spark, tables_dir), cfg=_lstm_config(max_epochs))
    return history


def resume_network_training(spark: SparkSession, tables_dir: str, max_epochs: int = NETWORK_MAX_EPOCHS) -> DataFrame:
    """Training history of all networks across a stop, after which training goes on from its saved state."""
    from fleetlife.plans.training import resume_lstm_training

    history, _ = resume_lstm_training(spark, chunked_telemetry(spark, tables_dir), truth(spark, tables_dir), cfg=_lstm_config(max_epochs))
    return history.select("dataset", "epoch", "session", "loss", "mae", "val_loss", "val_mae", "learning_rate")


def predict_rul_stored_model(spark: SparkSession, tables_dir: str, max_epochs: int = NETWORK_MAX_EPOCHS) -> DataFrame:
    """Train and store a network per dataset, load it back from the store and score every window."""
    from fleetlife.models.stored import predict_stored
    from fleetlife.plans.training import fit_lstm_models

    _, _, store, windows = fit_lstm_models(spark, chunked_telemetry(spark, tables_dir), truth(spark, tables_dir), cfg=_lstm_config(max_epochs))
    return predict_stored(windows, store, TYPED_DATASETS).select("dataset", "split", "unit_id", "end_cycle", "predicted_rul")

"""Labels and model features of per-cycle telemetry.

The chain is: label each train row with its remaining life (capped), drop the
sensors that carry no wear signal, add trailing rolling mean and sample std of
each kept sensor, fit per-dataset min-max bounds on train rows only, and scale
train and test rows with those bounds. Step order matters: rolling runs on raw
values and scaling comes after, exactly as the model expects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife import config
from fleetlife.functions import clip
from fleetlife.operators.sequence import CHUNK, CHUNK_ROWS, CONTEXT, POS, chunk_window, in_cycle_chunks, with_cycle_chunks, with_lookback, with_positions
from fleetlife.session import new_work_dir
from fleetlife.sources.stores import write_and_read

LAST_CYCLE = "last_cycle"


def drop_sensors(df: DataFrame, sensors=config.DROPPED_SENSORS) -> DataFrame:
    """Drop the sensors that carry no wear signal (the same list for all datasets)."""
    return df.drop(*sensors)


def select_features(df: DataFrame, label: str = "rul", keys=config.ROW_KEYS) -> list[str]:
    """Feature columns of a table: every column but keys and label, sensors by the `s_` prefix."""
    return [c for c in df.columns if c not in set(keys) | {label} and (c.startswith("s_") or c.startswith("setting_"))]


def unit_lifetimes(telemetry: DataFrame, unit_keys=config.UNIT_KEYS) -> DataFrame:
    """First and last cycle and row count per unit; the last train cycle is its failure.

    A plain grouped aggregate: partial aggregation before the shuffle keeps a
    long unit from landing whole in one task.
    """
    return telemetry.groupBy(*unit_keys).agg(
        F.min(config.ORDER_COL).alias("first_cycle"),
        F.max(config.ORDER_COL).alias("last_cycle"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def rul_label(last_cycle="last_cycle", cycle=config.ORDER_COL, cap: int | None = config.RUL_CAP):
    """Remaining life of a row: last cycle minus its cycle, capped at `cap`."""
    life = (F.col(last_cycle) - F.col(cycle)).cast("int")
    return clip(life, upper=cap) if cap is not None else life


def add_rul(train: DataFrame, cap: int | None = config.RUL_CAP, unit_keys=config.UNIT_KEYS) -> DataFrame:
    """Label every row with `rul = min(last_cycle - time_cycles, cap)`; a unit's last row is 0.

    The unit's last cycle comes from a grouped aggregate joined back on the unit
    keys; adaptive execution splits the partition of a very long unit.
    """
    last = train.groupBy(*unit_keys).agg(F.max(config.ORDER_COL).alias("_last"))
    return train.join(last, list(unit_keys)).withColumn("rul", rul_label("_last", cap=cap)).drop("_last")


def add_rolling(
    df: DataFrame,
    sensors=config.KEPT_SENSORS,
    width: int = config.ROLL_WIDTH,
    unit_keys=config.UNIT_KEYS,
    chunk_rows: int = CHUNK_ROWS,
    keep_context: bool = False,
) -> DataFrame:
    """Trailing `width`-row mean and sample std of each sensor within its unit.

    Frames count rows, not cycles: gaps are not filled. The mean is over the
    non-null values (NULL if none); the std is 0 with fewer than two values,
    so a unit's first row has its own value as mean and 0 as std.
    Expects `pos` from `with_positions`, or the rows of `in_cycle_chunks`; adds the
    columns in `config.rolling_columns(sensors)` order. With `keep_context` the rows
    copied from the chunk before are returned too; the first `width - 1` of them lack
    earlier rows in their frames.
    """
    chunks = df if CONTEXT in df.columns else with_lookback(df, lookback=width - 1, chunk_rows=chunk_rows)
    frame = chunk_window(unit_keys).rowsBetween(-(width - 1), 0)
    rolled = {}
    for s in sensors:
        rolled[f"{s}_roll_mean"] = F.avg(s).over(frame)
        rolled[f"{s}_roll_std"] = F.coalesce(F.stddev_samp(s).over(frame), F.lit(0.0))
    out = chunks.withColumns(rolled)
    return out if keep_context else out.where(~F.col(CONTEXT)).drop(CONTEXT, CHUNK)


def rolling_features(telemetry: DataFrame, sensors=config.KEPT_SENSORS, width: int = config.ROLL_WIDTH) -> DataFrame:
    """Positions plus rolling features of every telemetry row, train and test."""
    return add_rolling(with_positions(telemetry), sensors=sensors, width=width)


def fit_minmax(features_df: DataFrame, features=config.FEATURES, train_only: bool = True) -> DataFrame:
    """Per-dataset minimum and maximum of each feature over train rows.

    One grouped aggregate by dataset, then one row per (dataset, feature) with
    its position in the feature order. Train rows are selected inside the
    aggregates rather than by a filter, so the plan shares its input with the
    scaled table and Spark reuses that input's shuffle.
    """
    is_train = F.col("split") == "train"
    aggs = []
    for f in features:
        value = F.when(is_train, F.col(f)) if train_only else F.col(f)
        aggs += [F.min(value).alias(f"{f}__min"), F.max(value).alias(f"{f}__max")]
    aggs.append(F.count_if(is_train).alias("_train_rows") if train_only else F.count(F.lit(1)).alias("_train_rows"))
    wide = features_df.groupBy("dataset").agg(*aggs).where(F.col("_train_rows") > 0)
    entries = F.array(
        *[
            F.struct(F.lit(f).alias("feature"), F.lit(i).alias("feature_index"), F.col(f"{f}__min").alias("data_min"), F.col(f"{f}__max").alias("data_max"))
            for i, f in enumerate(features)
        ]
    )
    return wide.select("dataset", F.inline(entries)).select(
        "dataset", "feature", F.col("feature_index").cast("int"), F.col("data_min").cast("double"), F.col("data_max").cast("double")
    )


def scaler_row(scaler: DataFrame, features=config.FEATURES) -> DataFrame:
    """The scaler as one wide row per dataset: `<feature>__min` and `<feature>__range`.

    A zero range becomes 1, so a constant feature scales to 0.
    """
    aggs = []
    for f in features:
        lo = F.max(F.when(F.col("feature") == f, F.col("data_min")))
        hi = F.max(F.when(F.col("feature") == f, F.col("data_max")))
        aggs += [lo.alias(f"{f}__min"), F.when(hi == lo, F.lit(1.0)).otherwise(hi - lo).alias(f"{f}__range")]
    return scaler.groupBy("dataset").agg(*aggs)


def apply_minmax(df: DataFrame, scaler: DataFrame, features=config.FEATURES, dataset_col: str = "dataset") -> DataFrame:
    """Scale each feature to `(x - min) / (max - min)` with its dataset's bounds.

    The bounds table has one row per dataset by construction (it is grouped by
    dataset), so it is broadcast and the feature table is never shuffled.
    Rows of a dataset without bounds are dropped. NULL stays NULL; test values
    may leave [0, 1].
    """
    bounds = F.broadcast(scaler_row(scaler, features).withColumnRenamed("dataset", "_scaler_dataset"))
    joined = df.join(bounds, F.col(dataset_col) == F.col("_scaler_dataset"))
    scaled = {f: (F.col(f) - F.col(f"{f}__min")) / F.col(f"{f}__range") for f in features}
    helper = ["_scaler_dataset"] + [f"{f}__min" for f in features] + [f"{f}__range" for f in features]
    return joined.withColumns(scaled).drop(*helper)


def fit_scaler(
    telemetry: DataFrame,
    width: int = config.ROLL_WIDTH,
    sensors=config.KEPT_SENSORS,
) -> DataFrame:
    """The per-dataset min-max bounds of `prepare_features`, without the scaled table.

    Only train rows are positioned and rolled (units never span splits, so
    their rolling features are the same), and nothing is materialised: jobs
    that only scale other data (uploads, arrivals, the model store) need no
    more than this single aggregate.
    """
    feats = config.feature_columns(sensors)
    chunked = telemetry if CHUNK in telemetry.columns else with_cycle_chunks(telemetry)
    train = chunked.where(F.col("split") == "train").select(*config.ROW_KEYS, CHUNK, *config.SETTINGS, *sensors)
    rolled = add_rolling(in_cycle_chunks(train, lookback=width - 1), sensors=sensors, width=width)
    return fit_minmax(rolled, feats)


def prepare_features(
    telemetry: DataFrame,
    cap: int = config.RUL_CAP,
    width: int = config.ROLL_WIDTH,
    sensors=config.KEPT_SENSORS,
    test_tail: int | None = None,
    materialize: bool = True,
    context: int = 0,
    scaler: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Labelled, scaled features of every train and test row, and the fitted scaler.

    Returns `(features, scaler)`. `features` has the row keys, `rul` (train
    rows only), the 45 scaled features, and `pos` / `n_rows` for windowing.
    The scaler is fitted on train rows only; it also sees the rows later held
    out for validation, as the model training expects.

    With `test_tail`, only each test unit's last `test_tail` rows are returned,
    and only the `test_tail + width - 1` raw rows they depend on are rolled:
    scoring needs no more than the final window.

    Telemetry from `curate` with `by_chunk` is not shuffled again. With `context`, as
    many rows before each chunk are returned too, marked as such, so that
    `training_windows` finds all rows of a window in place.

    With `materialize` (the default) the rolled rows are written to the shared
    folder before the scaler is fitted: fitting and scaling both read them, so
    curation, positioning and rolling run once, readers of a few columns scan
    only those, and a lost executor re-reads instead of recomputing the shuffles.
    A caller that goes through the features once needs no such copy: fitting and
    scaling then share the shuffled telemetry. Nor does one that has the bounds of
    `fit_scaler` already and gives them as `scaler`.
    """
    feats = config.feature_columns(sensors)
    chunked = telemetry if CHUNK in telemetry.columns else with_cycle_chunks(telemetry)
    base = drop_sensors(chunked.select(*config.ROW_KEYS, CHUNK, *config.SETTINGS, *sensors))
    positioned = in_cycle_chunks(base, lookback=width - 1 + context, last_as=LAST_CYCLE)
    if test_tail is not None:
        keep = (F.col("split") != "test") | (F.col(POS) > F.col("n_rows") - (test_tail + width - 1))
        positioned = positioned.where(keep)
    labelled = positioned.withColumn("rul", F.when(F.col("split") == "train", rul_label(LAST_CYCLE, cap=cap)))
    rolled = add_rolling(labelled, sensors=sensors, width=width, keep_context=context > 0)
    if materialize:
        rolled = write_and_read(rolled, new_work_dir(rolled.sparkSession, "rolled_features"), compression="zstd")
    if scaler is None:
        scaler = fit_minmax(rolled.where(~F.col(CONTEXT)) if context else rolled, feats)
    scaled = apply_minmax(rolled, scaler, feats)
    if test_tail is not None:
        scaled = scaled.where((F.col("split") != "test") | (F.col(POS) > F.col("n_rows") - test_tail))
    return scaled.select(*config.ROW_KEYS, "rul", *feats, POS, "n_rows", *([CHUNK, CONTEXT] if context else [])), scaler


def tail_features(
    telemetry: DataFrame,
    scaler: DataFrame,
    tail: int = config.WINDOW_LENGTH,
    split: str = "test",
    width: int = config.ROLL_WIDTH,
    sensors=config.KEPT_SENSORS,
) -> DataFrame:
    """Scaled features of each unit's last `tail` rows of one split, for scoring.

    Only the `tail + width - 1` raw rows those features depend on are rolled,
    and they are scaled with `scaler` (from `fit_scaler`), so scoring reads
    the split once and materialises nothing. Same columns as
    `prepare_features`, with `rul` NULL.
    """
    feats = config.feature_columns(sensors)
    base = telemetry.where(F.col("split") == split).select(*config.ROW_KEYS, *config.SETTINGS, *sensors)
    positioned = with_positions(base).where(F.col(POS) > F.col("n_rows") - (tail + width - 1))
    rolled = add_rolling(positioned, sensors=sensors, width=width).where(F.col(POS) > F.col("n_rows") - tail)
    scaled = apply_minmax(rolled, scaler, feats)
    return scaled.select(*config.ROW_KEYS, F.lit(None).cast("int").alias("rul"), *feats, POS, "n_rows")

"""Checks of the data that models are trained on and asked to score.

They answer three questions before a model is blamed: do the sensors carry a
wear signal, are the training labels balanced, and do uploaded readings lie in
the range that the requested model was trained on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlife import config
from fleetlife.operators.features import LAST_CYCLE, add_rul, rul_label
from fleetlife.operators.sequence import POS, with_positions
from fleetlife.operators.windows import with_validation_flags

# The model features that are read from the engine; the others are rolled from them.
READINGS = config.SETTINGS + tuple(config.KEPT_SENSORS)
ALL_SENSORS = tuple(f"s_{i}" for i in config.SENSOR_IDS)


def sensor_signals(train: DataFrame) -> DataFrame:
    """Spread and correlation with remaining life of each sensor, per dataset and operating condition.

    A condition is `setting_1` as a whole number; rows without it are left out.
    The correlation is NULL where the sensor or the remaining life is constant.
    """
    condition = F.round("setting_1").cast("int")
    rows = add_rul(train).where(F.col("setting_1").isNotNull()).select("dataset", condition.alias("condition"), "rul", *ALL_SENSORS)
    long = rows.unpivot(["dataset", "condition", "rul"], list(ALL_SENSORS), "sensor", "value")
    life = F.when(F.col("value").isNotNull(), F.col("rul"))
    stats = long.groupBy("dataset", "condition", "sensor").agg(
        F.count("value").alias("n_values"),
        F.count_distinct("value").alias("distinct_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.covar_pop("value", life.cast("double")).alias("covariance"),
        (F.stddev_pop("value") * F.stddev_pop(life)).alias("spread"),
        (F.min(life) < F.max(life)).alias("lives_differ"),
    )
    # `corr` fails on a constant column when divisions by zero are errors.
    varies = (F.col("min_value") < F.col("max_value")) & F.col("lives_differ") & (F.col("spread") > 0)
    return stats.select(
        "dataset", "condition", "sensor", "n_values", "distinct_values", "min_value", "max_value",
        F.when(varies, F.col("covariance") / F.col("spread")).alias("rul_correlation"), F.col("sensor").isin(*config.DROPPED_SENSORS).alias("dropped"),
    )


def window_labels(telemetry: DataFrame, length: int = config.WINDOW_LENGTH) -> DataFrame:
    """Training windows per dataset and remaining life, and how many of them are held out for validation.

    Labels depend on row positions only, so no window is built.
    """
    train = telemetry.where(F.col("split") == "train").select(*config.ROW_KEYS)
    labelled = with_positions(train, last_as=LAST_CYCLE).withColumn("rul", rul_label(LAST_CYCLE))
    ends = with_validation_flags(labelled, length=length).where(F.col(POS) >= length)
    counts = ends.groupBy("dataset", "rul").agg(F.count(F.lit(1)).alias("windows"), F.count_if("is_validation").alias("validation_windows"))
    share = F.col("windows") / F.sum("windows").over(Window.partitionBy("dataset"))
    return counts.withColumn("share", share)


def readings_out_of_range(rows: DataFrame, requests: DataFrame, bounds: DataFrame) -> DataFrame:
    """Rows per request with a reading below or above the bounds of the requested dataset, and the features concerned.

    `bounds` has one row per dataset and feature, as `fit_minmax` returns it. A
    missing reading and a feature without bounds are never out of range.
    """
    wide = [F.max(F.when(F.col("feature") == c, F.col(end))).alias(f"{c}__{end}") for c in READINGS for end in ("data_min", "data_max")]
    # One row per dataset, so the bounds are safe to broadcast.
    limits = F.broadcast(bounds.groupBy(F.col("dataset").alias("model_dataset")).agg(*wide))
    joined = rows.join(requests.select("request_id", "file_name", "model_dataset"), "file_name").join(limits, "model_dataset", "left")
    outside = {c: F.coalesce((F.col(c) < F.col(f"{c}__data_min")) | (F.col(c) > F.col(f"{c}__data_max")), F.lit(False)) for c in READINGS}
    flagged = joined.select("request_id", "file_name", "model_dataset", *[flag.alias(c) for c, flag in outside.items()])
    counts = flagged.groupBy("request_id", "file_name", "model_dataset").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.greatest(*READINGS)).alias("outside_rows"),
        F.array_compact(F.array(*[F.when(F.bool_or(c), F.lit(c)) for c in READINGS])).alias("outside_features"),
    )
    return counts.select(
        "request_id", "file_name", "model_dataset", "rows", "outside_rows", (F.col("outside_rows") / F.col("rows")).alias("outside_share"), "outside_features"
    )

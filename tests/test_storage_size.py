"""What jobs write, shuffle and go through per window or delivery."""

from __future__ import annotations

import functools
import glob
import os
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlife import config
from fleetlife.operators.sequence import with_lookback
from fleetlife.operators.windows import last_windows, training_windows, with_validation_flags
from fleetlife.sources.stores import read_windows, write_windows
from fleetlife.sources.telemetry import DELIVERY_SCHEMA, curate

# Bytes of a window's values.
WINDOW_BYTES = config.WINDOW_LENGTH * len(config.FEATURES) * 8


def made_up_features(spark, rows=400):
    """One train engine with random features, made up for these tests."""
    keys = [F.lit("FD001").alias("dataset"), F.lit("train").alias("split"), F.lit(1).cast("bigint").alias("unit_id"), (F.col("id") + 1).cast("int").alias("time_cycles")]
    extra = [(rows - 1 - F.col("id")).cast("int").alias("rul"), (F.col("id") + 1).alias("pos"), F.lit(rows).cast("bigint").alias("n_rows")]
    return spark.range(rows, numPartitions=1).select(*keys, *extra, *[F.rand(k).alias(f) for k, f in enumerate(config.FEATURES)]).localCheckpoint()


def stored_bytes(path):
    return sum(os.path.getsize(p) for p in glob.glob(f"{path}/**/*.parquet", recursive=True))


def test_stored_windows_take_a_tenth_of_their_values(spark, tmp_path):
    feats = made_up_features(spark)
    train, test = training_windows(feats), last_windows(feats).withColumn("rul", F.lit(None).cast("int"))
    write_windows(train, test, str(tmp_path / "w"))
    assert sorted(read_windows(spark, str(tmp_path / "w")).collect()) == sorted(train.select("dataset", "split", "unit_id", "end_cycle", "window", "rul").collect())
    assert stored_bytes(tmp_path / "w") < 371 * WINDOW_BYTES / 10


def test_features_are_not_shuffled_by_row_to_flag_their_windows(spark):
    rows = with_lookback(made_up_features(spark, 40).repartition(4), config.WINDOW_LENGTH - 1)
    plan = training_windows(with_validation_flags(rows), carry=["position"])._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    assert keys and not any("time_cycles" in key for key in keys)


def test_curation_shuffles_deliveries_not_aggregates(spark):
    plan = curate(spark.createDataFrame([], DELIVERY_SCHEMA))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Aggregate" not in plan.split("Exchange")[1]

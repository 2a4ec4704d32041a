"""Keep the predicted life and status of every running engine current while readings stream in.

Each engine has a state of its own: its last rows, as many as a model window and
the rolling features in front of it need, and which cycles have been read. New
deliveries merge into these rows by the rule of the curated table, so late,
corrected and repeated readings count wherever they still matter, and neither the
order of deliveries nor the batches they come in change the outcome. A row that
has left the tail never comes back, because cycles are only added.

Engines that got readings are scored with the batch features and a model of the
caller's choice. Every batch writes the whole status table, one row per engine,
to a folder of its own; a replayed batch writes the same folder again.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from fleetlife import config
from fleetlife.functions import health_status, nan_to_null
from fleetlife.models.reference import predict_reference
from fleetlife.operators.features import tail_features
from fleetlife.operators.windows import last_windows
from fleetlife.sources.stores import write_and_read
from fleetlife.sources.telemetry import DELIVERY_SCHEMA, clean_deliveries

READINGS = config.SETTINGS + config.KEPT_SENSORS
ENGINE = ("dataset", "unit_id")
TAIL_ROWS = config.WINDOW_LENGTH + config.ROLL_WIDTH - 1
# Cycles whose marks are kept in one value of the state.
MARKED_CYCLES = 4096

# Values travel as one array: engines are many and small, and each column takes time per engine.
TAIL_SCHEMA = "dataset string, unit_id bigint, readings bigint, time_cycles int, values array<double>"
STATUS_SCHEMA = "dataset string, unit_id bigint, last_cycle int, readings bigint, predicted_rul double, status string"


def merged_tail(cycles: np.ndarray, stamps: np.ndarray, values: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The last `rows` cycles of some deliveries: the latest one of each, with the values of equally late ones in its gaps."""
    order = np.lexsort((stamps, cycles))
    cycles, stamps, values = cycles[order], stamps[order], values[order]
    last = np.flatnonzero(np.append(cycles[1:] != cycles[:-1], True))
    latest = stamps == np.repeat(stamps[last], np.diff(last, prepend=-1))
    cycles, stamps, values = cycles[latest], stamps[latest], values[latest]
    first = np.flatnonzero(np.append(True, cycles[1:] != cycles[:-1]))
    return cycles[first][-rows:], stamps[first][-rows:], np.fmax.reduceat(values, first)[-rows:]


class EngineTail(StatefulProcessor):
    """The state of one engine: its last rows, the number of its cycles, and marks of the cycles read."""

    def __init__(self, rows: int = TAIL_ROWS):
        self.rows = rows

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.tail = handle.getValueState("tail", "readings bigint, data binary")
        self.marks = handle.getMapState("marks", "part bigint", "marks binary")

    def new_cycles(self, cycles: np.ndarray) -> int:
        """Mark the cycles as read and count those that were not."""
        added = 0
        for part in np.unique(cycles // MARKED_CYCLES).tolist():
            known = self.marks.getValue((part,))
            marks = np.unpackbits(np.frombuffer(known[0], np.uint8)) if known else np.zeros(MARKED_CYCLES, np.uint8)
            before = int(marks.sum())
            marks[cycles[cycles // MARKED_CYCLES == part] % MARKED_CYCLES] = 1
            if int(marks.sum()) > before:
                added += int(marks.sum()) - before
                self.marks.updateValue((part,), (np.packbits(marks).tobytes(),))
        return added

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        stored = self.tail.get()
        readings, tail = (stored[0], pickle.loads(stored[1])) if stored else (0, None)
        for batch in rows:
            if len(batch):
                new = batch["time_cycles"].to_numpy(np.int64), batch["stamp"].to_numpy(np.int64), np.stack(batch["values"].to_numpy()).astype(np.float64)
                readings += self.new_cycles(new[0])
                tail = merged_tail(*(new if tail is None else map(np.concatenate, zip(tail, new))), self.rows)
        if tail is not None:
            self.tail.update((readings, pickle.dumps(tail)))
            yield pd.DataFrame({"dataset": key[0], "unit_id": key[1], "readings": readings, "time_cycles": tail[0].astype(np.int32), "values": list(tail[2])})

    def close(self) -> None:
        pass


def engine_tails(deliveries: DataFrame) -> DataFrame:
    """The last rows of each engine that a batch of a delivery stream has readings of."""
    running = clean_deliveries(deliveries).where(F.col("split") == "test")
    rows = running.select(*ENGINE, "time_cycles", F.unix_micros("ingested_at").alias("stamp"), F.array(*READINGS).alias("values"))
    tails = rows.groupBy(*ENGINE).transformWithStateInPandas(EngineTail(), TAIL_SCHEMA, outputMode="Update", timeMode="None")
    values = [nan_to_null(F.col("values")[i]).alias(name) for i, name in enumerate(READINGS)]
    return tails.select(*ENGINE, "readings", "time_cycles", *values)


def score_tails(tails: DataFrame, scaler: DataFrame, predict: Callable[[DataFrame], DataFrame] = predict_reference) -> DataFrame:
    """One status row per engine from its last rows."""
    counts = tails.groupBy(*ENGINE).agg(F.max("time_cycles").alias("last_cycle"), F.max("readings").alias("readings"))
    windows = last_windows(tail_features(tails.withColumn("split", F.lit("test")), scaler))
    scored = predict(windows).select(*ENGINE, "predicted_rul")
    # An engine whose dataset has no train rows has no bounds and no prediction.
    return counts.join(scored, list(ENGINE), "left").withColumn("status", health_status("predicted_rul"))


def read_fleet_status(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The current status table, or the one that stood before batch `before`; empty if nothing has been read."""
    try:
        tables = spark.read.schema(STATUS_SCHEMA + ", batch_id bigint").parquet(f"{root}/status")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], STATUS_SCHEMA)
    if before is not None:
        tables = tables.where(F.col("batch_id") < before)
    latest = tables.agg(F.max("batch_id")).first()[0]
    return tables.where(F.col("batch_id") == F.lit(latest)).drop("batch_id")


def stream_fleet_status(
    spark: SparkSession,
    source: str,
    scaler: DataFrame,
    root: str,
    predict: Callable[[DataFrame], DataFrame] = predict_reference,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Take in what has landed in `source`, a Parquet file or folder, since the last call, and return the status table.

    `scaler` holds the bounds from `fit_scaler`, `predict` adds predicted_rul to
    windows. `root` keeps the stream's checkpoint and the status tables, so a call
    after a stop goes on where the last one ended.
    """
    reader = spark.readStream.schema(DELIVERY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    bounds = scaler.persist()

    def update(tails: DataFrame, batch_id: int) -> None:
        # Written first: reading a batch twice would run the state twice.
        tails = write_and_read(tails, f"{root}/tails/batch_id={batch_id}")
        changed = score_tails(tails, bounds, predict).select("dataset", "unit_id", "last_cycle", "readings", "predicted_rul", "status")
        kept = read_fleet_status(spark, root, before=batch_id).join(tails.select(*ENGINE).distinct(), list(ENGINE), "left_anti")
        kept.unionByName(changed).write.mode("overwrite").parquet(f"{root}/status/batch_id={batch_id}")

    # State of this kind is kept in RocksDB; the session's own choice holds for other streams.
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        stream = engine_tails(reader.parquet(source)).writeStream.outputMode("update").foreachBatch(update)
        stream.option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    finally:
        spark.conf.set(setting, before)
        bounds.unpersist()
    return read_fleet_status(spark, root)

"""Delivered engine telemetry and the curated per-cycle table.

Landing telemetry holds one row per delivery: rows arrive late and out of
order, some are delivered twice and some keys are delivered again with a
corrected sensor. `curate` turns deliveries into exactly one row per
(dataset, split, unit_id, time_cycles): the latest `ingested_at` wins and,
among deliveries with that same time, each column takes its non-null value.

The rule is a commutative, idempotent merge, so it gives the same result over
the whole history at once or over batches that were curated one by one, in any
order and any number of times. A curated table is therefore a plain Parquet
table to which batches are appended, and reading it applies the rule once more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife import config
from fleetlife.functions import nan_to_null
from fleetlife.operators.sequence import CHUNK, with_cycle_chunks

CURATED_COLUMNS = ("dataset", "split") + config.TELEMETRY_COLUMNS + ("recorded_at", "ingested_at")

CURATED_SCHEMA = (
    "dataset string, split string, unit_id bigint, time_cycles int, "
    + ", ".join(f"{c} double" for c in config.VALUE_COLUMNS)
    + ", recorded_at timestamp, ingested_at timestamp"
)

DELIVERY_SCHEMA = CURATED_SCHEMA + ", source_file string"


def clean_deliveries(df: DataFrame) -> DataFrame:
    """Deliveries with declared types and NaN sensor or setting values as NULL."""
    return df.select(
        F.col("dataset").cast("string").alias("dataset"),
        F.col("split").cast("string").alias("split"),
        F.col("unit_id").cast("bigint").alias("unit_id"),
        F.col("time_cycles").cast("int").alias("time_cycles"),
        *[nan_to_null(F.col(c).cast("double")).alias(c) for c in config.VALUE_COLUMNS],
        F.col("recorded_at").cast("timestamp").alias("recorded_at"),
        F.col("ingested_at").cast("timestamp").alias("ingested_at"),
    )


def curate(deliveries: DataFrame, keys=config.ROW_KEYS, by_chunk: bool = False) -> DataFrame:
    """One row per key: latest delivery wins, non-null values merged among ties.

    A single hash aggregate. Deliveries are shuffled as they are, because the
    aggregate's state is a value and a time per column, several times a row's size,
    and few keys are delivered twice. The shuffle is keyed by the full row key,
    which spreads even a unit holding a large share of the data.

    With `by_chunk` it is keyed by unit and range of cycles instead, and the range is
    returned too: operators that look at a unit's previous rows then find them in place.
    """
    d = clean_deliveries(deliveries)
    if by_chunk:
        d, keys = with_cycle_chunks(d), (*keys, CHUNK)
    d = d.repartition(*(k for k in keys if not by_chunk or k != config.ORDER_COL))
    ts = F.col("ingested_at")
    aggs = [F.max(ts).alias("ingested_at"), F.max_by("recorded_at", ts).alias("recorded_at")]
    for c in config.VALUE_COLUMNS:
        seen = F.when(F.col(c).isNotNull(), ts)
        aggs += [F.max_by(c, seen).alias(f"{c}__v"), F.max(seen).alias(f"{c}__t")]
    g = d.groupBy(*keys).agg(*aggs)
    values = [F.when(F.col(f"{c}__t") == F.col("ingested_at"), F.col(f"{c}__v")).alias(c) for c in config.VALUE_COLUMNS]
    return g.select(*keys, *values, "recorded_at", "ingested_at").select(*CURATED_COLUMNS, *([CHUNK] if by_chunk else []))


def append_batch(deliveries: DataFrame, path: str, batch_id: int = 0) -> None:
    """Add deliveries to the curated table at `path`, which need not exist yet.

    Only the batch itself is written. A batch that is appended again, wholly or
    in part, changes nothing that `read_curated` returns.
    """
    batch = curate(deliveries).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    # Rows of one dataset and split go to few files, and a large one to several tasks.
    batch.hint("rebalance", "dataset", "split").write.mode("append").partitionBy("batch_id", "dataset", "split").parquet(path)


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """One row per (dataset, split, unit_id, time_cycles) over all batches of the curated table at `path`.

    A table of very many batches is compacted by appending what this returns to
    a new table.
    """
    return curate(spark.read.schema(CURATED_SCHEMA + ", batch_id bigint").parquet(path))

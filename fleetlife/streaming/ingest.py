"""Keep the curated telemetry table current while deliveries stream in.

Each micro-batch is curated and appended to the table under its batch id. Reading
merges the batches by a rule that is free of order and repetition (latest
`ingested_at` wins, non-null values merged among ties), so late rows, batch
boundaries, restarts and replays never change the table's content.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from fleetlife.sources.telemetry import DELIVERY_SCHEMA, append_batch, read_curated


def ingest_stream(
    spark: SparkSession,
    source: str,
    table_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Stream Parquet deliveries from `source`, a file or a folder of files, into the curated table at `table_root`.

    With `available_now` the query processes what has landed and stops, and the
    curated table is returned; otherwise it keeps running and the caller owns
    the returned query.
    """
    reader = spark.readStream.schema(DELIVERY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    deliveries = reader.parquet(source)
    writer = deliveries.writeStream.foreachBatch(lambda batch, batch_id: append_batch(batch, table_root, batch_id))
    writer = writer.option("checkpointLocation", checkpoint)
    if not available_now:
        return writer.start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return read_curated(spark, table_root)

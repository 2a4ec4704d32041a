"""Streams against their batch counterparts, and restarts from a checkpoint."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from fleetlife.sources import tables
from fleetlife.sources.telemetry import CURATED_COLUMNS, append_batch, curate, read_curated
from fleetlife.streaming.arrivals import score_arrivals
from fleetlife.streaming.ingest import ingest_stream


def _rows(df, cols):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.select(*cols).collect())


def test_stream_ingestion_equals_batch_curation(spark, small_dir, tmp_path):
    source = str(tmp_path / "landing")
    tables.load(spark, small_dir, tables.ENGINE_CYCLES).repartition(3).write.parquet(source)
    run = lambda: ingest_stream(spark, source, str(tmp_path / "table"), str(tmp_path / "ckpt"), max_files_per_trigger=1)
    want = _rows(curate(tables.load(spark, small_dir, tables.ENGINE_CYCLES)), CURATED_COLUMNS)
    assert _rows(run(), CURATED_COLUMNS) == want
    assert _rows(run(), CURATED_COLUMNS) == want


def test_batches_merge_in_any_order_and_replays_change_nothing(spark, small_dir, tmp_path):
    deliveries = tables.load(spark, small_dir, tables.ENGINE_CYCLES)
    want = _rows(curate(deliveries), CURATED_COLUMNS)
    batches = [deliveries.where(F.pmod(F.xxhash64("time_cycles", "ingested_at"), F.lit(3)) == i) for i in range(3)]
    path, compacted = str(tmp_path / "table"), str(tmp_path / "compacted")
    # Batch 2 comes first, and batch 1 is delivered three times, once in part.
    for i, batch in ((2, batches[2]), (1, batches[1]), (0, batches[0]), (1, batches[1]), (1, batches[1].where("unit_id % 2 = 0"))):
        append_batch(batch, path, i)
    assert _rows(read_curated(spark, path), CURATED_COLUMNS) == want
    append_batch(read_curated(spark, path), compacted)
    assert _rows(read_curated(spark, compacted), CURATED_COLUMNS) == want


def test_a_missing_source_is_an_error(spark, tmp_path):
    with pytest.raises(AnalysisException):
        ingest_stream(spark, str(tmp_path / "absent"), str(tmp_path / "table"), str(tmp_path / "ckpt"))

"""Access to the landing tables of a fleet, stored as one Parquet table each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ENGINE_CYCLES = "engine_cycles"
CYCLE_TEXT_LINES = "cycle_text_lines"
RUL_TRUTH_LINES = "rul_truth_lines"
UPLOAD_LINES = "upload_lines"
UPLOAD_REQUESTS = "upload_requests"
RUL_PREDICTIONS = "rul_predictions"
FLEET_DATASETS = "fleet_datasets"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read landing table `name` from the folder `tables_dir`."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A path from which a stream reads table `name`, be it one file or a folder of part files.

    A stream takes a plain path to be a folder, but lists whatever a pattern
    matches; this pattern matches the table alone. A missing table is an error.
    """
    load(spark, tables_dir, name)
    path = table_path(tables_dir, name)
    return f"{path[:-1]}[{path[-1]}]"

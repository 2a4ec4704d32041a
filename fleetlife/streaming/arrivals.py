"""Validate and score uploaded CSV files as they land.

Upload lines stream in and are kept; every micro-batch scores the files it
brought lines of, each on its own, with the model of the dataset named in the
file name (`fleet_fd00N_...`). A file whose lines come in several batches is
scored again with all of them, and its latest result counts. No history carries
between files, and unit ids are local to a file. A file that fails a check gives
one error record naming it. Each batch overwrites its own output folder, so a
replayed batch replaces its earlier output, and the streaming checkpoint makes
a restart skip lines already scored.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlife.plans.scoring import score_fleet
from fleetlife.sources.uploads import validate_uploads

UPLOAD_LINE_SCHEMA = "file_name string, line_no bigint, line string, arrived_at timestamp"
ARRIVAL_SCHEMA = "file_name string, unit_id bigint, predicted_rul double, status string, error string"
FILE_DATASET = r"fleet_([A-Za-z]{2}[0-9]+)_"


def score_arrival_batch(lines: DataFrame, scaler: DataFrame) -> DataFrame:
    """Status rows of valid files and one error record per other file."""
    files = lines.select("file_name").distinct()
    requests = files.select(
        F.xxhash64("file_name").alias("request_id"),
        "file_name",
        F.upper(F.regexp_extract("file_name", FILE_DATASET, 1)).alias("model_dataset"),
        F.current_timestamp().alias("requested_at"),
    )
    scored, _ = score_fleet(lines, requests, scaler)
    rows = scored.select("file_name", "unit_id", "predicted_rul", "status", F.lit(None).cast("string").alias("error"))
    checks = validate_uploads(lines)
    reason = (
        F.when(F.size("missing_columns") > 0, F.concat(F.lit("missing columns: "), F.array_join("missing_columns", ",")))
        .when(F.col("n_rows") == 0, F.lit("no rows"))
        .when(F.col("bad_cells") > 0, F.concat(F.lit("bad cells: "), F.col("bad_cells").cast("string")))
    )
    failed = checks.select("file_name", reason.alias("error")).where(F.col("error").isNotNull())
    named = requests.join(checks.where("valid").select("file_name"), "file_name", "left_semi")
    unknown = named.where(~F.col("model_dataset").isin(*_known())).select(
        "file_name", F.concat(F.lit("unknown dataset: "), F.coalesce(F.col("model_dataset"), F.lit(""))).alias("error")
    )
    errors = failed.unionByName(unknown).select(
        "file_name", F.lit(None).cast("bigint").alias("unit_id"), F.lit(None).cast("double").alias("predicted_rul"), F.lit(None).cast("string").alias("status"), "error"
    )
    return rows.unionByName(errors)


def _known():
    from fleetlife import config

    return config.MODEL_DATASETS


def score_arrivals(
    spark: SparkSession,
    source: str,
    scaler: DataFrame,
    out_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the arrival scorer over everything landed so far in `source`, a file or a folder of files, and return all results."""
    reader = spark.readStream.schema(UPLOAD_LINE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    lines = reader.parquet(source)
    bounds = scaler.persist()

    def write_batch(batch, batch_id):
        batch.write.mode("overwrite").parquet(f"{out_root}/lines/batch_id={batch_id}")
        landed = spark.read.schema(UPLOAD_LINE_SCHEMA + ", batch_id bigint").parquet(f"{out_root}/lines").where(F.col("batch_id") <= batch_id)
        # All lines of a file have the same arrival time, so older row groups are skipped.
        new = landed.where(F.col("batch_id") == batch_id)
        since = new.agg(F.min("arrived_at")).first()[0]
        lines = landed.where(F.col("arrived_at") >= F.lit(since)).join(new.select("file_name").distinct(), "file_name", "left_semi").drop("batch_id")
        score_arrival_batch(lines, bounds).write.mode("overwrite").parquet(f"{out_root}/scored/batch_id={batch_id}")

    query = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    bounds.unpersist()
    return read_arrivals(spark, out_root)


def read_arrivals(spark: SparkSession, out_root: str) -> DataFrame:
    """The latest result of each file; empty if no line has landed yet."""
    try:
        scored = spark.read.schema(ARRIVAL_SCHEMA + ", batch_id bigint").parquet(f"{out_root}/scored")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], ARRIVAL_SCHEMA)
    latest = scored.groupBy("file_name").agg(F.max("batch_id").alias("batch_id"))
    return scored.join(latest, ["file_name", "batch_id"], "left_semi").drop("batch_id")

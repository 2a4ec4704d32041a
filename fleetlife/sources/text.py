"""Raw text archives: space-separated cycle files and one-number-per-line truth files.

Both arrive as a table of physical lines `(file_name, line_no, line)` (or are
read into one with `read_text_lines`). Parsing is a projection with regular
expressions and `try_cast`; nothing is split on a fixed single space, because
doubled spaces and trailing blanks are common. Lines that cannot be read are
returned in a quarantine table with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlife import config
from fleetlife.functions import finite_double, integer_or_null, strip_line
from fleetlife.operators.sequence import POS, with_positions

CYCLE_FILE_PATTERN = r"(train|test)_(FD[0-9]+)\.txt$"
TRUTH_FILE_PATTERN = r"RUL_(FD[0-9]+)\.txt$"
QUARANTINE_SCHEMA = "file_name string, line_no bigint, line string, reason string"


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into `(file_name, line_no, line)` with exact 1-based line numbers.

    Only line feeds end a line. Large files are read in blocks by several tasks.
    A task reads its block in order, so a row's increasing id less the block's
    first one is its place there, and the blocks before add their line counts.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    block = ["file_name", "start"]
    read = raw.select(F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"))
    counts = read.groupBy(*block).agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = F.sum("n").over(Window.partitionBy("file_name").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*block, (F.coalesce(earlier, F.lit(0)) - F.col("first") + 1).alias("offset"))
    return read.join(offsets, block).select("file_name", (F.col("id") + F.col("offset")).cast("bigint").alias("line_no"), "line")


def _distinct_lines(lines: DataFrame) -> DataFrame:
    # Rows equal in (file_name, line_no) are copies of one physical line.
    return lines.select("file_name", F.col("line_no").cast("bigint").alias("line_no"), "line").dropDuplicates(["file_name", "line_no"])


def split_cycle_lines(lines: DataFrame) -> DataFrame:
    """Cleaned, split cycle lines with their dataset, split and validity."""
    d = _distinct_lines(lines)
    clean = strip_line(F.col("line"))
    d = d.withColumn("_clean", clean).where(F.col("_clean") != "")
    d = d.withColumn("_fields", F.split("_clean", r"\s+"))
    d = d.withColumn("dataset", F.regexp_extract("file_name", CYCLE_FILE_PATTERN, 2))
    d = d.withColumn("split", F.regexp_extract("file_name", CYCLE_FILE_PATTERN, 1))
    f0, f1 = F.get(F.col("_fields"), 0), F.get(F.col("_fields"), 1)
    reason = (
        F.when(F.col("dataset") == "", F.lit("file name names no dataset"))
        .when(F.size("_fields") != len(config.TELEMETRY_COLUMNS), F.lit("field count is not 26"))
        .when(integer_or_null(f0, "bigint").isNull() | integer_or_null(f1, "int").isNull(), F.lit("unit or cycle is not an integer"))
    )
    return d.withColumn("reason", reason)


def parse_cycle_text(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed telemetry rows and quarantined lines of archived cycle text.

    A valid line has 26 fields whose first two are integers; a value field that
    is not a finite number becomes NULL. Of lines sharing a row key the one with
    the smallest (file_name, line_no) is kept. Returns `(rows, quarantine)`.
    """
    d = split_cycle_lines(lines)
    quarantine = d.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    ok = d.where(F.col("reason").isNull())
    fields = F.col("_fields")
    typed = ok.select(
        "dataset",
        "split",
        integer_or_null(F.get(fields, 0), "bigint").alias("unit_id"),
        integer_or_null(F.get(fields, 1), "int").alias("time_cycles"),
        *[finite_double(F.get(fields, i + 2)).alias(c) for i, c in enumerate(config.VALUE_COLUMNS)],
        "file_name",
        "line_no",
    )
    keep = typed.groupBy(*config.ROW_KEYS).agg(F.min(F.struct("file_name", "line_no", *config.VALUE_COLUMNS)).alias("_first"))
    rows = keep.select(*config.ROW_KEYS, *[F.col(f"_first.{c}").alias(c) for c in config.VALUE_COLUMNS], "_first.file_name", "_first.line_no")
    return rows, quarantine


def parse_rul_truth(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """True remaining life per test unit, numbered by position, and quarantined lines.

    Lines empty after cleaning are skipped; the rest of a dataset are numbered
    from 0 by (file_name, line_no). A line that is not an integer keeps its
    position with `rul` NULL and is also quarantined. Returns `(truth, quarantine)`.
    """
    d = _distinct_lines(lines)
    d = d.withColumn("dataset", F.regexp_extract("file_name", TRUTH_FILE_PATTERN, 1)).where(F.col("dataset") != "")
    d = d.withColumn("_clean", strip_line(F.col("line"))).where(F.col("_clean") != "")
    d = d.withColumn("rul", integer_or_null(F.col("_clean"), "int"))
    ranked = with_positions(
        d,
        unit_keys=("dataset",),
        order=["file_name", "line_no"],
        buckets=[F.col("file_name"), F.floor(F.col("line_no") / F.lit(1 << 16))],
    )
    truth = ranked.select("dataset", (F.col(POS) - 1).alias("sample_index"), "rul", "file_name", "line_no")
    quarantine = d.where(F.col("rul").isNull()).select("file_name", "line_no", "line", F.lit("not an integer").alias("reason"))
    return truth, quarantine


def read_telemetry(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Typed telemetry and quarantined lines of raw `train_FD00N.txt` / `test_FD00N.txt` files.

    `path` is a file, folder or glob; dataset and split come from each file
    name. Returns `(rows, quarantine)` as `parse_cycle_text`.
    """
    return parse_cycle_text(read_text_lines(spark, path))


def read_rul_truth(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """True remaining life of raw `RUL_FD00N.txt` files, numbered by position.

    Returns `(truth, quarantine)` as `parse_rul_truth`.
    """
    return parse_rul_truth(read_text_lines(spark, path))

"""Fixed-length model windows and positional keys.

A training window is a full run of `length` consecutive rows of a train unit,
labelled with the remaining life of its last row. A test unit contributes its
last `length` rows, zero-padded in front when it is shorter; the padding is
added after scaling, so a zero means the train minimum.

Truth files carry no unit key: line k belongs to the k-th test unit of the
dataset by ascending unit_id. Positions are therefore computed with the
bucketed ranking of `with_positions`, never with a single global window.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlife import config
from fleetlife.operators.sequence import CHUNK, CHUNK_ROWS, CONTEXT, N_ROWS, POS, chunk_window, summed_before, with_lookback, with_positions

UNIT_ID_BUCKET = 1 << 16
# Units whose windows are numbered by one task.
UNITS_PER_RANGE = 1_024


def training_windows(
    prepared: DataFrame, features=config.FEATURES, length: int = config.WINDOW_LENGTH, carry=(), chunk_rows: int = CHUNK_ROWS
) -> DataFrame:
    """Every full run of `length` rows of each train unit, labelled with its last row's `rul`.

    A unit of n rows gives max(0, n - length + 1) windows; windows never span
    two units. Each window is `length` arrays of the features in order, NULL
    kept. Expects `pos` from the prepared features, which are shuffled unless they
    were prepared with the `context` of a window. `carry` names columns
    taken from the window's last row.
    """
    train = prepared.where(F.col("split") == "train")
    chunks = train if CONTEXT in train.columns else with_lookback(train, lookback=length - 1, chunk_rows=chunk_rows)
    frame = chunk_window().rowsBetween(-(length - 1), 0)
    windows = chunks.withColumn("window", F.collect_list(F.array(*features)).over(frame))
    return windows.where(~F.col(CONTEXT) & (F.col(POS) >= length)).select(
        "dataset",
        "split",
        "unit_id",
        F.col(config.ORDER_COL).alias("end_cycle"),
        "window",
        F.col("rul").cast("int").alias("rul"),
        *carry,
    )


def window_ends(prepared: DataFrame, length: int = config.WINDOW_LENGTH) -> DataFrame:
    """Keys of the training windows without building them: (dataset, unit_id, end_cycle)
    of every train row with at least `length - 1` rows before it in its unit."""
    train = prepared.where((F.col("split") == "train") & (F.col(POS) >= length))
    return train.select("dataset", "unit_id", F.col(config.ORDER_COL).alias("end_cycle"))


def chunk_lengths(telemetry: DataFrame) -> DataFrame:
    """The chunks of each train unit, from `with_cycle_chunks`, with the unit's number of rows."""
    rows = telemetry.where((F.col("split") == "train") & F.col(CHUNK).isNotNull())
    counts = rows.groupBy(*config.UNIT_KEYS, CHUNK).agg(F.count(F.lit(1)).alias("_count"))
    return counts.select(*config.UNIT_KEYS, CHUNK, F.sum("_count").over(Window.partitionBy(*config.UNIT_KEYS)).alias(N_ROWS))


def with_validation_flags(prepared: DataFrame, fraction: float = config.VALIDATION_FRACTION, length: int = config.WINDOW_LENGTH, units: DataFrame | None = None) -> DataFrame:
    """Train rows of `prepared` with `is_validation` and `position` of the window ending at each row.

    The flags are those of `validation_split`. They follow from a row's place in its
    unit and the number of windows of the units before, so
    `training_windows(..., carry=["is_validation"])` labels windows without a shuffle
    of the windows. Rows that are in chunks are joined by chunk, where they stay.

    `units` is the table of `chunk_lengths`, if there is one. Rows that are computed from
    telemetry are then not computed once more to count them.
    """
    train = prepared.where(F.col("split") == "train")
    keys = [*config.UNIT_KEYS, *([CHUNK] if CHUNK in prepared.columns else [])]
    parts = (train if units is None else units).groupBy(*keys).agg(F.max(N_ROWS).alias("_count"))
    windows = F.greatest(F.max("_count") - (length - 1), F.lit(0)).alias("_count")
    units = parts.groupBy(*config.UNIT_KEYS).agg(windows).withColumn("_range", F.floor(F.col("unit_id") / F.lit(UNITS_PER_RANGE)))
    ranges = summed_before(units.groupBy("dataset", "_range").agg(F.sum("_count").alias("_count")), ["dataset"], ["_range"], {"_windows": F.sum("_count")})
    firsts = summed_before(units, ["dataset", "_range"], ["unit_id"], {}).join(ranges.withColumnRenamed("_offset", "_before"), ["dataset", "_range"])
    firsts = firsts.select("dataset", "unit_id", (F.col("_offset") + F.col("_before")).alias("_first"), validation_start("_windows", fraction).alias("_start"))
    rows = train.hint("merge").join(parts.drop("_count").join(firsts, ["dataset", "unit_id"]), keys)
    position = F.when(F.col(POS) >= length, F.col("_first") + F.col(POS) - length)
    return rows.withColumn("position", position).withColumn("is_validation", F.col("position") >= F.col("_start")).drop("_first", "_start")


def last_windows(
    prepared: DataFrame,
    features=config.FEATURES,
    length: int = config.WINDOW_LENGTH,
    split: str | None = "test",
    unit_keys=config.UNIT_KEYS,
) -> DataFrame:
    """Each unit's last `length` rows as one window, zero rows in front when shorter.

    Only the tail rows are grouped, so no group holds more than `length` rows
    however long the unit is. `n_real` counts the real rows. With `split`
    None, every unit of `prepared` gets a window.
    """
    tail = prepared.where(F.col(POS) > F.col(N_ROWS) - length)
    if split is not None:
        tail = tail.where(F.col("split") == split)
    grouped = tail.groupBy(*unit_keys).agg(
        F.max(config.ORDER_COL).alias("end_cycle"),
        F.count(F.lit(1)).cast("int").alias("n_real"),
        F.sort_array(F.collect_list(F.struct(F.col(POS), F.array(*features).alias("f")))).alias("_rows"),
    )
    zeros = F.array(*[F.lit(0.0) for _ in features])
    pad = F.array_repeat(zeros, F.lit(length) - F.col("n_real"))
    window = F.concat(pad, F.transform("_rows", lambda r: r["f"]))
    return grouped.select(*unit_keys, "end_cycle", "n_real", window.alias("window"))


def with_padded_copies(windows: DataFrame, length: int = config.WINDOW_LENGTH) -> DataFrame:
    """The windows and a copy of each with all but its last k rows set to zero, k running from 1 to length - 1 by `position`.

    New units have few rows and padded windows, which training windows never are.
    """
    missing = F.lit(length - 1) - F.col("position") % (length - 1)
    padded = F.transform("window", lambda row, i: F.when(i < missing, F.transform(row, lambda _: F.lit(0.0))).otherwise(row))
    return windows.unionByName(windows.withColumn("window", padded))


def sample_index(units: DataFrame, group=("dataset",), order: str = "unit_id") -> DataFrame:
    """Number units from 0 per dataset by ascending unit_id (`sample_index`)."""
    ranked = with_positions(units, unit_keys=group, order=order, buckets=[F.floor(F.col(order) / F.lit(UNIT_ID_BUCKET))])
    return ranked.withColumn("sample_index", F.col(POS) - 1).drop(POS, N_ROWS)


def validation_start(windows: str, fraction: float):
    """Position of the first validation window, given the column with a dataset's number of windows."""
    return F.floor(F.col(windows).cast("decimal(20,0)") * F.lit(Decimal(str(1 - fraction))))


def validation_split(windows: DataFrame, fraction: float = config.VALIDATION_FRACTION) -> DataFrame:
    """Mark the last `fraction` of each dataset's windows, unshuffled, as validation.

    Windows are ordered by (unit_id, end_cycle) and numbered from 0; window i
    validates when i >= floor((1 - fraction) * N). The cut may fall inside a
    unit, and the scaler has seen these rows: the split mirrors the usual
    hold-out-the-tail convention rather than a unit-level split.
    """
    ranked = with_positions(
        windows,
        unit_keys=("dataset",),
        order=["unit_id", "end_cycle"],
        buckets=[F.col("unit_id"), F.floor(F.col("end_cycle") / F.lit(4096))],
        ranges=F.floor(F.col("unit_id") / F.lit(UNITS_PER_RANGE)),
    )
    return ranked.withColumn("position", F.col(POS) - 1).withColumn("is_validation", F.col("position") >= validation_start(N_ROWS, fraction)).drop(POS, N_ROWS)


def truth_alignment(test_units: DataFrame, truth: DataFrame, cap: int = config.RUL_CAP) -> DataFrame:
    """Per dataset: test units, truth lines, bad and above-cap lines, and whether they align."""
    units = test_units.groupBy("dataset").agg(F.count(F.lit(1)).alias("test_units"))
    lines = truth.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("truth_lines"),
        F.count_if(F.col("rul").isNull()).alias("bad_lines"),
        F.count_if(F.col("rul") > cap).alias("above_cap"),
    )
    joined = units.join(lines, "dataset", "full")
    filled = joined.select(
        "dataset",
        F.coalesce("test_units", F.lit(0)).cast("bigint").alias("test_units"),
        F.coalesce("truth_lines", F.lit(0)).cast("bigint").alias("truth_lines"),
        F.coalesce("bad_lines", F.lit(0)).cast("bigint").alias("bad_lines"),
        F.coalesce("above_cap", F.lit(0)).cast("bigint").alias("above_cap"),
    )
    return filled.withColumn("aligned", (F.col("test_units") == F.col("truth_lines")) & (F.col("bad_lines") == 0))


def attach_truth(test_units: DataFrame, truth: DataFrame, cap: int = config.RUL_CAP) -> DataFrame:
    """Pair the k-th test unit of each dataset with its k-th truth line.

    `test_units` has (dataset, unit_id); `truth` has (dataset, sample_index,
    rul). Datasets whose line count differs from their unit count return no
    rows (see `truth_alignment`). `actual_rul` is the truth clipped to [0, cap].
    """
    units = sample_index(test_units.select("dataset", "unit_id").distinct())
    counts_u = units.groupBy("dataset").agg(F.count(F.lit(1)).alias("_nu"))
    counts_t = truth.groupBy("dataset").agg(F.count(F.lit(1)).alias("_nt"))
    # One row per dataset, so the set of matching datasets is safe to broadcast.
    matched = F.broadcast(counts_u.join(counts_t, "dataset").where(F.col("_nu") == F.col("_nt")).select("dataset"))
    paired = units.join(truth.select("dataset", "sample_index", F.col("rul").alias("truth_rul")), ["dataset", "sample_index"])
    paired = paired.join(matched, "dataset", "left_semi")
    return paired.select(
        "dataset",
        "sample_index",
        "unit_id",
        F.col("truth_rul").cast("int").alias("truth_rul"),
        F.col("truth_rul").cast("int").alias("_t"),
    ).withColumn("actual_rul", F.when(F.col("_t") < 0, F.lit(0)).when(F.col("_t") > cap, F.lit(cap)).otherwise(F.col("_t"))).drop("_t")

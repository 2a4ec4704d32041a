"""Profiles of the fleet telemetry: defects of deliveries, null columns, unit
counts and life statistics, and a single unit's history.

Every profile is a chain of grouped aggregates (each combined map-side before
its shuffle), so a unit holding a large share of the rows costs no more than
any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlife import config
from fleetlife.operators.sequence import POS, with_positions

DS = ("dataset", "split")
HOUR_MICROS = 3600 * 1_000_000


def telemetry_quality_report(deliveries: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Delivery and data defects of landing telemetry per dataset and split."""
    keys = list(config.ROW_KEYS)
    per_delivery = deliveries.groupBy(*keys, "ingested_at").agg(F.count(F.lit(1)).alias("_rows"))
    per_key = per_delivery.groupBy(*keys).agg(F.count(F.lit(1)).alias("_deliveries"), F.sum("_rows").alias("_rows"))
    per_unit = per_key.groupBy(*config.UNIT_KEYS).agg(
        F.count(F.lit(1)).alias("_keys"),
        F.sum(F.col("_deliveries") - 1).alias("_extra"),
        F.count_if(F.col("_deliveries") > 1).alias("_corrected"),
        (F.max(config.ORDER_COL) - F.min(config.ORDER_COL) + 1).alias("_span"),
    )
    units = per_unit.groupBy(*DS).agg(
        F.sum("_keys").alias("keys"),
        F.count(F.lit(1)).alias("units"),
        F.sum("_corrected").alias("corrected_keys"),
        F.sum(F.col("_span") - F.col("_keys")).alias("gap_cycles"),
        F.sum(F.col("_keys") + F.col("_extra")).alias("_distinct_deliveries"),
    )
    delay = F.unix_micros(F.col("ingested_at").cast("timestamp")) - F.unix_micros(F.col("recorded_at").cast("timestamp"))
    cells = deliveries.groupBy(*DS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(sum((F.col(s).isNull().cast("long") for s in config.SENSORS), F.lit(0))).alias("null_cells"),
        F.sum(sum((F.isnan(F.col(s)).cast("long") for s in config.SENSORS), F.lit(0))).alias("nan_cells"),
        F.count_if(delay > F.lit(late_hours * HOUR_MICROS)).alias("late_rows"),
        (F.max(delay) / F.lit(float(HOUR_MICROS))).alias("max_delay_hours"),
    )
    out = cells.join(units, list(DS))
    return out.select(
        *DS,
        F.col("rows").cast("bigint"),
        F.col("keys").cast("bigint"),
        F.col("units").cast("bigint"),
        (F.col("rows") - F.col("_distinct_deliveries")).cast("bigint").alias("repeat_rows"),
        F.col("corrected_keys").cast("bigint"),
        F.col("null_cells").cast("bigint"),
        F.col("nan_cells").cast("bigint"),
        F.col("gap_cycles").cast("bigint"),
        F.col("late_rows").cast("bigint"),
        F.col("max_delay_hours").cast("double"),
    )


def drop_null_columns(deliveries: DataFrame, how: str = "any", columns=config.TELEMETRY_COLUMNS) -> DataFrame:
    """NULL counts (NaN counted as NULL) of each telemetry column per dataset and split.

    `dropped` marks the columns a loader drops: with how='any' those with any
    missing value, with how='all' those with only missing values.
    """
    if how not in ("any", "all"):
        raise ValueError("how must be 'any' or 'all'")

    def missing(c):
        col = F.col(c)
        return col.isNull() | F.isnan(col) if c in config.VALUE_COLUMNS else col.isNull()

    wide = deliveries.groupBy(*DS).agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(missing(c)).alias(c) for c in columns])
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("bigint").alias("null_count")) for c in columns])
    long = wide.select(*DS, F.col("rows").cast("bigint").alias("rows"), F.inline(entries))
    dropped = F.col("null_count") > 0 if how == "any" else F.col("null_count") == F.col("rows")
    return long.select(*DS, "column", "null_count", "rows", dropped.alias("dropped"))


def approx_units_per_dataset(deliveries: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and a HyperLogLog++ estimate of distinct units per dataset and split.

    The sketch merges map-side, so no task sees all unit ids. `rsd` is the
    standard deviation of its relative error: at 0.01 a 5% error bound lies
    five deviations out.
    """
    return deliveries.groupBy(*DS).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct("unit_id", rsd).cast("bigint").alias("approx_units"),
    )


def unit_history(telemetry: DataFrame, dataset: str, split: str, unit_id: int) -> DataFrame:
    """One unit's rows in cycle order, numbered from 1; positions are computed
    per cycle range, so the longest unit is split across tasks like any other."""
    one = telemetry.where((F.col("dataset") == dataset) & (F.col("split") == split) & (F.col("unit_id") == unit_id))
    ranked = with_positions(one)
    return ranked.select(F.col(POS).alias("position"), *config.TELEMETRY_COLUMNS)


def fleet_summary(telemetry: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Rows, units and unit life statistics per dataset and split, with the catalogue's conditions."""
    units = telemetry.groupBy(*config.UNIT_KEYS).agg(F.count(F.lit(1)).alias("_rows"), F.max(config.ORDER_COL).alias("_life"))
    per = units.groupBy(*DS).agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("units"),
        F.min("_life").cast("int").alias("min_life"),
        F.max("_life").cast("int").alias("max_life"),
        F.avg("_life").alias("mean_life"),
    )
    cat = catalogue.select("dataset", F.col("operating_conditions").cast("int"), F.col("fault_modes").cast("int"))
    out = per.join(F.broadcast(cat), "dataset", "left")
    return out.select(
        *DS, "operating_conditions", "fault_modes", "rows", "units", "min_life", "max_life", "mean_life", F.lit(len(config.TELEMETRY_COLUMNS)).alias("n_columns")
    )


def filter_fleet(df: DataFrame, dataset: str | None = None, unit_id: int | None = None, status: str | None = None) -> DataFrame:
    """Rows of one dataset, one unit's history or one health status; unset arguments do not filter.

    Equality predicates on plain columns, so they reach the Parquet scan.
    """
    for name, value in (("dataset", dataset), ("unit_id", unit_id), ("status", status)):
        if value is not None:
            df = df.where(F.col(name) == F.lit(value))
    return df


def first_samples(df: DataFrame, n: int, offset: int = 0, order=("sample_index",), group=("run_id",)) -> DataFrame:
    """Rows at positions offset+1 .. offset+n of each group in `order`, with `position`.

    A rank filter over a partitioned window, which Spark limits per partition
    before the shuffle, so each task keeps at most offset+n rows per group.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn("position", F.row_number().over(w).cast("bigint"))
    return ranked.where((F.col("position") > offset) & (F.col("position") <= offset + n))


def sensor_trends(tails: DataFrame, sensors=config.KEPT_SENSORS) -> DataFrame:
    """Least-squares slope of each sensor's rolling mean over the given rows of each unit, steepest first.

    `tails` has the row keys and the scaled rolling means of each unit's recent
    rows. Slopes are per cycle, so a gap counts its missing cycles; rows without a
    value are left out, and fewer than two points have no slope. A unit's sensors
    are ranked by the size of the slope, those without one last, ties by number.
    """
    unit = list(config.UNIT_KEYS)
    means = tails.select(*unit, F.col("time_cycles").cast("double").alias("x"), *[F.col(f"{s}_roll_mean").alias(s) for s in sensors])
    points = means.unpivot([*unit, "x"], list(sensors), "sensor", "y")
    # Adding 0.0 turns a rounded -0.0 into 0.0.
    slope = F.when(F.count("y") > 1, F.round(F.regr_slope("y", "x"), 9) + F.lit(0.0))
    trends = points.groupBy(*unit, "sensor").agg(F.count("y").alias("points"), slope.alias("slope"))
    number = F.substring_index("sensor", "_", -1).cast("int")
    steepest = Window.partitionBy(*unit).orderBy(F.abs("slope").desc_nulls_last(), number)
    return trends.withColumn("rank", F.row_number().over(steepest).cast("int"))

"""Accuracy, bias and distribution reports of scored test samples.

Input is a predictions table `(run_id, dataset, sample_index, actual_rul,
predicted_rul)`: one model run scores each test sample once. Exported copies
of a row are counted once and unscored rows (NULL prediction) are left out of
every statistic. All reports are grouped aggregates with partial aggregation,
so a run with very many samples never sits in a single task; per-run
statistics are joined back instead of computed with a run-wide window.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlife import config
from fleetlife.functions import health_status, residual, round_half_even

RUN = "run_id"


def distinct_predictions(pred: DataFrame) -> DataFrame:
    """Rows repeated in (run_id, sample_index) are identical copies: keep one."""
    return pred.dropDuplicates([RUN, "sample_index"])


def scored(pred: DataFrame) -> DataFrame:
    """Distinct scored samples with their residual (actual minus predicted)."""
    d = distinct_predictions(pred).where(F.col("predicted_rul").isNotNull())
    return d.withColumn("residual", residual("actual_rul", "predicted_rul"))


def with_status(df: DataFrame, critical=config.CRITICAL_RUL, warning=config.WARNING_RUL) -> DataFrame:
    return df.withColumn("status", health_status("predicted_rul", critical, warning))


def _limited(df: DataFrame, limit: int | None) -> DataFrame:
    return df if limit is None else df.where(F.col("sample_index") < limit)


def r2_score(n, sse, var_pop_actual):
    """1 - SSE / SST with SST = n * var_pop(actual); constant truth gives 1 for a
    perfect fit and 0 otherwise; a single sample gives NULL. Not squared correlation."""
    return (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(var_pop_actual == 0, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - sse / (n * var_pop_actual))
    )


def regression_metrics(pred: DataFrame) -> DataFrame:
    """RMSE, MAE and R-squared per run over all its scored samples."""
    s = scored(pred)
    r = F.col("residual")
    agg = s.groupBy(RUN).agg(
        F.first("dataset").alias("dataset"),
        F.count(F.lit(1)).alias("n"),
        F.avg(r * r).alias("_mse"),
        F.avg(F.abs(r)).alias("mae"),
        F.sum(r * r).alias("_sse"),
        F.var_pop(F.col("actual_rul").cast("double")).alias("_var"),
    )
    return agg.select(RUN, "dataset", "n", F.sqrt("_mse").alias("rmse"), "mae", r2_score(F.col("n"), F.col("_sse"), F.col("_var")).alias("r2"))


def bias_columns(mean, std):
    """Bias direction and strength: Underestimation when mean > 0; Low when |mean| < std / 2."""
    bias_type = F.when(mean > 0, F.lit("Underestimation")).otherwise(F.lit("Overestimation"))
    strength = F.when(F.abs(mean) < F.lit(0.5) * std, F.lit("Low")).otherwise(F.lit("High"))
    return bias_type, strength


def bias_analysis(pred: DataFrame) -> DataFrame:
    """Mean and population std of residuals per run, with bias type and strength."""
    agg = scored(pred).groupBy(RUN).agg(F.avg("residual").alias("mean_residual"), F.stddev_pop("residual").alias("std_residual"))
    bias_type, strength = bias_columns(F.col("mean_residual"), F.col("std_residual"))
    return agg.select(RUN, "mean_residual", "std_residual", bias_type.alias("bias_type"), strength.alias("bias_strength"))


def prediction_labels(pred: DataFrame, decimals: int = 2) -> DataFrame:
    """Every distinct sample with status, residual and a rounded display value; unscored rows kept with NULLs."""
    d = distinct_predictions(pred)
    return d.select(
        RUN,
        F.col("sample_index").cast("bigint").alias("sample_index"),
        F.col("actual_rul").cast("int").alias("actual_rul"),
        F.col("predicted_rul").cast("double").alias("predicted_rul"),
        round_half_even(F.col("predicted_rul"), decimals).alias("predicted_rul_2dp"),
        residual("actual_rul", "predicted_rul").alias("residual"),
        health_status("predicted_rul").alias("status"),
    )


def status_distribution(pred: DataFrame, limit: int | None = None) -> DataFrame:
    """Units and share per status and run, ranked largest first (ties by status name)."""
    s = with_status(_limited(scored(pred), limit))
    counts = s.groupBy(RUN, "status").agg(F.count(F.lit(1)).alias("units"))
    totals = counts.groupBy(RUN).agg(F.sum("units").alias("_total"))
    ranked = counts.join(totals, RUN).withColumn(
        "rank", F.row_number().over(Window.partitionBy(RUN).orderBy(F.desc("units"), F.asc("status"))).cast("int")
    )
    return ranked.select(RUN, "status", "units", (F.col("units") / F.col("_total")).alias("share"), "rank")


def histogram(values: DataFrame, value_col: str, bins: int, group: str = RUN) -> DataFrame:
    """Equal-width counts of `value_col` per group over [min, max], empty bins included.

    Bin b (1..bins) holds [lower, upper); the last bin also holds the maximum.
    A constant column spans value - 0.5 to value + 0.5.
    """
    v = values.where(F.col(value_col).isNotNull())
    stats = v.groupBy(group).agg(F.min(value_col).alias("_lo"), F.max(value_col).alias("_hi"))
    stats = stats.select(
        group,
        F.when(F.col("_lo") == F.col("_hi"), F.col("_lo") - 0.5).otherwise(F.col("_lo")).alias("_lo"),
        F.when(F.col("_lo") == F.col("_hi"), F.col("_hi") + 0.5).otherwise(F.col("_hi")).alias("_hi"),
    ).withColumn("_width", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    b = F.floor((F.col(value_col) - F.col("_lo")) / F.col("_width")) + 1
    binned = v.join(stats, group).select(group, F.least(b, F.lit(bins)).cast("int").alias("bin"))
    counts = binned.groupBy(group, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select(group, "_lo", "_width", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    out = grid.join(counts, [group, "bin"], "left")
    return out.select(
        group,
        "bin",
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_width")).alias("lower"),
        (F.col("_lo") + F.col("bin") * F.col("_width")).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )


def residual_histogram(pred: DataFrame, bins: int = 40) -> DataFrame:
    """Residuals of each run in `bins` equal-width bins."""
    return histogram(scored(pred), "residual", bins)


def prediction_histogram(pred: DataFrame, bins: int = 25) -> DataFrame:
    """Unrounded predictions of each run in `bins` equal-width bins."""
    return histogram(scored(pred), "predicted_rul", bins)


def residual_density(pred: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density of each run's residuals on `points` grid points.

    Bandwidth is Scott's rule, h = s * n^(-1/5) with the sample std s; the grid
    spans the smallest to the largest residual. Every residual adds its kernel
    value at each grid point and a grouped sum by (run, point) combines them
    map-side, so the work is linear in the samples. Runs with n < 2 or s = 0
    give no rows.
    """
    s = scored(pred)
    stats = s.groupBy(RUN).agg(
        F.count(F.lit(1)).alias("_n"),
        F.stddev_samp("residual").alias("_s"),
        F.min("residual").alias("_lo"),
        F.max("residual").alias("_hi"),
    ).where((F.col("_n") >= 2) & (F.col("_s") > 0))
    stats = stats.withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    step = (F.col("_hi") - F.col("_lo")) / F.lit(float(points - 1))
    norm = F.lit(1.0 / math.sqrt(2 * math.pi))
    kernels = s.join(stats, RUN).select(
        RUN,
        "_n",
        "_h",
        "_lo",
        step.alias("_step"),
        F.posexplode(
            F.transform(
                F.sequence(F.lit(0), F.lit(points - 1)),
                lambda i: F.exp(-F.pow((F.col("_lo") + i * step - F.col("residual")) / F.col("_h"), 2) / 2),
            )
        ).alias("point", "_k"),
    )
    dens = kernels.groupBy(RUN, "point").agg(
        F.sum("_k").alias("_sum"), F.first("_n").alias("_n"), F.first("_h").alias("_h"), F.first("_lo").alias("_lo"), F.first("_step").alias("_step")
    )
    return dens.select(
        RUN,
        F.col("point").cast("int").alias("point"),
        (F.col("_lo") + F.col("point") * F.col("_step")).alias("x"),
        (F.col("_sum") / F.col("_n") / F.col("_h") * norm).alias("density"),
    )


def status_box_stats(pred: DataFrame) -> DataFrame:
    """Quartiles, whiskers, outliers, mean and population std of the two-decimal
    predictions per run and status (status from the unrounded value).

    Quartiles use position p * (n - 1) with linear interpolation. `percentile`
    keeps one counter per distinct value, and values rounded to two decimals
    have a bounded number of distinct values, so the buffer stays small.
    """
    s = with_status(scored(pred)).withColumn("_v", round_half_even(F.col("predicted_rul"), 2))
    g = [RUN, "status"]
    q = s.groupBy(*g).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("_v", [0.25, 0.5, 0.75]).alias("_q"),
        F.avg("_v").alias("mean"),
        F.stddev_pop("_v").alias("std"),
    ).select(*g, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"), "mean", "std")
    q = q.withColumn("_iqr", F.col("q3") - F.col("q1"))
    q = q.withColumn("_lo", F.col("q1") - 1.5 * F.col("_iqr")).withColumn("_hi", F.col("q3") + 1.5 * F.col("_iqr"))
    inside = (F.col("_v") >= F.col("_lo")) & (F.col("_v") <= F.col("_hi"))
    w = s.join(q.select(*g, "_lo", "_hi"), g).groupBy(*g).agg(
        F.min(F.when(inside, F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("_v"))).alias("upper_whisker"),
        F.count_if(~inside).alias("outliers"),
    )
    return q.join(w, g).select(*g, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", F.col("outliers").cast("bigint"), "mean", "std")


def parity_series(pred: DataFrame, limit: int | None = None) -> DataFrame:
    """Actual and predicted pairs per run with the ends of the ideal diagonal."""
    s = _limited(scored(pred), limit)
    ends = s.groupBy(RUN).agg(F.min("actual_rul").cast("int").alias("line_lo"), F.max("actual_rul").cast("int").alias("line_hi"))
    return s.join(ends, RUN).select(
        RUN, F.col("sample_index").cast("bigint"), F.col("actual_rul").cast("int"), F.col("predicted_rul").cast("double"), "line_lo", "line_hi"
    )


def residual_trend(pred: DataFrame, n: int = 100, offset: int = 0) -> DataFrame:
    """Samples at positions offset+1 .. offset+n of each run, in sample order.

    The filter on `row_number` lets Spark keep only offset+n rows per run in
    each partition before the shuffle.
    """
    s = scored(pred)
    ranked = s.withColumn("position", F.row_number().over(Window.partitionBy(RUN).orderBy("sample_index")).cast("bigint"))
    kept = ranked.where((F.col("position") <= offset + n) & (F.col("position") > offset))
    return kept.select(RUN, "position", F.col("sample_index").cast("bigint"), F.col("actual_rul").cast("int"), "predicted_rul", "residual")


def units_in_status(pred: DataFrame, run_id: str, status: str) -> DataFrame:
    """Scored samples of one run whose status equals `status` (exact upper case)."""
    s = with_status(scored(pred).where(F.col(RUN) == run_id))
    return s.where(F.col("status") == status).select(F.col("sample_index").cast("bigint"), F.col("actual_rul").cast("int"), "predicted_rul")


def evaluate_run(pred: DataFrame, cap: int = config.RUL_CAP) -> DataFrame:
    """One summary row per run: accuracy, bias, status counts and predictions above the cap."""
    d = distinct_predictions(pred)
    unscored = d.groupBy(RUN).agg(F.count_if(F.col("predicted_rul").isNull()).alias("n_unscored"), F.first("dataset").alias("dataset"))
    s = with_status(scored(pred))
    r = F.col("residual")
    agg = s.groupBy(RUN).agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.avg(r * r).alias("_mse"),
        F.avg(F.abs(r)).alias("mae"),
        F.sum(r * r).alias("_sse"),
        F.var_pop(F.col("actual_rul").cast("double")).alias("_var"),
        F.avg(r).alias("mean_residual"),
        F.stddev_pop(r).alias("std_residual"),
        F.count_if(F.col("status") == "CRITICAL").alias("n_critical"),
        F.count_if(F.col("status") == "WARNING").alias("n_warning"),
        F.count_if(F.col("status") == "NORMAL").alias("n_normal"),
        F.count_if(F.col("predicted_rul") > cap).alias("n_above_cap"),
    )
    out = unscored.join(agg, RUN, "left")
    bias_type, strength = bias_columns(F.col("mean_residual"), F.col("std_residual"))
    zero = F.lit(0).cast("bigint")
    return out.select(
        RUN,
        "dataset",
        F.coalesce("n_scored", zero).alias("n_scored"),
        F.col("n_unscored").cast("bigint"),
        F.sqrt("_mse").alias("rmse"),
        "mae",
        r2_score(F.col("n_scored"), F.col("_sse"), F.col("_var")).alias("r2"),
        "mean_residual",
        "std_residual",
        F.when(F.col("n_scored").isNotNull(), bias_type).alias("bias_type"),
        F.when(F.col("n_scored").isNotNull(), strength).alias("bias_strength"),
        *[F.coalesce(c, zero).alias(c) for c in ("n_critical", "n_warning", "n_normal", "n_above_cap")],
    )


def run_leaderboard(metrics: DataFrame) -> DataFrame:
    """Rank runs within each dataset by RMSE (ties by run_id) with the gap to the best."""
    w = Window.partitionBy("dataset")
    return metrics.select(
        "dataset",
        RUN,
        F.row_number().over(w.orderBy("rmse", RUN)).cast("int").alias("rank"),
        "rmse",
        "mae",
        "r2",
        (F.col("rmse") - F.min("rmse").over(w)).alias("rmse_gap"),
    )


def approx_residual_quantiles(pred: DataFrame, probabilities=(0.05, 0.25, 0.5, 0.75, 0.95), accuracy: int = 10000) -> DataFrame:
    """Residual percentiles per run from a mergeable sketch (rank error about n / accuracy)."""
    s = scored(pred)
    agg = s.groupBy(RUN).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("residual", list(probabilities), accuracy).alias("_q"),
    )
    ps = F.array(*[F.lit(float(p)) for p in probabilities])
    return agg.select(RUN, "n", F.arrays_zip(ps.alias("p"), F.col("_q").alias("value")).alias("_z")).select(
        RUN, F.inline("_z"), "n"
    ).select(RUN, F.col("p").cast("double"), "n", F.col("value").cast("double"))

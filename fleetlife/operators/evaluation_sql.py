"""DuckDB statements that restate the evaluation reports over `rul_predictions`.

They are independent restatements used to test the Spark operators: each
reads the landing table registered as a view of the same name.
"""

# Distinct predictions (copies counted once) and the scored samples with residuals.
SCORED_SAMPLES_CTE = """
WITH p AS (
  SELECT run_id, dataset, sample_index, actual_rul, predicted_rul
  FROM rul_predictions
  QUALIFY row_number() OVER (PARTITION BY run_id, sample_index ORDER BY scored_at) = 1
),
s AS (
  SELECT *, actual_rul - predicted_rul AS residual,
         CASE WHEN predicted_rul <= 20 THEN 'CRITICAL' WHEN predicted_rul <= 50 THEN 'WARNING' ELSE 'NORMAL' END AS status
  FROM p WHERE predicted_rul IS NOT NULL
)
"""

REGRESSION_METRICS_SQL = SCORED_SAMPLES_CTE + """,
m AS (SELECT run_id, avg(actual_rul) AS mean_actual FROM s GROUP BY run_id)
SELECT s.run_id, any_value(dataset) AS dataset, count(*) AS n,
       sqrt(avg(residual * residual)) AS rmse, avg(abs(residual)) AS mae,
       CASE WHEN count(*) < 2 THEN NULL
            WHEN sum((actual_rul - mean_actual) ^ 2) = 0 THEN CASE WHEN sum(residual * residual) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum(residual * residual) / sum((actual_rul - mean_actual) ^ 2) END AS r2
FROM s JOIN m USING (run_id) GROUP BY s.run_id
"""

BIAS_ANALYSIS_SQL = SCORED_SAMPLES_CTE + """
SELECT run_id, mean_residual, std_residual,
       CASE WHEN mean_residual > 0 THEN 'Underestimation' ELSE 'Overestimation' END AS bias_type,
       CASE WHEN abs(mean_residual) < 0.5 * std_residual THEN 'Low' ELSE 'High' END AS bias_strength
FROM (SELECT run_id, avg(residual) AS mean_residual, stddev_pop(residual) AS std_residual FROM s GROUP BY run_id)
"""

PREDICTION_LABELS_SQL = """
SELECT run_id, sample_index, actual_rul, predicted_rul,
       round_even(predicted_rul * 100, 0) / 100 AS predicted_rul_2dp,
       actual_rul - predicted_rul AS residual,
       CASE WHEN predicted_rul IS NULL THEN NULL WHEN predicted_rul <= 20 THEN 'CRITICAL'
            WHEN predicted_rul <= 50 THEN 'WARNING' ELSE 'NORMAL' END AS status
FROM rul_predictions
QUALIFY row_number() OVER (PARTITION BY run_id, sample_index ORDER BY scored_at) = 1
"""

STATUS_DISTRIBUTION_SQL = SCORED_SAMPLES_CTE + """
SELECT run_id, status, units, units / sum(units) OVER (PARTITION BY run_id) AS share,
       row_number() OVER (PARTITION BY run_id ORDER BY units DESC, status) AS rank
FROM (SELECT run_id, status, count(*) AS units FROM s GROUP BY ALL)
"""


def histogram_sql(value: str, bins: int) -> str:
    """Equal-width bins of `value` per run, empty bins included."""
    return SCORED_SAMPLES_CTE + f""",
r AS (SELECT run_id, min({value}) AS lo0, max({value}) AS hi0 FROM s GROUP BY run_id),
b AS (SELECT run_id, CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r),
g AS (SELECT run_id, lo, (hi - lo) / {bins} AS w, unnest(range(1, {bins + 1})) AS bin FROM b),
c AS (SELECT s.run_id, least(floor(({value} - lo) / ((hi - lo) / {bins})) + 1, {bins}) AS bin, count(*) AS n
      FROM s JOIN b USING (run_id) GROUP BY ALL)
SELECT g.run_id, g.bin, lo + (g.bin - 1) * w AS lower, lo + g.bin * w AS upper, coalesce(c.n, 0) AS count
FROM g LEFT JOIN c ON g.run_id = c.run_id AND g.bin = c.bin
"""


RESIDUAL_HISTOGRAM_SQL = histogram_sql("residual", 40)
PREDICTION_HISTOGRAM_SQL = histogram_sql("predicted_rul", 25)

RESIDUAL_DENSITY_SQL = SCORED_SAMPLES_CTE + """,
st AS (SELECT run_id, count(*) AS n, stddev_samp(residual) AS sd, min(residual) AS lo, max(residual) AS hi
       FROM s GROUP BY run_id HAVING count(*) >= 2 AND stddev_samp(residual) > 0),
g AS (SELECT run_id, n, sd * pow(n, -0.2) AS h, unnest(range(0, 200)) AS point, lo, hi FROM st)
SELECT g.run_id, g.point, lo + point * (hi - lo) / 199 AS x,
       avg(exp(-0.5 * pow((lo + point * (hi - lo) / 199 - residual) / h, 2))) / (h * sqrt(2 * pi())) AS density
FROM g JOIN s USING (run_id) GROUP BY g.run_id, g.point, lo, hi, h
"""

STATUS_BOX_STATS_SQL = SCORED_SAMPLES_CTE + """,
v AS (SELECT run_id, status, round_even(predicted_rul * 100, 0) / 100 AS v FROM s),
q AS (SELECT run_id, status, count(*) AS n,
             quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3,
             avg(v) AS mean, stddev_pop(v) AS std
      FROM v GROUP BY ALL)
SELECT q.run_id, q.status, n, q1, median, q3,
       min(v) FILTER (WHERE v BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS lower_whisker,
       max(v) FILTER (WHERE v BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS outliers,
       mean, std
FROM q JOIN v USING (run_id, status) GROUP BY q.run_id, q.status, n, q1, median, q3, mean, std
"""

PARITY_SERIES_SQL = SCORED_SAMPLES_CTE + """
SELECT run_id, sample_index, actual_rul, predicted_rul,
       min(actual_rul) OVER (PARTITION BY run_id) AS line_lo, max(actual_rul) OVER (PARTITION BY run_id) AS line_hi
FROM s
"""

RESIDUAL_TREND_SQL = SCORED_SAMPLES_CTE + """
SELECT run_id, position, sample_index, actual_rul, predicted_rul, residual
FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY sample_index) AS position FROM s)
WHERE position <= 100
"""

EVALUATE_RUN_SQL = """
WITH p AS (
  SELECT run_id, dataset, sample_index, actual_rul, predicted_rul FROM rul_predictions
  QUALIFY row_number() OVER (PARTITION BY run_id, sample_index ORDER BY scored_at) = 1
),
s AS (SELECT *, actual_rul - predicted_rul AS r FROM p WHERE predicted_rul IS NOT NULL),
m AS (SELECT run_id, avg(actual_rul) AS ma FROM s GROUP BY run_id),
a AS (
  SELECT s.run_id, count(*) AS n_scored, sqrt(avg(r * r)) AS rmse, avg(abs(r)) AS mae,
         CASE WHEN count(*) < 2 THEN NULL
              WHEN sum((actual_rul - ma) ^ 2) = 0 THEN CASE WHEN sum(r * r) = 0 THEN 1.0 ELSE 0.0 END
              ELSE 1 - sum(r * r) / sum((actual_rul - ma) ^ 2) END AS r2,
         avg(r) AS mean_residual, stddev_pop(r) AS std_residual,
         count(*) FILTER (WHERE predicted_rul <= 20) AS n_critical,
         count(*) FILTER (WHERE predicted_rul > 20 AND predicted_rul <= 50) AS n_warning,
         count(*) FILTER (WHERE predicted_rul > 50) AS n_normal,
         count(*) FILTER (WHERE predicted_rul > 125) AS n_above_cap
  FROM s JOIN m USING (run_id) GROUP BY s.run_id
),
u AS (SELECT run_id, any_value(dataset) AS dataset, count(*) FILTER (WHERE predicted_rul IS NULL) AS n_unscored FROM p GROUP BY run_id)
SELECT u.run_id, u.dataset, coalesce(n_scored, 0) AS n_scored, n_unscored, rmse, mae, r2, mean_residual, std_residual,
       CASE WHEN n_scored IS NULL THEN NULL WHEN mean_residual > 0 THEN 'Underestimation' ELSE 'Overestimation' END AS bias_type,
       CASE WHEN n_scored IS NULL THEN NULL WHEN abs(mean_residual) < 0.5 * std_residual THEN 'Low' ELSE 'High' END AS bias_strength,
       coalesce(n_critical, 0) AS n_critical, coalesce(n_warning, 0) AS n_warning,
       coalesce(n_normal, 0) AS n_normal, coalesce(n_above_cap, 0) AS n_above_cap
FROM u LEFT JOIN a USING (run_id)
"""

RUN_LEADERBOARD_SQL = f"""
WITH m AS ({REGRESSION_METRICS_SQL})
SELECT dataset, run_id, row_number() OVER (PARTITION BY dataset ORDER BY rmse, run_id) AS rank,
       rmse, mae, r2, rmse - min(rmse) OVER (PARTITION BY dataset) AS rmse_gap
FROM m
"""

UNITS_IN_STATUS_SQL = SCORED_SAMPLES_CTE + """
SELECT sample_index, actual_rul, predicted_rul FROM s
WHERE run_id = (SELECT min(run_id) FROM rul_predictions) AND status = 'CRITICAL'
"""

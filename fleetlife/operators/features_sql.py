"""DuckDB statements that restate the telemetry jobs over `engine_cycles`.

Independent restatements used to test the Spark operators: whole-unit
windows, window functions over the full table and plain joins, which are
fine for a single-process check of small tables.
"""

from fleetlife import config

_VALUES = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in config.VALUE_COLUMNS)
_MAX_VALUES = ", ".join(f"max({c}) AS {c}" for c in config.VALUE_COLUMNS)
_UNIT = "dataset, split, unit_id"
_ROLL = f"PARTITION BY {_UNIT} ORDER BY time_cycles ROWS BETWEEN 4 PRECEDING AND CURRENT ROW"

# Curated telemetry: NaN as NULL, latest ingested_at per key, non-null values merged among ties.
CURATED_TELEMETRY_CTE = f"""
WITH d AS (
  SELECT dataset, split, unit_id, time_cycles, {_VALUES}, recorded_at, ingested_at FROM engine_cycles
),
l AS (
  SELECT * FROM d
  QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY dataset, split, unit_id, time_cycles)
),
t AS (
  SELECT dataset, split, unit_id, time_cycles, {_MAX_VALUES}, max(recorded_at) AS recorded_at, max(ingested_at) AS ingested_at
  FROM l GROUP BY dataset, split, unit_id, time_cycles
)
"""

CURATED_TELEMETRY_SQL = CURATED_TELEMETRY_CTE + "SELECT * FROM t"

UNIT_LIFETIMES_SQL = CURATED_TELEMETRY_CTE + f"""
SELECT {_UNIT}, min(time_cycles) AS first_cycle, max(time_cycles) AS last_cycle, count(*) AS n_rows
FROM t GROUP BY {_UNIT}
"""

RUL_LABELS_SQL = CURATED_TELEMETRY_CTE + f"""
SELECT {_UNIT}, time_cycles, least(max(time_cycles) OVER (PARTITION BY {_UNIT}) - time_cycles, 125) AS rul
FROM t WHERE split = 'train'
"""

_ROLLING = ", ".join(
    f"avg({s}) OVER ({_ROLL}) AS {s}_roll_mean, coalesce(stddev_samp({s}) OVER ({_ROLL}), 0) AS {s}_roll_std" for s in config.KEPT_SENSORS
)

# Rolling features of every curated row, with the unit's last cycle and row position.
ROLLED_CTE = CURATED_TELEMETRY_CTE + f""",
r AS (
  SELECT {_UNIT}, time_cycles, {", ".join(config.SETTINGS + config.KEPT_SENSORS)}, {_ROLLING},
         row_number() OVER (PARTITION BY {_UNIT} ORDER BY time_cycles) AS pos,
         count(*) OVER (PARTITION BY {_UNIT}) AS n_rows,
         max(time_cycles) OVER (PARTITION BY {_UNIT}) AS last_cycle
  FROM t
)
"""

ROLLING_FEATURES_SQL = ROLLED_CTE + f"SELECT {_UNIT}, time_cycles, {', '.join(config.rolling_columns())} FROM r"

_BOUNDS = " UNION ALL ".join(
    f"SELECT dataset, '{f}' AS feature, {i} AS feature_index, min({f}) AS data_min, max({f}) AS data_max FROM r WHERE split = 'train' GROUP BY dataset"
    for i, f in enumerate(config.FEATURES)
)

MINMAX_SCALER_SQL = ROLLED_CTE + _BOUNDS

_BOUND_COLS = ", ".join(
    f"min({f}) AS {f}__lo, CASE WHEN max({f}) = min({f}) THEN 1 ELSE max({f}) - min({f}) END AS {f}__rg" for f in config.FEATURES
)
_SCALED = ", ".join(f"({f} - b.{f}__lo) / b.{f}__rg AS {f}" for f in config.FEATURES)

# Scaled features of every row with the train bounds of its dataset.
PREPARED_CTE = ROLLED_CTE + f""",
b AS (SELECT dataset, {_BOUND_COLS} FROM r WHERE split = 'train' GROUP BY dataset),
f AS (
  SELECT r.dataset, r.split, r.unit_id, r.time_cycles,
         CASE WHEN r.split = 'train' THEN least(last_cycle - r.time_cycles, 125) END AS rul,
         {_SCALED}, pos, n_rows
  FROM r JOIN b USING (dataset)
)
"""

PREPARED_FEATURES_SQL = PREPARED_CTE + f"SELECT dataset, split, unit_id, time_cycles, rul, {', '.join(config.FEATURES)} FROM f"

_MEANS = " UNION ALL ".join(
    f"SELECT dataset, split, unit_id, time_cycles, '{s}' AS sensor, {i} AS number, {s}_roll_mean AS y FROM f WHERE pos > n_rows - 30"
    for i, s in zip(config.KEPT_SENSOR_IDS, config.KEPT_SENSORS)
)

# Slope of each sensor over the last 30 rows of each unit, from centred points.
SENSOR_TREND_SQL = PREPARED_CTE + f""",
p AS ({_MEANS}),
c AS (
  SELECT *, time_cycles - avg(time_cycles) FILTER (WHERE y IS NOT NULL) OVER u AS dx, y - avg(y) OVER u AS dy
  FROM p WINDOW u AS (PARTITION BY dataset, split, unit_id, sensor)
),
s AS (
  SELECT dataset, split, unit_id, sensor, number, count(y) AS points,
         CASE WHEN count(y) > 1 THEN round(sum(dx * dy) / sum(dx * dx) FILTER (WHERE y IS NOT NULL), 9) END AS slope
  FROM c GROUP BY ALL
)
SELECT dataset, split, unit_id, sensor, points, slope,
       row_number() OVER (PARTITION BY dataset, split, unit_id ORDER BY abs(slope) DESC NULLS LAST, number) AS rank
FROM s
"""

_ROW_LIST = "[" + ", ".join(config.FEATURES) + "]"
_ZERO_ROW = "[" + ", ".join("0.0::DOUBLE" for _ in config.FEATURES) + "]"

TRAINING_WINDOWS_CTE = PREPARED_CTE + f""",
tw AS (
  SELECT dataset, split, unit_id, time_cycles AS end_cycle, rul, pos,
         list({_ROW_LIST}) OVER (PARTITION BY {_UNIT} ORDER BY time_cycles ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS "window"
  FROM f WHERE split = 'train'
  QUALIFY pos >= 30
),
lw AS (
  SELECT dataset, split, unit_id, max(time_cycles) AS end_cycle, count(*) AS n_real,
         list_concat(list_transform(range(30 - count(*)), lambda x: {_ZERO_ROW}), list({_ROW_LIST} ORDER BY time_cycles)) AS "window"
  FROM f WHERE split = 'test' AND pos > n_rows - 30 GROUP BY dataset, split, unit_id
)
"""

TRAINING_WINDOWS_SQL = TRAINING_WINDOWS_CTE + 'SELECT dataset, unit_id, end_cycle, "window", rul FROM tw'

LAST_WINDOWS_SQL = TRAINING_WINDOWS_CTE + 'SELECT dataset, unit_id, end_cycle, n_real, "window" FROM lw'

VALIDATION_SPLIT_SQL = TRAINING_WINDOWS_CTE + """
SELECT dataset, unit_id, end_cycle, position, position >= floor(0.85 * n) AS is_validation
FROM (SELECT dataset, unit_id, end_cycle,
             row_number() OVER (PARTITION BY dataset ORDER BY unit_id, end_cycle) - 1 AS position,
             count(*) OVER (PARTITION BY dataset) AS n FROM tw)
"""

# Reference model: max(0, 250 * (1 - mean of the non-null window values)).
REFERENCE_PREDICTIONS_SQL = TRAINING_WINDOWS_CTE + """,
w AS (SELECT dataset, split, unit_id, end_cycle, "window" FROM tw UNION ALL SELECT dataset, split, unit_id, end_cycle, "window" FROM lw),
m AS (SELECT dataset, split, unit_id, end_cycle, list_avg(flatten("window")) AS mean FROM w)
SELECT dataset, split, unit_id, end_cycle, CASE WHEN mean IS NULL THEN NULL ELSE greatest(0, 250 * (1 - mean)) END AS predicted_rul FROM m
"""

# Truth lines numbered per dataset by (file_name, line_no) after cleaning.
TRUTH_CTE = """
tl AS (
  SELECT DISTINCT file_name, line_no, line FROM rul_truth_lines
),
tc AS (
  SELECT regexp_extract(file_name, 'RUL_(FD[0-9]+)\\.txt$', 1) AS dataset, file_name, line_no,
         regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS clean FROM tl
),
truth AS (
  SELECT dataset, row_number() OVER (PARTITION BY dataset ORDER BY file_name, line_no) - 1 AS sample_index,
         CASE WHEN regexp_full_match(clean, '[+-]?[0-9]+') THEN TRY_CAST(clean AS INTEGER) END AS rul, file_name, line_no
  FROM tc WHERE dataset <> '' AND clean <> ''
)
"""

TRUTH_SQL = "WITH " + TRUTH_CTE + "SELECT * FROM truth"

SCORED_TEST_UNITS_SQL = TRAINING_WINDOWS_CTE + "," + TRUTH_CTE + """,
units AS (SELECT dataset, unit_id, row_number() OVER (PARTITION BY dataset ORDER BY unit_id) - 1 AS sample_index FROM lw),
ok AS (
  SELECT u.dataset FROM (SELECT dataset, count(*) AS n FROM units GROUP BY dataset) u
  JOIN (SELECT dataset, count(*) AS n FROM truth GROUP BY dataset) c ON u.dataset = c.dataset AND u.n = c.n
),
p AS (
  SELECT dataset, unit_id, CASE WHEN list_avg(flatten("window")) IS NULL THEN NULL
                                ELSE greatest(0, 250 * (1 - list_avg(flatten("window")))) END AS predicted_rul FROM lw
)
SELECT units.dataset, units.sample_index, units.unit_id,
       CASE WHEN truth.rul < 0 THEN 0 WHEN truth.rul > 125 THEN 125 ELSE truth.rul END AS actual_rul,
       p.predicted_rul,
       CASE WHEN truth.rul < 0 THEN 0 WHEN truth.rul > 125 THEN 125 ELSE truth.rul END - p.predicted_rul AS residual,
       CASE WHEN p.predicted_rul IS NULL THEN NULL WHEN p.predicted_rul <= 20 THEN 'CRITICAL'
            WHEN p.predicted_rul <= 50 THEN 'WARNING' ELSE 'NORMAL' END AS status
FROM units JOIN truth USING (dataset, sample_index) JOIN p USING (dataset, unit_id)
WHERE units.dataset IN (SELECT dataset FROM ok)
"""

UNIT_HISTORY_SQL = CURATED_TELEMETRY_CTE + f"""
SELECT row_number() OVER (ORDER BY time_cycles) AS position, {", ".join(config.TELEMETRY_COLUMNS)}
FROM t WHERE dataset = 'FD004' AND split = 'train' AND unit_id = 1
"""

_NULL_CELLS = " + ".join(f"({s} IS NULL)::BIGINT" for s in config.SENSORS)
_NAN_CELLS = " + ".join(f"coalesce(isnan({s}), false)::BIGINT" for s in config.SENSORS)

TELEMETRY_QUALITY_SQL = f"""
WITH k AS (
  SELECT dataset, split, unit_id, time_cycles, count(DISTINCT ingested_at) AS deliveries FROM engine_cycles GROUP BY ALL
),
u AS (
  SELECT dataset, split, unit_id, count(*) AS keys, max(time_cycles) - min(time_cycles) + 1 - count(*) AS gaps,
         count(*) FILTER (WHERE deliveries > 1) AS corrected, sum(deliveries) AS distinct_deliveries
  FROM k GROUP BY ALL
),
a AS (
  SELECT dataset, split, sum(keys) AS keys, count(*) AS units, sum(corrected) AS corrected_keys,
         sum(gaps) AS gap_cycles, sum(distinct_deliveries) AS dd FROM u GROUP BY ALL
),
c AS (
  SELECT dataset, split, count(*) AS rows, sum({_NULL_CELLS}) AS null_cells, sum({_NAN_CELLS}) AS nan_cells,
         count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(recorded_at) > 86400000000) AS late_rows,
         max(epoch_us(ingested_at) - epoch_us(recorded_at)) / 3600000000.0 AS max_delay_hours
  FROM engine_cycles GROUP BY ALL
)
SELECT dataset, split, rows, keys, units, rows - dd AS repeat_rows, corrected_keys, null_cells, nan_cells,
       gap_cycles, late_rows, max_delay_hours
FROM c JOIN a USING (dataset, split)
"""

_NULL_COUNTS = " UNION ALL ".join(
    f"SELECT dataset, split, '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL"
    + (f" OR isnan({c})" if c in config.VALUE_COLUMNS else "")
    + f") AS null_count, count(*) AS rows FROM engine_cycles GROUP BY ALL"
    for c in config.TELEMETRY_COLUMNS
)

NULL_COLUMNS_SQL = f'SELECT dataset, split, "column", null_count, rows, null_count > 0 AS dropped FROM ({_NULL_COUNTS})'

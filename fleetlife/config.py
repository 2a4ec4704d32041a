"""Column names and default parameters of the fleet data model.

Every constant here is a default: operators take the value as a parameter.
"""

from __future__ import annotations

# Keys of a telemetry row: a unit is (dataset, split, unit_id); time is the cycle count.
UNIT_KEYS = ("dataset", "split", "unit_id")
ROW_KEYS = UNIT_KEYS + ("time_cycles",)
ORDER_COL = "time_cycles"

SETTINGS = ("setting_1", "setting_2", "setting_3")
SENSOR_IDS = tuple(range(1, 22))
SENSORS = tuple(f"s_{i}" for i in SENSOR_IDS)

# The 26 telemetry columns in file order: unit, cycle, three settings, 21 sensors.
TELEMETRY_COLUMNS = ("unit_id", "time_cycles") + SETTINGS + SENSORS
VALUE_COLUMNS = SETTINGS + SENSORS

# Sensors that carry no wear signal and are dropped before modelling.
DROPPED_SENSOR_IDS = (1, 5, 6, 10, 16, 18, 19)
# Sensors kept as model inputs.
KEPT_SENSOR_IDS = (2, 3, 4, 7, 8, 9, 11, 12, 13, 14, 15, 17, 20, 21)
DROPPED_SENSORS = tuple(f"s_{i}" for i in DROPPED_SENSOR_IDS)
KEPT_SENSORS = tuple(f"s_{i}" for i in KEPT_SENSOR_IDS)

RUL_CAP = 125
ROLL_WIDTH = 5
WINDOW_LENGTH = 30
VALIDATION_FRACTION = 0.15
CRITICAL_RUL = 20.0
WARNING_RUL = 50.0
STATUSES = ("CRITICAL", "WARNING", "NORMAL")
MODEL_DATASETS = ("FD001", "FD002", "FD003", "FD004")


def rolling_columns(sensors=KEPT_SENSORS) -> tuple[str, ...]:
    """Rolling feature names, mean then std for each sensor in turn."""
    out = []
    for s in sensors:
        out += [f"{s}_roll_mean", f"{s}_roll_std"]
    return tuple(out)


def feature_columns(sensors=KEPT_SENSORS) -> tuple[str, ...]:
    """The model features in order: settings, kept sensors, rolling features."""
    return SETTINGS + tuple(sensors) + rolling_columns(sensors)


FEATURES = feature_columns()

# Long column names used by operators' CSV uploads and archive exports.
LONG_NAMES = {"unit_id": "unit_number", "time_cycles": "time_in_cycles"}
LONG_NAMES.update({f"setting_{i}": f"operational_setting_{i}" for i in (1, 2, 3)})
LONG_NAMES.update({f"s_{i}": f"sensor_{i}" for i in SENSOR_IDS})
SHORT_NAMES = {v: k for k, v in LONG_NAMES.items()}

# Report headers of the exported CSV tables.
LABELS_HEADERS = ("Sample_Index", "Actual_RUL", "Predicted_RUL", "Condition_Label")
METRICS_HEADERS = ("FD_Set", "RMSE", "MAE", "R2_Score")
BIAS_HEADERS = ("Mean_Residual", "Std_Residual", "Bias_Type", "Bias_Strength")
FLEET_STATUS_HEADERS = ("Unit_ID", "Predicted_RUL", "Status")

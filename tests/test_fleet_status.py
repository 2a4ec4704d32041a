"""The fleet status stream against batch scoring, whatever the batches, stops, replays and late rows; and sensor trends."""

from __future__ import annotations

import numpy as np
import pandas as pd

from fleetlife.operators import features_sql
from fleetlife.operators.profiles import sensor_trends
from fleetlife.plans import jobs
from fleetlife.sources import tables
from fleetlife.streaming.fleet_status import READINGS, EngineTail
from tests.compare import assert_same


def _rows(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.select("dataset", "unit_id", "last_cycle", "readings", "predicted_rul", "status").collect())


class CountedState(dict):
    """A state store in memory, in place of the stream's own, that counts its calls."""

    calls = 0

    def getValueState(self, name, *schema):
        return self

    getMapState = getValueState

    def getValue(self, key):
        self.calls += 1
        return super().get(key)

    def updateValue(self, key, value):
        self.calls += 1
        self[key] = value

    def get(self):
        return self.getValue("tail")

    def exists(self):
        return self.getValue("tail") is not None

    def containsKey(self, key):
        return self.getValue(key) is not None

    def update(self, value):
        self.updateValue("tail", value)


def test_an_engine_reads_and_writes_each_state_once():
    state, tail = CountedState(), EngineTail(rows=2)
    tail.init(state)
    for k, cycles in enumerate(([1, 2, 4], [3, 5])):
        values = [np.full(len(READINGS), float(c)) for c in cycles]
        batch = pd.DataFrame({"time_cycles": cycles, "stamp": k, "values": values})
        (found,) = tail.handleInputRows(("FD001", 1), iter([batch]), None)
        assert state.calls == 4 * (k + 1)
    assert list(found["time_cycles"]) == [4, 5] and list(found["readings"]) == [5, 5] and found["values"][1][0] == 5.0


def test_sensor_trends_equal_sql(spark, small_dir):
    assert_same(jobs.sensor_health_trend(spark, small_dir), small_dir, features_sql.SENSOR_TREND_SQL, ["dataset", "split", "unit_id", "sensor"], tol=2e-9)


def test_trends_of_gaps_ties_and_constant_sensors(spark):
    rows = [("D", "test", 1, x, 0.5, 2.0 * x, y, -2.0 * x) for x, y in ((1, 0.0), (2, None), (7, 3.0))] + [("D", "test", 2, 4, 1.0, None, 1.0, 1.0)]
    tails = spark.createDataFrame(rows, "dataset string, split string, unit_id long, time_cycles int, s_2_roll_mean double, s_11_roll_mean double, s_3_roll_mean double, s_4_roll_mean double")
    found = {(r.unit_id, r.sensor): (r.points, r.slope, r["rank"]) for r in sensor_trends(tails, ["s_2", "s_11", "s_3", "s_4"]).collect()}
    assert found == {
        (1, "s_2"): (3, 0.0, 4), (1, "s_11"): (3, 2.0, 2), (1, "s_3"): (2, 0.5, 3), (1, "s_4"): (3, -2.0, 1),
        (2, "s_2"): (1, None, 1), (2, "s_11"): (0, None, 4), (2, "s_3"): (1, None, 2), (2, "s_4"): (1, None, 3),
    }

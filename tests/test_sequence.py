"""Bounded per-unit positions, rolling features and windows against brute-force results.

Tiny cycle buckets and chunks force every unit across several partitions, so
the chunked plans must agree with a computation over each whole unit.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetlife.operators.features import add_rolling
from fleetlife.operators.sequence import CONTEXT, POS, chunk_window, in_cycle_chunks, with_cycle_chunks, with_positions
from fleetlife.operators.windows import last_windows, training_windows, validation_split, window_ends, with_validation_flags

SENSORS = ("s_2", "s_3")
FEATS = ("setting_1", "s_2", "s_3")


def _telemetry(spark):
    # Made-up units: a long one with gaps in its cycles, a short one and a NULL cell.
    rng = np.random.default_rng(11)
    rows = []
    for unit, n in [(1, 57), (2, 3), (3, 12)]:
        cycles = [c for c in range(1, n + 5) if c not in (7, 8, 20)][:n]
        for c in cycles:
            s2 = None if (unit, c) == (3, 5) else float(rng.normal(600, 5))
            rows.append(("FD001", "train", unit, c, float(rng.uniform()), s2, float(rng.normal(1500, 10))))
    schema = "dataset string, split string, unit_id long, time_cycles int, setting_1 double, s_2 double, s_3 double"
    return spark.createDataFrame(rows, schema), pd.DataFrame(rows, columns=schema.replace(" string", "").replace(" long", "").replace(" int", "").replace(" double", "").split(", "))


def test_positions_with_tiny_buckets(spark):
    df, pdf = _telemetry(spark)
    got = {(r.unit_id, r.time_cycles): (r.pos, r.n_rows) for r in with_positions(df, bucket_cycles=4).collect()}
    for unit, g in pdf.groupby("unit_id"):
        g = g.sort_values("time_cycles")
        for i, c in enumerate(g["time_cycles"], start=1):
            assert got[(unit, c)] == (i, len(g))


def test_rolling_with_small_chunks_equals_whole_unit(spark):
    df, pdf = _telemetry(spark)
    rolled = add_rolling(with_positions(df, bucket_cycles=5), sensors=SENSORS, width=5, chunk_rows=6)
    got = {(r.unit_id, r.time_cycles): r for r in rolled.collect()}
    assert len(got) == len(pdf)
    for _, g in pdf.sort_values("time_cycles").groupby("unit_id"):
        for s in SENSORS:
            mean = g[s].rolling(5, min_periods=1).mean()
            std = g[s].rolling(5, min_periods=1).std(ddof=1).fillna(0.0)
            for (_, row), m, sd in zip(g.iterrows(), mean, std):
                r = got[(row.unit_id, row.time_cycles)]
                if math.isnan(m):
                    assert r[f"{s}_roll_mean"] is None
                else:
                    assert r[f"{s}_roll_mean"] == pytest.approx(m)
                assert r[f"{s}_roll_std"] == pytest.approx(sd, abs=1e-9)


def test_rolling_in_tiny_cycle_chunks_equals_whole_unit(spark):
    df, _ = _telemetry(spark)
    # Chunks of two cycles: the rows before one come from several others, some with a single row.
    chunked = in_cycle_chunks(with_cycle_chunks(df, 2), lookback=4, last_as="last")
    plain = add_rolling(with_positions(df, last_as="last"), sensors=SENSORS)
    assert sorted(map(str, add_rolling(chunked, sensors=SENSORS).select(*plain.columns).collect())) == sorted(map(str, plain.collect()))


def test_windows_in_tiny_cycle_chunks_equal_plain_ones(spark):
    df, _ = _telemetry(spark)
    df = df.withColumn("rul", F.lit(7))
    chunked = in_cycle_chunks(with_cycle_chunks(df, 3), lookback=5)
    found, plain = (training_windows(rows, features=FEATS, length=6).collect() for rows in (chunked, with_positions(df)))
    assert len(plain) == 52 + 7 and sorted(map(str, found)) == sorted(map(str, plain))


def test_rows_partitioned_by_chunk_stay_in_place(spark):
    df, _ = _telemetry(spark)
    rows = in_cycle_chunks(with_cycle_chunks(df).repartition("dataset", "split", "unit_id", "_chunk"), lookback=4)
    summed = rows.withColumn("total", F.sum("s_2").over(chunk_window())).where(~F.col(CONTEXT)).select(POS, "total")
    plan = summed._jdf.queryExecution().executedPlan().toString()
    # Both sides read the shuffled rows; only the ends of chunks are shuffled besides, by unit and by chunk.
    assert plan.count("REPARTITION_BY_COL") == 2 and plan.count("ENSURE_REQUIREMENTS") == 2


def _prepared(spark):
    df, pdf = _telemetry(spark)
    return with_positions(df, bucket_cycles=5).withColumn("rul", df.time_cycles * 0 + 7), pdf


def test_training_windows_with_small_chunks(spark):
    prepared, pdf = _prepared(spark)
    got = {(r.unit_id, r.end_cycle): r.window for r in training_windows(prepared, features=FEATS, length=4, chunk_rows=6).collect()}
    want = {}
    for unit, g in pdf.sort_values("time_cycles").groupby("unit_id"):
        values = g[list(FEATS)].astype(object).where(g[list(FEATS)].notna(), None).values.tolist()
        cycles = g["time_cycles"].tolist()
        for end in range(3, len(g)):
            want[(unit, cycles[end])] = values[end - 3 : end + 1]
    assert set(got) == set(want)
    for k, w in want.items():
        assert [[None if v is None else pytest.approx(v) for v in row] for row in w] == got[k]


def test_last_window_pads_short_units_in_front(spark):
    prepared, pdf = _prepared(spark)
    got = {r.unit_id: r for r in last_windows(prepared, features=FEATS, length=4, split="train").collect()}
    short = got[2]
    assert short.n_real == 3 and short.window[0] == [0.0, 0.0, 0.0]
    tail = pdf[pdf.unit_id == 2].sort_values("time_cycles")
    assert short.window[1:] == [[pytest.approx(v) for v in row] for row in tail[list(FEATS)].values.tolist()]
    assert got[1].n_real == 4 and got[1].end_cycle == pdf[pdf.unit_id == 1].time_cycles.max()


def test_validation_split_holds_out_the_last_share(spark):
    # Made-up window keys: 3 units with 5, 2 and 13 windows, 20 in all.
    keys = [("FD001", u, c) for u, n in [(1, 5), (2, 2), (3, 13)] for c in range(30, 30 + n)]
    df = spark.createDataFrame(keys, "dataset string, unit_id long, end_cycle int")
    got = sorted((r.position, r.unit_id, r.end_cycle, r.is_validation) for r in validation_split(df, 0.15).collect())
    assert [p for p, *_ in got] == list(range(20))
    assert [v for *_, v in got] == [False] * 17 + [True] * 3
    assert [(u, c) for _, u, c, _ in got] == sorted((u, c) for _, u, c in keys)


@pytest.mark.parametrize("in_chunks", [False, True])
def test_validation_flags_of_rows_equal_those_of_windows(spark, in_chunks):
    df, _ = _telemetry(spark)
    # Unit 2,051 is numbered with another range of units than the others.
    df = df.unionByName(df.where("unit_id = 3").withColumn("unit_id", F.lit(2051).cast("long")))
    plain = with_positions(df)
    flagged = with_validation_flags(in_cycle_chunks(with_cycle_chunks(df, 10), lookback=3).where(~F.col(CONTEXT)) if in_chunks else plain, 0.15, length=4)
    assert flagged.count() == 57 + 3 + 12 + 12
    columns = ["dataset", "unit_id", "end_cycle", "position", "is_validation"]
    found = flagged.withColumnRenamed("time_cycles", "end_cycle").where(F.col("position").isNotNull()).select(columns).collect()
    assert sorted(found) == sorted(validation_split(window_ends(plain, 4), 0.15).select(columns).collect())


def test_positions_summed_in_ranges_equal_plain_positions(spark):
    rows = [(g, unit, cycle) for g in "ab" for unit in range(0, 40, 3) for cycle in range(1, 2 + unit % 5)]
    df = spark.createDataFrame(rows, "g string, unit long, cycle long").repartition(3)
    found = with_positions(df, unit_keys=("g",), order=["unit", "cycle"], buckets=[F.col("unit")], ranges=F.floor(F.col("unit") / 10), last_as="last")
    per_group = len(rows) // 2
    expected = {row: i % per_group + 1 for i, row in enumerate(sorted(rows))}
    assert {(r.g, r.unit, r.cycle): r.pos for r in found.collect()} == expected
    assert {(r.n_rows, r["last"]) for r in found.collect()} == {(per_group, 39)}

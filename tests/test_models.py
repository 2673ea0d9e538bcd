"""Jobs with no plain-SQL statement, checked against short sequential models written out in Python."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import duckdb
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlens.operators import alerts
from eventlens.operators.spacing import map_groups, spaced
from eventlens.plans import  sensors, traffic

MIN_POS = 5e-324


def _table(folder, name, cols):
    return duckdb.sql(f"SELECT {cols} FROM '{folder}/{name}.parquet'").fetchall()


def rising_model(rows, duration_us, first_arms):
    """rows: (sensor, seq, arrival_us, temp) -> set of (sensor, armed_seq, alert_us)."""
    out = set()
    by = defaultdict(list)
    for r in rows:
        if r[3] is not None:
            by[r[0]].append(r)
    for sensor, rs in by.items():
        rs.sort(key=lambda r: r[1])
        last, armed = None, None
        for _, seq, now, v in rs:
            if armed and armed[0] <= now:
                out.add((sensor, armed[1], armed[0]))
                armed = None
            if last is None:
                if not first_arms:
                    last = v
                    continue
                last = MIN_POS
            if v > last and armed is None:
                armed = (now + duration_us, seq)
            elif v < last:
                armed = None
            last = v
        if armed:
            out.add((sensor, armed[1], armed[0]))
    return out


def periodic_model(rows, period_us):
    out = set()
    by = defaultdict(list)
    for r in rows:
        by[r[0]].append(r)
    for sensor, rs in by.items():
        rs.sort(key=lambda r: r[1])
        count, deadline = 0, None
        for _, _, now in rs:
            if deadline is not None and deadline <= now:
                out.add((sensor, deadline, count))
                deadline = None
            count += 1
            if deadline is None:
                deadline = now + period_us
        if deadline is not None:
            out.add((sensor, deadline, count))
    return out


def _readings(folder):
    return _table(folder, "sensor_readings", "sensor_id, seq, epoch_us(arrival_ts), temperature")


def _collect(df, *cols):
    return {tuple(r[c] if not hasattr(r[c], "timestamp") else int(round(r[c].timestamp() * 1e6)) for c in cols)
            for r in df.collect()}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_rising_alerts_match_model(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    rows = _readings(folder)
    got = _collect(sensors.rising_temperature_alerts(spark, folder), "sensor_id", "armed_seq", "alert_ts")
    assert got == rising_model(rows, 10_000_000, True)
    got = _collect(sensors.rising_from_baseline_alerts(spark, folder), "sensor_id", "armed_seq", "alert_ts")
    assert got == rising_model(rows, 1_000_000, False)


def test_rising_alerts_match_model_with_hot_keys_split(spark, small_dir, tiny_chunks):
    rows = _readings(small_dir)
    got = _collect(sensors.rising_temperature_alerts(spark, small_dir), "sensor_id", "armed_seq", "alert_ts")
    assert got == rising_model(rows, 10_000_000, True)
    got = _collect(sensors.rising_from_baseline_alerts(spark, small_dir), "sensor_id", "armed_seq", "alert_ts")
    assert got == rising_model(rows, 1_000_000, False)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_periodic_total_matches_model(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    rows = [r[:3] for r in _readings(folder)]
    got = _collect(sensors.periodic_sensor_total(spark, folder), "sensor_id", "fire_ts", "total")
    assert got == periodic_model(rows, 10_000_000)


def _seconds_frame(spark, points):
    rows = [("s", i, sec * 1_000_000, float(v)) for i, (sec, v) in enumerate(points)]
    df = spark.createDataFrame(rows, "sensor_id string, seq long, us long, temperature double")
    return df.withColumn("arrival_ts", F.timestamp_micros("us")).withColumn("ts", F.col("arrival_ts")).drop("us")


def test_rising_edge_cases(spark):
    df = _seconds_frame(spark, [(0, 20), (3, 21), (6, 21), (12, 22), (15, 19), (16, 25)])
    a = sorted(r["alert_ts"].timestamp() for r in alerts.rising_alerts(df, duration_ms=10_000).collect())
    b = sorted(r["alert_ts"].timestamp() for r in alerts.rising_alerts_from_baseline(df, duration_ms=10_000).collect())
    assert a == [10, 26] and b == [13, 26]


def test_periodic_edge_case(spark):
    df = _seconds_frame(spark, [(0, 1), (4, 1), (12, 1)])
    got = sorted((r["fire_ts"].timestamp(), r["total"]) for r in alerts.periodic_total(df, period_ms=10_000).collect())
    assert got == [(10, 2), (22, 3)]


def dictionary_model(msgs, terms):
    first = {}
    for t, added in terms:
        if t is not None and t != "":
            first[t] = min(first.get(t, added), added)
    out = Counter()
    for seq, ts, s in msgs:
        if s is None:
            continue
        d = [t for t, a in first.items() if a <= ts]
        i = 0
        while i < len(s):
            best = max((t for t in d if s.startswith(t, i)), key=len, default=None)
            if best:
                out[(seq, i, best)] += 1
                i += len(best)
            else:
                i += 1
    return out


def test_repeat_rows_counts(spark, small_dir):
    got = traffic.repeat_rows(spark, small_dir).count()
    exp = duckdb.sql(f"""SELECT sum(CASE lower(regexp_replace(behavior, '^\\s+|\\s+$', '', 'g'))
                                  WHEN 'buy' THEN 2 WHEN 'pv' THEN 1 ELSE 0 END)
                         FROM '{small_dir}/user_behavior.parquet'""").fetchall()[0][0]
    assert got == exp


@pytest.mark.parametrize("gap", [1, 7, 60])
def test_spaced_rows_match_a_plain_choice(spark, tiny_chunks, gap):
    rng = random.Random(gap)
    times = {key: sorted(rng.randrange(n) for _ in range(n // 2)) for key, n in (("busy", 900), ("idle", 40), (None, 200))}
    rows = [(key, i, t) for key, ts in times.items() for i, t in enumerate(ts)]
    expected = set()
    for key, ts in times.items():
        free = -1
        for i, t in enumerate(ts):
            if t >= free:
                expected.add((key, i, t))
                free = t + gap
    got = spaced(spark.createDataFrame(rows, "key string, seq long, at long").repartition(3), ["key"], "at", gap)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_many_small_groups_share_a_call(spark):
    rows = spark.range(20_000).selectExpr("nullif(id div 2, 0) as key", "id % 2 as seq").repartition(3)
    calls = map_groups(rows, ["key"], ["seq"], lambda part, numbers: pd.DataFrame({"groups": [numbers[-1] + 1], "n": [len(part)]}),
                       T.StructType([T.StructField("groups", T.LongType()), T.StructField("n", T.LongType())])).collect()
    assert sum(c["groups"] for c in calls) == 10_000 and all(c["n"] == 2 * c["groups"] for c in calls)
    assert len(calls) < 100

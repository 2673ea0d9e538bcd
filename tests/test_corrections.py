"""Change payloads must be one whole JSON object, numbers are written without exponents, dead sensors are reported."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventlens.functions.expressions import double_text
from eventlens.operators.alerts import silences
from eventlens.sources import cdc

GOOD = '{"before": null, "after": {"id": 1, "name": "n"}, "op": "c", "ts_ms": 1, "source": {"lsn": 1}}'
# Deliberately corrupted payloads, made up for this test.
BAD = [GOOD + " x", GOOD + GOOD, GOOD + "," + GOOD, GOOD.replace('"', "'"), GOOD[:-5], "[" + GOOD + "]", "5", "", "null",
       *[GOOD.replace('"n"', x) for x in ("NaN", "Infinity", "-Infinity", "+INF")], GOOD.replace("ts_ms\": 1", "ts_ms\": NaN")]


def test_only_whole_objects_are_changes(spark):
    rows = [(i, 0, None, p, None) for i, p in enumerate([GOOD, " " + GOOD + "\n", *BAD])]
    envelopes = spark.createDataFrame(rows, "log_offset long, topic_part int, row_key string, payload string, landed_at timestamp")
    assert sorted(r["log_offset"] for r in cdc.parse_changes(envelopes).collect()) == [0, 1]
    bad = cdc.quarantined_changes(envelopes).collect()
    assert {r["log_offset"]: r["reason"] for r in bad} == {i + 2: "invalid_json" for i in range(len(BAD))}


@pytest.mark.parametrize("value, text", [
    (66.0, "66.0"), (0.0005, "0.0005"), (-1.25e-7, "-0.000000125"), (12345678.9, "12345678.9"), (1e22, "1" + "0" * 22 + ".0"),
    (-3e7, "-30000000.0"), (0.1, "0.1"), (0.0, "0.0"), (None, None), (123456789012.0, "123456789012.0")])
def test_double_text_is_plain(spark, value, text):
    got = spark.createDataFrame([(value,)], "x double").select(double_text("x")).first()[0]
    assert got == text
    assert text is None or float(got) == value


def test_sensor_that_stops_for_good_is_reported(spark):
    rows = spark.createDataFrame([(1, "a", 0), (2, "b", 1), (3, "b", 9), (4, "b", 18), (5, "b", 25)], "seq long, sensor_id string, s long")
    got = silences(rows.withColumn("arrival_ts", F.timestamp_seconds("s"))).collect()
    assert [(r["sensor_id"], r["silence_ms"]) for r in got] == [("a", 25_000)]

"""Alerts on directly successive rows of a key, live: temperature jumps of a sensor and failed logins of a user.

Spark's state store keeps the last one or two rows of every key between micro-batches. The rows of a key in one
micro-batch are sorted by `seq` in a task, as a few numbers each; the size of a micro-batch bounds how many there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pandas.api.typing import DataFrameGroupBy
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from eventlens.functions.expressions import normalized
from eventlens.operators.transforms import parse_sensor_lines, valid_lines
from eventlens.streaming.common import append_to, by_key_group, plain_values, read_landing


def with_earlier_rows(rows: DataFrame, key: str, earlier: int, judge: Callable[[pd.DataFrame, DataFrameGroupBy], pd.DataFrame], out: str) -> DataFrame:
    """Apply `judge` to the new rows of many keys in the order of `seq`, after the `earlier` rows before them.

    `judge` gets the rows and the same rows grouped by key, and returns rows of schema `out`. It must only report a row that
    has all its earlier rows in the frame; then every row is reported at most once. All columns are kept in the state, so
    select few.
    """
    fields = rows.schema.fields
    state_type = T.StructType([T.StructField(f.name, T.ArrayType(f.dataType)) for f in fields])

    def follow(_group: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        new = pd.concat(parts)[[f.name for f in fields]].sort_values("seq")
        if state.exists:
            new = pd.concat([pd.DataFrame(dict(zip([f.name for f in fields], state.get))), new])
        new = new.reset_index(drop=True)
        by_key = new.groupby(key, sort=False)
        last = by_key.tail(earlier)
        state.update(tuple(plain_values(last[f.name], isinstance(f.dataType, T.LongType)) for f in fields))
        found = judge(new, by_key)
        if len(found):
            yield found

    return by_key_group(rows, key).applyInPandasWithState(follow, out, state_type, "append", "NoTimeout")


def temperature_jumps(lines: DataFrame, limit: float = 10.0) -> DataFrame:
    """(seq, sensor_id, prev_temp, temp) for valid lines that differ from the sensor's last valid one by `limit` or more."""
    def jumps(rows: pd.DataFrame, by_sensor: DataFrameGroupBy) -> pd.DataFrame:
        before = by_sensor["temperature"].shift()
        found = rows.assign(prev_temp=before, temp=rows["temperature"])[(rows["temperature"] - before).abs() >= limit]
        return found[["seq", "sensor_id", "prev_temp", "temp"]]

    readings = valid_lines(parse_sensor_lines(lines)).select("seq", "sensor_id", "temperature")
    return with_earlier_rows(readings, "sensor_id", 1, jumps, "seq long, sensor_id string, prev_temp double, temp double")


def third_failures(logins: DataFrame) -> DataFrame:
    """(seq, user_id, first_ts, second_ts, third_ts) for every failure directly after two failures of the same user."""
    def thirds(rows: pd.DataFrame, by_user: DataFrameGroupBy) -> pd.DataFrame:
        failures = [rows["failed"].astype(bool), *[by_user["failed"].shift(n, fill_value=False).astype(bool) for n in (1, 2)]]
        times = {"first_at": by_user["at"].shift(2, fill_value=0), "second_at": by_user["at"].shift(1, fill_value=0), "third_at": rows["at"]}
        return rows.assign(**times)[failures[0] & failures[1] & failures[2]][["seq", "user_id", *times]]

    failed = F.coalesce(normalized("event_type") == "fail", F.lit(False))
    rows = logins.where("user_id is not null").select("seq", "user_id", failed.alias("failed"), F.unix_micros("ts").alias("at"))
    found = with_earlier_rows(rows, "user_id", 2, thirds, "seq long, user_id long, first_at long, second_at long, third_at long")
    return found.select("seq", "user_id", *[F.timestamp_micros(f"{n}_at").alias(f"{n}_ts") for n in ("first", "second", "third")])


def start_temperature_jumps(spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Append an alert to `target` for each temperature jump in the sensor lines that land in `source`."""
    lines = read_landing(spark, "sensor_lines", source, max_files_per_trigger)
    return append_to(temperature_jumps(lines), target, checkpoint, available_now)


def start_third_failures(spark: SparkSession, source: str, target: str, checkpoint: str, max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Append an alert to `target` for every third successive failed login in the events that land in `source`."""
    logins = read_landing(spark, "login_events", source, max_files_per_trigger)
    return append_to(third_failures(logins), target, checkpoint, available_now)

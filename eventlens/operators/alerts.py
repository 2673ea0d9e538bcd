"""Sensor alerting: jumps between successive readings, rising trends, fire alerts, follow-ups and periodic totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.expressions import strip_blanks, utc_date
from eventlens.operators import ordering
from eventlens.operators.spacing import spaced


def jump_alerts(readings: DataFrame, key: str = "sensor_id", value: str = "temperature", threshold: float = 10.0,
                order: str = "seq") -> DataFrame:
    """Rows whose value differs from the key's previous non-null value by at least `threshold`.

    Null values are skipped and reset nothing; a key's first value never alerts. Output: `seq, key, prev_temp,
    temp, ts`.
    """
    rows = readings.where(F.col(value).isNotNull()).select(order, key, value, "ts")

    def compute(d: DataFrame, w) -> DataFrame:
        return d.withColumn("prev_temp", F.lag(value).over(w))

    r = ordering.with_neighbors(rows, [key], [order], compute, 1)
    hit = F.abs(F.col(value) - F.col("prev_temp")) >= threshold
    return r.where(hit).select(order, key, "prev_temp", F.col(value).alias("temp"), "ts")


def silences(readings: DataFrame, key: str = "sensor_id", clock: str = "arrival_ts",
             silence_ms: int = 10_000) -> DataFrame:
    """Stretches of `clock` longer than `silence_ms` in which a key sent nothing.

    They lie between two of its readings, or between its last one and the latest reading of the whole feed.

    The previous reading comes from a chunked `lag` in `(clock, seq)` order, so a busy key is spread over many
    tasks. Output: `key, silent_from, silent_until, silence_ms` (whole milliseconds).
    """
    rows = readings.where(F.col(clock).isNotNull()).select("seq", key, clock)

    def compute(d: DataFrame, w) -> DataFrame:
        return d.withColumn("_prev", F.lag(clock).over(w))

    r = ordering.with_neighbors(rows, [key], [clock, "seq"], compute, 1)
    latest = rows.agg(F.max(clock).alias("_now"))
    last = rows.groupBy(key).agg(F.max(clock).alias("_prev")).crossJoin(F.broadcast(latest))  # one row
    r = r.select(key, "_prev", clock).union(last.select(key, "_prev", "_now"))
    gap_us = F.unix_micros(clock) - F.unix_micros("_prev")
    whole_ms = F.floor(gap_us / 1000).cast("long")
    return r.where(gap_us > silence_ms * 1000).select(key, F.col("_prev").alias("silent_from"),
                                                      F.col(clock).alias("silent_until"), whole_ms.alias("silence_ms"))


# The value that a first reading is compared with if it may start an alert: the smallest positive double.
SMALLEST_POSITIVE_DOUBLE = 5e-324


def _rising(readings: DataFrame, key: str, value: str, duration_ms: int, first_arms: bool) -> DataFrame:
    """Rising alerts per key: `key, armed_seq, alert_ts`.

    A rise sets a deadline if none is set, and a fall before the deadline lifts it. After a fall all starts anew, so each
    stretch up to a fall stands alone; in it, deadlines are set by rises at least `duration_ms` apart. Previous values and
    the numbers of the stretches are computed in chunks, and so is the choice of rises, so a busy key is spread over many
    tasks, whether it ever falls or not.
    """
    known = readings.where(F.col(value).isNotNull()).select(key, "seq", F.unix_micros("arrival_ts").alias("at"), value)
    ko = ordering.KeyedOrder(known, [key], ["seq"])
    rows = ko.neighbors(lambda d, w: d.withColumn("_last", F.lag(value).over(w)), 1, finish=False)
    first = F.lit(SMALLEST_POSITIVE_DOUBLE) if first_arms else F.lit(None).cast("double")
    last = F.coalesce(F.col("_last"), first)
    rows = rows.withColumns({"_rise": F.coalesce(F.col(value) > last, F.lit(False)), "_fall": F.coalesce(F.col(value) < last, F.lit(False))})
    # A fall is the last row of its stretch.
    rows = ko.reuse(rows).running([("_stretch", "sum", F.col("_fall").cast("long"))], exclusive=True)
    rows = rows.select(key, F.coalesce("_stretch", F.lit(0)).alias("_stretch"), "seq", "at", "_rise", "_fall")

    duration = duration_ms * 1000
    armed = spaced(rows.where("_rise").select(key, "_stretch", "seq", "at"), [key, "_stretch"], "at", duration, spread=known)
    falls = rows.where("_fall").select(F.col(key).alias("_key"), F.col("_stretch").alias("_ended"), F.col("at").alias("_fell"))
    ended = armed.join(falls, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_stretch") == F.col("_ended")), "left")
    return ended.where(F.col("_fell").isNull() | (F.col("_fell") >= F.col("at") + duration)).select(
        key, F.col("seq").alias("armed_seq"), F.timestamp_micros(F.col("at") + duration).alias("alert_ts"))


def rising_alerts(readings: DataFrame, key: str = "sensor_id", value: str = "temperature",
                  duration_ms: int = 10_000) -> DataFrame:
    """Alert when a key's value keeps rising for `duration_ms` of arrival time; a positive first reading counts
    as a rise."""
    return _rising(readings, key, value, duration_ms, first_arms=True)


def rising_alerts_from_baseline(readings: DataFrame, key: str = "sensor_id", value: str = "temperature",
                                duration_ms: int = 1_000) -> DataFrame:
    """Like `rising_alerts`, but the first reading only sets the baseline."""
    return _rising(readings, key, value, duration_ms, first_arms=False)


def periodic_total(readings: DataFrame, key: str = "sensor_id", period_ms: int = 10_000) -> DataFrame:
    """Every `period_ms` of arrival time after activity, the key's cumulative row count; idle keys stay silent.

    The first row after a report starts the next period, so a report counts the rows before that one.
    """
    rows = readings.select(key, "seq", F.unix_micros("arrival_ts").alias("at"))
    numbered = ordering.running(rows, [key], ["seq"], [("_n", "count", F.lit(1))])
    starts = spaced(numbered, [key], "at", period_ms * 1000, spread=rows)
    # Cut points from the readings: those of the starts would need the whole choice once more.
    ordered = ordering.KeyedOrder(starts, [key], ["seq"], spread=rows)
    following = ordered.neighbors(lambda d, w: d.withColumn("_next", F.lead("_n").over(w)), 1)
    counts = rows.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_all"))
    total = F.coalesce(F.col("_next") - 1, F.col("_all"))
    return following.join(counts, F.col(key).eqNullSafe(F.col("_key"))).select(
        key, F.timestamp_micros(F.col("at") + period_ms * 1000).alias("fire_ts"), total.alias("total"))


def followups(readings: DataFrame, key: str = "sensor_id", clock: str = "ts", delay_ms: int = 5000) -> DataFrame:
    """Follow-ups scheduled `delay_ms` after each row's `clock`; equal `(key, time)` follow-ups are one."""
    fire = F.timestamp_micros(F.unix_micros(clock) + F.lit(delay_ms * 1000))
    return readings.groupBy(key, fire.alias("fire_ts")).agg(F.count(F.lit(1)).alias("scheduled_by"))


def smoke_level_changes(smoke: DataFrame) -> DataFrame:
    """Smoke rows with a level, trimmed and upper-cased."""
    lvl = F.upper(strip_blanks("level"))
    return smoke.where(F.col("level").isNotNull()).select("seq", "ts", lvl.alias("level"))


def fire_alerts(readings: DataFrame, smoke: DataFrame, limit: float = 50.0) -> DataFrame:
    """`'<id> is firing!'` for each reading above `limit` while the latest shared smoke level is HIGH.

    The level in force is the smoke row with the largest `(ts, seq)` at or before the reading's time (a smoke row
    wins a tie), LOW when there is none. The lookup is an as-of join over the union of both streams.
    """
    data = readings.where(F.col("temperature") > limit).select("seq", "sensor_id", "ts")
    looked = ordering.latest_before(data, smoke_level_changes(smoke), [], "ts", "seq", ["level"])
    hot = looked.where(F.coalesce(F.col("ctl_level"), F.lit("LOW")) == "HIGH")
    return hot.select("seq", "sensor_id", F.concat(F.col("sensor_id"), F.lit(" is firing!")).alias("message"), "ts")


def alert_events(readings: DataFrame, smoke: DataFrame) -> DataFrame:
    """Individual jump and fire alerts in one table: `seq, sensor_id, ts, kind, detail`."""
    jumps = jump_alerts(readings).select(
        "seq", "sensor_id", "ts", F.lit("jump").alias("kind"),
        F.format_string("%s -> %s", F.col("prev_temp").cast("string"), F.col("temp").cast("string")).alias("detail"))
    fires = fire_alerts(readings, smoke).select("seq", "sensor_id", "ts", F.lit("fire").alias("kind"),
                                                F.col("message").alias("detail"))
    return jumps.unionByName(fires)


def alert_counts(alerts: DataFrame) -> DataFrame:
    """Alerts per sensor, UTC day and kind."""
    return alerts.groupBy("sensor_id", utc_date("ts").alias("day"), "kind").agg(F.count(F.lit(1)).alias("alerts"))

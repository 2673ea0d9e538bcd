"""Time windows: tumbling, sliding and session windows, over event time or arrival (processing) time.

Windows are half-open, aligned to the epoch, and empty windows give no row. Output always carries `window_start`
and `window_end`. Processing-time windows read the recorded `arrival_ts`, so results repeat run after run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.expressions import add_micros, interval_micros
from eventlens.operators import ordering


def _bounds(df: DataFrame, time_col: str, size: str, slide: str | None = None) -> DataFrame:
    w = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    return df.withColumn("_w", w).withColumn("window_start", F.col("_w.start")).withColumn(
        "window_end", F.col("_w.end")).drop("_w")


def window_agg(df: DataFrame, keys: list[str], time_col: str, size: str, aggs: list[Column],
               slide: str | None = None) -> DataFrame:
    """Aggregate per key and tumbling (or sliding, with `slide`) window of `time_col`."""
    return _bounds(df, time_col, size, slide).groupBy(*keys, "window_start", "window_end").agg(*aggs)


def tumbling_count(df: DataFrame, key: str, size: str = "5 seconds", time_col: str = "ts") -> DataFrame:
    return window_agg(df, [key], time_col, size, [F.count(F.lit(1)).alias("readings")])


def sliding_count(df: DataFrame, key: str, size: str = "2 seconds", slide: str = "500 milliseconds",
                  time_col: str = "ts") -> DataFrame:
    return window_agg(df, [key], time_col, size, [F.count(F.lit(1)).alias("readings")], slide)


def tumbling_sum(df: DataFrame, key: str, value: str, size: str = "5 seconds", time_col: str = "ts") -> DataFrame:
    return window_agg(df, [key], time_col, size, [F.sum(value).alias("temp_sum")])


def window_summary(df: DataFrame, key: str, value: str, size: str = "1 hour", time_col: str = "ts") -> DataFrame:
    """Count, lowest, highest and mean of the non-null `value` per key and tumbling window."""
    rows = df.where(F.col(value).isNotNull())
    return window_agg(rows, [key], time_col, size, [
        F.count(value).alias("readings"), F.min(value).alias("min_temp"), F.max(value).alias("max_temp"),
        F.avg(value).alias("avg_temp")])


def sessions(df: DataFrame, keys: list[str], time_col: str, gap: str, totals: dict[str, Column]) -> DataFrame:
    """Sessions of each key: rows at most `gap` apart share one. Rows without a time have none.

    Adds up `totals` per session, with its first and last time as `_first` and `_last`. Rows of equal time are combined
    first; the previous time and the session's number are running aggregates, so a busy key is spread over many tasks.
    """
    rows = df.where(F.col(time_col).isNotNull()).select(
        *keys, F.unix_micros(time_col).alias("_t"), *[c.alias(name) for name, c in totals.items()])
    sums = [F.sum(name).alias(name) for name in totals]
    ko = ordering.KeyedOrder(rows.groupBy(*keys, "_t").agg(*sums), keys, ["_t"], spread=rows)
    points = ko.running([("_before", "max", F.col("_t"))], finish=False, exclusive=True)
    opens = F.col("_before").isNull() | (F.col("_t") - F.col("_before") > interval_micros(gap))
    points = ko.reuse(points).running([("_session", "sum", opens.cast("long"))])
    return points.groupBy(*keys, "_session").agg(
        F.timestamp_micros(F.min("_t")).alias("_first"), F.timestamp_micros(F.max("_t")).alias("_last"), *sums)


def session_count(df: DataFrame, key: str, gap: str = "500 milliseconds", time_col: str = "ts") -> DataFrame:
    """Rows per session of a key; a session ends `gap` after its last row."""
    found = sessions(df, [key], time_col, gap, {"readings": F.lit(1)})
    return found.select(key, F.col("_first").alias("window_start"),
                        add_micros("_last", interval_micros(gap)).alias("window_end"), "readings")


def arrival_tumbling_avg(df: DataFrame, key: str, value: str, size: str = "5 seconds") -> DataFrame:
    return window_agg(df, [key], "arrival_ts", size, [F.avg(value).alias("avg_temp")])


def arrival_tumbling_range(df: DataFrame, key: str, value: str, size: str = "5 seconds") -> DataFrame:
    return window_agg(df, [key], "arrival_ts", size, [F.max(value).alias("max_temp"), F.min(value).alias("min_temp")])


def arrival_global_sum(df: DataFrame, value: str, size: str = "5 seconds") -> DataFrame:
    """Total over all keys per arrival window; partial sums per task keep this parallel."""
    return window_agg(df, [], "arrival_ts", size, [F.sum(value).alias("temp_sum"),
                                                   F.count(F.lit(1)).alias("readings")])


def arrival_sliding_avg(df: DataFrame, key: str, value: str, size: str = "10 seconds",
                        slide: str = "5 seconds") -> DataFrame:
    return window_agg(df, [key], "arrival_ts", size, [F.avg(value).alias("avg_temp")], slide)


def arrival_sliding_distinct(df: DataFrame, col: str, size: str = "10 seconds", slide: str = "5 seconds") -> DataFrame:
    """One row per distinct value of `col` in each sliding arrival window."""
    b = _bounds(df.select(col, "arrival_ts"), "arrival_ts", size, slide)
    return b.select("window_start", "window_end", col).distinct()


def global_sessions(df: DataFrame, time_col: str, value: str, gap: str = "5 seconds") -> DataFrame:
    """Sum and count per burst of the whole feed; a burst ends `gap` after its last row."""
    found = sessions(df, [], time_col, gap, {"temp_sum": F.col(value), "readings": F.lit(1)})
    return found.select(F.col("_first").alias("session_start"),
                        add_micros("_last", interval_micros(gap)).alias("session_end"), "temp_sum", "readings")
